"""Load common query inputs from an export directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from siloweave.plans.accounts import get_action_labels
from siloweave.plans.activity import ActivityRules, get_installation_watermarks
from siloweave.schema import BIGINT, columns
from siloweave.session import create_local_df
from siloweave.sources.exports import ExportReader
from siloweave.sources.registry import get_enabled_source_ids


def read_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined activity log of all sources."""
    return ExportReader(spark, data_dir)["users_actions_log"]


def load_source_ids(reader: ExportReader) -> list[int]:
    """Load enabled source IDs from the exported registry, excluding sources whose snapshot failed."""
    return [
        i
        for i in get_enabled_source_ids(reader["source_registry"])
        if i not in reader.failures
    ]


def load_watermarks(reader: ExportReader) -> dict[int, int]:
    """Load the non-null watermarks from the exported installations table."""
    return dict(get_installation_watermarks(reader["installations"]).dropna().collect())


def load_activity_rules(reader: ExportReader) -> ActivityRules:
    """Build the default customer activity rules from the exported actions and users."""
    return ActivityRules(reader["users_actions"], reader["users"])


def load_action_modules(reader: ExportReader) -> DataFrame:
    """Load the normalized ``module`` name of each action."""
    return get_action_labels(
        reader["users_actions"], reader["application_modules"], "appmod_id", "module"
    )


def create_sources_df(spark: SparkSession, source_ids: Iterable[int]) -> DataFrame:
    """Create a DataFrame with one row per source ID."""
    return create_local_df(
        spark, [(i,) for i in source_ids], columns(installation_id=BIGINT)
    )
