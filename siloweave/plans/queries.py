"""Named queries over an export directory. None of them modifies the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from siloweave.operators.stacking import with_installation_id
from siloweave.plans import accounts, activity, research
from siloweave.plans.inputs import (
    load_activity_rules,
    create_sources_df,
    load_source_ids,
    load_watermarks,
)
from siloweave.schema import DIRECTORY_SOURCE_ID
from siloweave.sources.exports import ExportReader


def activity_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows above each watermark that qualify as customer activity."""
    reader = ExportReader(spark, data_dir)
    return activity.activity_delta(
        reader["users_actions_log"],
        load_watermarks(reader),
        load_activity_rules(reader),
    )


def activity_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows above each watermark."""
    reader = ExportReader(spark, data_dir)
    return activity.activity_tail(reader["users_actions_log"], load_watermarks(reader))


def action_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's visible actions with their type, category and module names."""
    reader = ExportReader(spark, data_dir)
    return accounts.build_action_catalog(
        *(reader[table] for table in accounts.CATALOG_TABLES)
    )


def installation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installations table, tagged with the ID of the source that stores it."""
    return with_installation_id(
        ExportReader(spark, data_dir).whole("installations"), DIRECTORY_SOURCE_ID
    )


def organization_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organizations with their country names, excluding those without a country."""
    reader = ExportReader(spark, data_dir)
    return accounts.consolidate_organizations(
        reader["organizations"], reader["countries"]
    )


def user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with the warehouse column names."""
    return accounts.consolidate_users(ExportReader(spark, data_dir)["users"])


def field_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the field entities in each enabled source."""
    reader = ExportReader(spark, data_dir)
    sources = create_sources_df(spark, load_source_ids(reader))
    return accounts.count_per_source(
        reader["field_entities"], sources, "field_entities"
    )


def research_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each research group's name, owner and usage counts, ranked by ascending size."""
    reader = ExportReader(spark, data_dir)
    return research.research_group_profile(
        reader["research_groups"],
        reader["base_objects"],
        reader["research_records"],
        reader["system_configuration"],
    )
