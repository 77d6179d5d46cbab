"""Deduplicate the consolidated activity table and reconcile it with the source logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from siloweave.audits.copy_health import compare_with_log
from siloweave.jobs.outcomes import Outcome, build_load_outcomes
from siloweave.jobs.sync import CopySettings, read_rule_tables
from siloweave.operators.idsets import exclude_ids
from siloweave.operators.joins import lookup_join
from siloweave.plans.activity import ActivityRules
from siloweave.schema import ACTIVITY_SCHEMA, INSTALLATION_COL, ROW_KEY
from siloweave.sinks.tables import Table
from siloweave.sinks.warehouse import Warehouse
from siloweave.sources.failures import load_healthy_sources
from siloweave.sources.fleet import LOG_TABLE, Fleet


def compact_activity(table: Table) -> DataFrame:
    """Deduplicate the table by key and return it, with each key's original row count in ``copies``.

    When duplicates differ, keep the latest by date, breaking ties by highest user and action id.
    """
    latest_record = F.max(struct("date", "user_id", "action_id")).alias("winner")
    deduplicated_df = (
        table.read().groupBy(ROW_KEY).agg(latest_record, count("*").alias("copies"))
    )
    return table.replace(
        deduplicated_df.select("*", "winner.*").select(*ACTIVITY_SCHEMA.names, "copies")
    )


def repair_activity(
    table: Table, log_df: DataFrame, watermarks_df: DataFrame, rules: ActivityRules
) -> DataFrame:
    """Merge the source logs into the table and return it, with each row's ``outcome``.

    A matched key is ``kept`` or ``updated`` if its log row passes ``rules``, and deleted otherwise.
    A qualifying key that is missing from the table and at or below the watermark is ``inserted``.
    Rows no longer in the source are retained as ``history``. New rows above the watermarks are left
    for the next sync.
    """
    activity_df = table.read()
    comparison_df = compare_with_log(log_df, activity_df, rules).filter("qualifies")
    outcome = (
        when(col("differs"), "updated")
        .when(col("copies") > 0, "kept")
        .when(col("id") <= col("max_ual"), "inserted")
    )
    merged_df = (
        lookup_join(
            comparison_df, watermarks_df, [INSTALLATION_COL], "left", sample_from=log_df
        )
        .select(*ACTIVITY_SCHEMA.names, outcome.alias("outcome"))
        .filter("outcome IS NOT NULL")
    )
    history_df = exclude_ids(activity_df, log_df, [INSTALLATION_COL]).distinct()
    return table.replace(
        merged_df.unionByName(history_df.withColumn("outcome", lit("history")))
    )


def repair_from_sources(
    fleet: Fleet,
    warehouse: Warehouse,
    source_ids: Sequence[int],
    settings: CopySettings = CopySettings(),
) -> list[Outcome]:
    """Run ``repair_activity`` on the full source logs. Rows of failed sources are retained."""

    def read_source_tables(ids: list[int]) -> list[DataFrame]:
        return [fleet.read(LOG_TABLE, ids), *read_rule_tables(fleet, warehouse, ids)]

    def repair(source_dfs: list[DataFrame], _: list[int]) -> DataFrame:
        log_df, actions_df, users_df = source_dfs
        rules = settings.rules(actions_df, users_df)
        return repair_activity(
            warehouse.activity, log_df, warehouse.watermarks.read(), rules
        )

    written_df, failures = load_healthy_sources(
        fleet, source_ids, read_source_tables, repair
    )
    return build_load_outcomes("repair", source_ids, written_df, failures)
