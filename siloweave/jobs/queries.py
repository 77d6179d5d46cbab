"""Entry points that run each job on exported data in a fresh warehouse and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from siloweave.jobs import (
    erasure,
    fanout,
    history,
    maintenance,
    marts,
    recovery,
    run,
    snapshot,
)
from siloweave.jobs.outcomes import OUTCOME_SCHEMA
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.operators.ranges import filter_by_id_ranges
from siloweave.operators.stacking import union_by_name
from siloweave.plans.accounts import count_per_source
from siloweave.plans.activity import (
    activity_tail,
    get_installation_watermarks,
    get_processed_id_ranges,
)
from siloweave.plans.inputs import (
    load_activity_rules,
    create_sources_df,
    load_source_ids,
    load_watermarks,
)
from siloweave.schema import (
    ACTIVITY_SCHEMA,
    BIGINT,
    INSTALLATION_COL,
    ROW_KEY,
    TEXT,
    USER_KEY,
    columns,
)
from siloweave.session import create_local_df
from siloweave.sinks.report import export_report, read_sheet
from siloweave.sinks.warehouse import FolderWarehouse
from siloweave.sources.exports import ExportReader
from siloweave.sources.fleet import ExportFleet
from siloweave.storage import new_scratch_path

LARGEST_ORGANIZATIONS_SQL = """
SELECT o.id AS organization_id, o.name AS organization, COUNT(DISTINCT u.id) AS user_count
FROM organizations o
JOIN users u ON u.organization_id = o.id
GROUP BY o.id, o.name
ORDER BY user_count DESC, o.id
LIMIT 3
"""

ORGANIZATIONS_PER_COUNTRY_SQL = """
SELECT c.name AS country, COUNT(*) AS organizations
FROM organizations o
JOIN countries c ON c.id = o.country_id
GROUP BY c.name
"""

GROUP_OWNERS_SQL = """
SELECT b.id AS research_group_id, b.name AS research_group_name, u.name AS owner
FROM app.base_objects b
LEFT JOIN (SELECT DISTINCT id, name FROM app.users) u ON u.id = b.user_id
WHERE b.id IN (SELECT id FROM app.research_groups)
"""


def consolidation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six steps and count the rows of each output."""
    exports = ExportReader(spark, data_dir)
    warehouse = _create_warehouse_from_exports(exports)
    result = run.run_consolidation(
        ExportFleet(exports),
        warehouse,
        exports["source_registry"],
        run.Steps.only(*run.Steps.names()),
        export=run.ExportSettings(new_scratch_path(spark, "reports")),
    )
    table_names = (
        "am_users_actions",
        "installations",
        "am_users",
        "am_organizations",
        "am_ual",
    )
    # Pass an explicit schema so that a table whose load was refused reads as empty.
    id_schema = columns(installation_id=BIGINT)
    outputs = {name: warehouse.table(name, id_schema).read() for name in table_names}
    outputs["export"] = spark.range(0) if result.sheet is None else result.sheet
    return union_by_name(
        df.selectExpr(f"'{name}' AS output_name", "count(*) AS row_count")
        for name, df in outputs.items()
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users, organizations and activity, and return the outcome per step and source."""
    exports = ExportReader(spark, data_dir)
    warehouse = _create_warehouse_with_watermarks(exports)
    steps = run.Steps.only("users", "organizations", "activity")
    run.run_consolidation(
        ExportFleet(exports), warehouse, exports["source_registry"], steps
    )
    return (
        run.get_load_history_table(warehouse)
        .read()
        .select(INSTALLATION_COL, "step", "status", "row_count")
    )


def source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tables of the enabled sources, and count each source's rows in each export."""
    exports = ExportReader(spark, data_dir)
    outcomes = snapshot.take_snapshot(
        ExportFleet(exports),
        _create_warehouse_from_exports(exports),
        exports["source_registry"],
        new_scratch_path(spark, "snapshot"),
    )
    return (
        create_local_df(spark, outcomes, OUTCOME_SCHEMA)
        .drop("detail")
        .withColumnRenamed("step", "export")
    )


def append_raw_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every raw log row above the watermarks to the activity table."""
    exports = ExportReader(spark, data_dir)
    warehouse = _create_warehouse_from_exports(exports)
    new_rows_df = activity_tail(
        exports["users_actions_log"], warehouse.watermarks.known()
    )
    warehouse.activity.append(new_rows_df)
    return warehouse.activity.read()


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each enabled source's watermark to its max log id, and return old and new values."""
    exports = ExportReader(spark, data_dir)
    store = _create_warehouse_with_watermarks(exports).watermarks
    old_watermarks_df = store.read()
    watermarks = store.known()
    enabled_watermarks = {
        i: watermarks[i] for i in load_source_ids(exports) if i in watermarks
    }
    store.advance(ExportFleet(exports).highest_log_ids(enabled_watermarks))
    return (
        old_watermarks_df.toDF(INSTALLATION_COL, "old_max_ual")
        .join(store.read().toDF(INSTALLATION_COL, "new_max_ual"), INSTALLATION_COL)
        .withColumn("advanced", expr("(new_max_ual > old_max_ual) IS TRUE"))
    )


def skip_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance every stored watermark to its max log id, so the next sync skips the backlog."""
    exports = ExportReader(spark, data_dir)
    store = _create_warehouse_with_watermarks(exports).watermarks
    store.advance(ExportFleet(exports).highest_log_ids(store.known()))
    return store.read()


def fanout_query(
    spark: SparkSession, data_dir: str, sql: str = run.DEFAULT_QUERY
) -> DataFrame:
    """Run a query on every enabled source. The default query selects all organizations."""
    exports = ExportReader(spark, data_dir)
    return fanout.fan_out_query(
        ExportFleet(exports), load_source_ids(exports), sql
    ).rows


def fanout_isolated_query(
    spark: SparkSession, data_dir: str, sql: str = LARGEST_ORGANIZATIONS_SQL
) -> DataFrame:
    """Query every enabled source for its top three organizations by user count."""
    return fanout_query(spark, data_dir, sql)


def organizations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organizations per country in each enabled source, without materializing the result."""
    exports = ExportReader(spark, data_dir)
    return ExportFleet(exports).query(
        ORGANIZATIONS_PER_COUNTRY_SQL, load_source_ids(exports)
    )


def fanout_query_export(
    spark: SparkSession, data_dir: str, sql: str = run.DEFAULT_QUERY
) -> DataFrame:
    """Export the numbered query results of every enabled source as a report, and read it back."""
    return fanout.export_fan_out_result(
        fanout_query(spark, data_dir, sql), new_scratch_path(spark, "reports")
    )


def fanout_spreadsheet_report(
    spark: SparkSession, data_dir: str, sql: str = GROUP_OWNERS_SQL
) -> DataFrame:
    """Export every source's research groups and owners, escaping spreadsheet formulas."""
    results_df = fanout_query(spark, data_dir, sql)
    root = new_scratch_path(spark, "reports")
    (path,) = export_report(
        [results_df], root, guard_formulas=True, reversible=False
    ).values()
    return read_sheet(spark, path, results_df.schema)


def report_export(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Export the names of organizations, users and objects as three sheets, and read them back."""
    exports = ExportReader(spark, data_dir)
    schema = columns(installation_id=BIGINT, id=BIGINT, name=TEXT)
    table_names = ("organizations", "users", "base_objects")
    sheet_dfs = [exports[name].select(schema.names) for name in table_names]
    sheet_paths = export_report(sheet_dfs, new_scratch_path(spark, "reports"), now=now)
    return union_by_name(
        read_sheet(spark, path, schema).select(lit(name).alias("sheet"), "*")
        for name, path in sheet_paths.items()
    )


def activity_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the activity table to one row per key."""
    table = FolderWarehouse.fresh(spark).activity
    table.replace(ExportReader(spark, data_dir)["am_ual"])
    return maintenance.compact_activity(table)


def activity_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the activity table with the source logs."""
    exports = ExportReader(spark, data_dir)
    warehouse = _create_warehouse_from_exports(exports)
    return maintenance.repair_activity(
        warehouse.activity,
        exports["users_actions_log"],
        warehouse.watermarks.read(),
        load_activity_rules(exports),
    )


def activity_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the activity as a denormalized table with dimension names alongside the ids."""
    exports = ExportReader(spark, data_dir)
    enriched_df = marts.enrich_activity(
        exports["am_ual"],
        exports["installations"],
        exports["users"],
        exports["organizations"],
        exports["countries"],
        exports["users_actions"],
        exports["application_modules"],
    )
    return FolderWarehouse.fresh(spark).table("activity_enriched").replace(enriched_df)


def daily_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily usage from the rows up to the watermarks, then upsert all later rows."""
    exports = ExportReader(spark, data_dir)
    log_df = exports["users_actions_log"]
    watermarks = load_watermarks(exports)
    path = new_scratch_path(spark, "daily-usage")
    marts.merge_daily_usage(
        path,
        filter_by_id_ranges(log_df, get_processed_id_ranges(watermarks)),
        load_no=1,
    )
    usage_df = marts.merge_daily_usage(
        path, marts.filter_past_watermarks(log_df, watermarks), load_no=2
    )
    outcome = (
        when(col("last_load") == 1, "kept")
        .when(col("first_load") == 2, "inserted")
        .otherwise("updated")
    )
    return usage_df.select(
        INSTALLATION_COL, "day", "actions", "active_users", outcome.alias("outcome")
    )


def restored_source_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows that sources lost in a backup restore, and report which table holds each row."""
    exports = ExportReader(spark, data_dir)
    warehouse = _create_warehouse_from_exports(exports)
    recovery.recover_restored_sources(
        ExportFleet(exports), warehouse, list(load_watermarks(exports))
    )
    tables = {
        "activity": warehouse.activity,
        "archive": recovery.get_activity_archive_table(warehouse),
    }
    combined_df = union_by_name(
        table.read().withColumn("stored_in", lit(name))
        for name, table in tables.items()
    )
    joined_df = lookup_join(
        combined_df, warehouse.watermarks.read(), [INSTALLATION_COL], "left"
    )
    return joined_df.select(*ACTIVITY_SCHEMA.names, "stored_in", "max_ual")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user history, merge in the latest snapshots, and count actions per version."""
    exports = ExportReader(spark, data_dir)
    snapshots_df = exports["user_snapshots"]
    table = history.get_user_history_table(FolderWarehouse.fresh(spark))
    latest_refresh_df = materialize_if_large(
        snapshots_df.groupBy(INSTALLATION_COL).agg(
            F.max("refreshed_at").alias("latest")
        )
    )
    snapshots_df = lookup_join(snapshots_df, latest_refresh_df, [INSTALLATION_COL])
    history.merge_user_snapshots(table, snapshots_df.filter("refreshed_at < latest"))
    versions_df = history.merge_user_snapshots(
        table, snapshots_df.filter("refreshed_at = latest")
    )
    return history.add_action_counts(versions_df, exports["users_actions_log"])


def _create_warehouse_from_exports(exports: ExportReader) -> FolderWarehouse:
    """Create a warehouse seeded with the exported activity table and watermarks."""
    warehouse = FolderWarehouse.fresh(exports.spark)
    run.import_state(warehouse, exports["am_ual"], exports["installations"])
    return warehouse


def _create_warehouse_with_watermarks(exports: ExportReader) -> FolderWarehouse:
    """Create an empty warehouse seeded with only the exported watermarks."""
    warehouse = FolderWarehouse.fresh(exports.spark)
    warehouse.watermarks.seed(get_installation_watermarks(exports["installations"]))
    return warehouse
