"""Audit queries that run against a directory of exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siloweave.audits import copy_health, integrity, log_order, sources
from siloweave.operators.stacking import union_by_name
from siloweave.plans.activity import get_installation_watermarks
from siloweave.plans.inputs import load_activity_rules, load_source_ids, load_watermarks
from siloweave.sources.exports import ExportReader

KEYED_TABLES = (
    "users_actions_log",
    "am_ual",
    "app_users",
    "organizations",
    "users_actions",
)
PROFILED_COLUMNS = {
    "users_actions_log": ("user_id", "date", "action_id"),
    "app_users": ("organization_id", "name", "role", "creation_date", "active"),
}


def activity_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, stale, changed and duplicate rows in the consolidated activity table."""
    exports = ExportReader(spark, data_dir)
    return copy_health.reconcile_with_log(
        exports["users_actions_log"],
        exports["am_ual"],
        load_watermarks(exports),
        load_activity_rules(exports),
    )


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the sync lags behind each log and whether the watermark is valid."""
    exports = ExportReader(spark, data_dir)
    watermarks = get_installation_watermarks(exports["installations"])
    return copy_health.sync_backlog(
        exports["users_actions_log"], exports["am_ual"], watermarks
    )


def activity_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows excluded by each sync rule."""
    exports = ExportReader(spark, data_dir)
    watermarks = get_installation_watermarks(exports["installations"])
    return copy_health.count_exclusion_reasons(
        exports["users_actions_log"], watermarks, load_activity_rules(exports)
    )


def activity_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a reproducible sample of log rows against the consolidated activity table."""
    exports = ExportReader(spark, data_dir)
    return copy_health.sample_for_audit(exports["users_actions_log"], exports["am_ual"])


def log_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log's id gaps, where a watermark could skip rows that arrive later."""
    return log_order.summarize_id_gaps(
        ExportReader(spark, data_dir)["users_actions_log"]
    )


def late_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving log rows, which have a new id but an old date."""
    return log_order.find_late_rows(ExportReader(spark, data_dir)["users_actions_log"])


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations, distinguishing exact duplicates from conflicting rows."""
    exports = ExportReader(spark, data_dir)
    return integrity.find_duplicate_keys(
        {name: exports.whole(name) for name in KEYED_TABLES}
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows with null or orphaned foreign keys, which joins silently drop."""
    exports = ExportReader(spark, data_dir)
    return union_by_name(
        integrity.count_orphaned_rows(
            exports[table], fk_col, exports[parent_table]
        ).select(lit(f"{table}.{fk_col}").alias("reference"), "*")
        for table, fk_col, parent_table in integrity.FOREIGN_KEYS
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns that the sync depends on, per installation."""
    exports = ExportReader(spark, data_dir)
    return union_by_name(
        integrity.profile_columns(exports[table], cols).select(
            lit(table).alias("table_name"), "*"
        )
        for table, cols in PROFILED_COLUMNS.items()
    )


def action_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where installations differ from the master catalog used to label their activity."""
    exports = ExportReader(spark, data_dir)
    return integrity.detect_catalog_drift(
        exports["users_actions"], exports["users_actions_log"]
    )


def group_owner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find research groups whose owner is missing, disabled, in another organization or unauthorized."""
    exports = ExportReader(spark, data_dir)
    return integrity.find_group_owner_issues(
        exports["research_groups"],
        exports["base_objects"],
        exports["users"],
        exports["research_records"],
    )


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enabled sources with the master for missing or extra columns and type mismatches."""
    exports = ExportReader(spark, data_dir)
    return sources.detect_schema_drift(
        exports["source_columns"], load_source_ids(exports)
    )
