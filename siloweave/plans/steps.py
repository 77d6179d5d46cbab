"""Run individual job steps against an export directory to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, lit

from siloweave.operators.idsets import count_distinct_ids
from siloweave.operators.joins import lookup_join
from siloweave.operators.ranks import bottom_n_ids
from siloweave.operators.running import (
    add_row_numbers,
    add_sorted_row_numbers,
    with_index,
)
from siloweave.operators.stacking import union_by_name
from siloweave.plans import accounts, activity, research
from siloweave.plans.inputs import (
    read_activity_log,
    load_activity_rules,
    create_sources_df,
    load_source_ids,
    load_watermarks,
)
from siloweave.schema import (
    ACTION_KEY,
    GROUP_KEY,
    INSTALLATION_COL,
    RECORD_TABLES,
    ROW_KEY,
)
from siloweave.sources import registry
from siloweave.sources.exports import ExportReader
from siloweave.sources.fleet import ExportFleet


def rejected_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected registry entries with the reason and their installation's log row count."""
    reader = ExportReader(spark, data_dir)
    rejected_df = registry.filter_rejected_entries(reader["source_registry"])
    return accounts.count_per_source(
        reader["users_actions_log"], rejected_df, "log_rows"
    )


def enabled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enabled registry entries with each source's user row count."""
    reader = ExportReader(spark, data_dir)
    enabled_df = registry.validate_entries(reader["source_registry"]).filter(
        "status = 'enabled'"
    )
    return accounts.count_per_source(
        reader["users"], enabled_df.drop("status"), "user_rows"
    )


def copy_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installations that have a watermark, with their consolidated row counts."""
    reader = ExportReader(spark, data_dir)
    watermarks = activity.get_installation_watermarks(reader["installations"]).filter(
        "max_ual IS NOT NULL"
    )
    return accounts.count_per_source(reader["am_ual"], watermarks, "copied_rows")


def highest_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ID in each installation's unfiltered log, which is its next watermark."""
    return (
        read_activity_log(spark, data_dir)
        .groupBy(INSTALLATION_COL)
        .agg(F.max("id").alias("max_id"))
    )


def log_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported log rows of each enabled source."""
    reader = ExportReader(spark, data_dir)
    sources = create_sources_df(spark, load_source_ids(reader))
    return accounts.count_per_source(reader["users_actions_log"], sources, "log_rows")


def recent_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows on or after the consolidation start date."""
    return read_activity_log(spark, data_dir).filter(activity.is_on_or_after())


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer users with their organization IDs."""
    return load_activity_rules(ExportReader(spark, data_dir)).customers(
        "organization_id"
    )


def qualifying_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows that qualify as customer activity, including those already copied."""
    reader = ExportReader(spark, data_dir)
    return load_activity_rules(reader).keep(reader["users_actions_log"])


def pending_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows above their installation's watermark, with the watermark as a column."""
    reader = ExportReader(spark, data_dir)
    pending_df = activity.activity_tail(
        reader["users_actions_log"], load_watermarks(reader)
    )
    joined_df = lookup_join(
        pending_df,
        activity.get_installation_watermarks(reader["installations"]),
        [INSTALLATION_COL],
    )
    return joined_df.select(*pending_df.columns, "max_ual")


def next_log_rows(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the first ``count`` qualifying rows per installation for the next incremental copy."""
    reader = ExportReader(spark, data_dir)
    delta_df = activity.activity_delta(
        reader["users_actions_log"],
        load_watermarks(reader),
        load_activity_rules(reader),
    )
    first_ids = broadcast(
        bottom_n_ids(delta_df, [INSTALLATION_COL], count)
    )  # At most `count` rows per installation
    return (
        delta_df.join(first_ids, ROW_KEY, "left_semi")
        .select(delta_df.columns)
        .distinct()
    )


def unconfirmed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consolidated rows above their watermark, left by an interrupted copy."""
    reader = ExportReader(spark, data_dir)
    return activity.activity_tail(reader["am_ual"], load_watermarks(reader))


def numbered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log and add ``source_row``, a consecutive 0-based number per installation."""
    return add_row_numbers(
        read_activity_log(spark, data_dir).distinct(),
        [INSTALLATION_COL],
        ["id"],
        "source_row",
    )


def source_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that a refresh reads from the enabled sources."""
    reader = ExportReader(spark, data_dir)
    return accounts.consolidate_users(
        ExportFleet(reader).read("users", load_source_ids(reader))
    )


def source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each enabled source's research groups table, tagged with its installation ID."""
    reader = ExportReader(spark, data_dir)
    return ExportFleet(reader).read_whole("research_groups", load_source_ids(reader))


def source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three research record tables of the enabled sources by column name."""
    reader = ExportReader(spark, data_dir)
    fleet = ExportFleet(reader)
    source_ids = load_source_ids(reader)
    record_dfs = [
        fleet.read(table, source_ids).withColumn("kind", lit(table))
        for table in RECORD_TABLES
    ]
    return union_by_name(record_dfs).select(
        "kind", "id", "research_group_id", "scale_id", INSTALLATION_COL
    )


def action_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions, including hidden ones, with their type, category, module and usage count."""
    reader = ExportReader(spark, data_dir)
    actions = accounts.named_actions(
        *(reader[table] for table in accounts.CATALOG_TABLES)
    )
    usage_counts = count_distinct_ids(
        reader["users_actions_log"], ACTION_KEY, "uses"
    ).toDF(*ROW_KEY, "uses")
    return (
        actions.join(usage_counts, ROW_KEY, "left")
        .fillna(0, "uses")
        .select(*actions.columns, "uses")
    )


def indexed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all base objects with an ``index`` that is unique across installations."""
    return with_index(ExportReader(spark, data_dir)["base_objects"], "id")


def named_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return research groups that have a base object, with its name and owner."""
    reader = ExportReader(spark, data_dir)
    return research.join_base_objects(reader["research_groups"], reader["base_objects"])


def inheritance_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inheritance settings, ignoring case and accents in the configuration key."""
    return research.filter_inheritance_settings(
        ExportReader(spark, data_dir)["system_configuration"]
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count germplasms and variables per group ID, including IDs with no matching group."""
    return research.count_group_records(
        ExportReader(spark, data_dir)["research_records"]
    )


def group_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts for every research group, with or without a base object."""
    reader = ExportReader(spark, data_dir)
    groups = research.select_group_attributes(reader["research_groups"])
    return research.with_usage_counts(
        groups, reader["research_records"], reader["system_configuration"]
    )


def groups_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each installation's groups by germplasm count, nulls first, as a 0-based ``place``."""
    group_sizes = group_holdings(spark, data_dir).select(*GROUP_KEY, "germplasms_count")
    order_by = [asc_nulls_first("germplasms_count"), col("research_group_id")]
    return add_sorted_row_numbers(group_sizes, [INSTALLATION_COL], order_by, "place")
