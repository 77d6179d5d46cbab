"""Key uniqueness checks, referential integrity checks and column profiling for source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit, when

from siloweave.operators.idsets import count_distinct_ids
from siloweave.operators.joins import lookup_join
from siloweave.operators.stacking import union_by_name
from siloweave.plans.activity import select_action_attributes, select_user_attributes
from siloweave.plans.research import select_group_attributes
from siloweave.schema import (
    ACTION_KEY,
    CATALOG_SOURCE_ID,
    GROUP_KEY,
    INSTALLATION_COL,
    ROW_KEY,
    USER_KEY,
)

# Foreign keys used by the consolidation, as (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("users_actions_log", "user_id", "app_users"),
    ("users_actions_log", "action_id", "users_actions"),
    ("app_users", "organization_id", "organizations"),
    ("organizations", "country_id", "countries"),
    ("research_groups", "id", "base_objects"),
    ("research_records", "research_group_id", "research_groups"),
    ("system_configuration", "research_group_id", "research_groups"),
)


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys with their total (``copies``) and distinct (``versions``) row counts."""

    def find_table_duplicates(name: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(df.columns)
            .agg(count("*").alias("_copies"))
            .groupBy(ROW_KEY)
            .agg(F.sum("_copies").alias("copies"), count("*").alias("versions"))
            .filter("copies > 1")
            .select(lit(name).alias("table_name"), "*")
        )

    return union_by_name(find_table_duplicates(name, df) for name, df in tables.items())


def count_orphaned_rows(
    child_df: DataFrame, fk_col: str, parent_df: DataFrame
) -> DataFrame:
    """Count rows per installation whose ``fk_col`` is null or matches no id in ``parent_df``."""
    parent_keys = parent_df.select(ROW_KEY).distinct().withColumn("is_known", lit(True))
    return (
        child_df.groupBy(INSTALLATION_COL, col(fk_col).alias("id"))
        .agg(count("*").alias("uses"))
        .join(parent_keys, ROW_KEY, "left")
        .groupBy(INSTALLATION_COL)
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(IF(id IS NULL, uses, 0)) AS null_rows"),
            expr(
                "sum(IF(id IS NOT NULL AND is_known IS NULL, uses, 0)) AS orphan_rows"
            ),
        )
    )


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute null counts, distinct counts and top value frequency per installation and column.

    Grouping sets count the values of all columns in one scan, without casting to a common type.
    """

    def build_grouping_case(to_sql) -> str:
        cases = " ".join(
            f"WHEN grouping(`{name}`) = 0 THEN {to_sql(name)}" for name in cols
        )
        return f"CASE {cases} END"

    value_counts = df.groupingSets(
        [[INSTALLATION_COL, name] for name in cols], INSTALLATION_COL, *cols
    ).agg(
        expr(build_grouping_case(repr)).alias("column_name"),
        expr(build_grouping_case("`{}` IS NULL".format)).alias("is_null"),
        count("*").alias("uses"),
    )
    return value_counts.groupBy("column_name", INSTALLATION_COL).agg(
        expr("sum(uses) AS row_count"),
        expr("sum(IF(is_null, uses, 0)) AS null_rows"),
        expr("count_if(NOT is_null) AS distinct_values"),
        expr("max(IF(is_null, 0, uses)) AS top_value_rows"),
    )


def detect_catalog_drift(
    actions: DataFrame, log: DataFrame, master_id: int = CATALOG_SOURCE_ID
) -> DataFrame:
    """Return the actions that differ from the master catalog, with affected log row counts."""
    entry = expr("struct(to_display <=> 1 AS is_visible, path, name)")
    is_master = col(INSTALLATION_COL) == master_id
    local = select_action_attributes(actions.filter(~is_master), entry.alias("local"))
    installation_ids = local.agg(collect_set(INSTALLATION_COL)).scalar()
    expected = select_action_attributes(
        actions.filter(is_master), entry.alias("master")
    )
    expected = expected.withColumn("sites", installation_ids).withColumn(
        INSTALLATION_COL, explode("sites")
    )
    drift = (
        when(col("local").isNull(), "missing")
        .when(col("master").isNull(), "extra")
        .when(expr("local.is_visible != master.is_visible"), "visibility")
        .when(expr("local.path IS DISTINCT FROM master.path"), "path")
        .when(expr("local.name IS DISTINCT FROM master.name"), "name")
    )
    return (
        local.join(expected, ACTION_KEY, "full")
        .select(*ACTION_KEY, drift.alias("drift"))
        .filter("drift IS NOT NULL")
        .join(count_distinct_ids(log, ACTION_KEY, "log_rows"), ACTION_KEY, "left")
        .fillna(0, "log_rows")
    )


def find_group_owner_issues(
    groups: DataFrame, objects: DataFrame, users: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the research groups with a missing or invalid owner, and their record counts."""
    owners = select_user_attributes(
        users,
        col("organization_id").alias("owner_organization"),
        expr("active <=> 1 AS is_active"),
        expr("create_research_group <=> 1 AS may_create"),
    )
    group_ownership = select_group_attributes(groups, "organization_id").join(
        select_group_attributes(objects, "user_id", "true AS has_object"),
        GROUP_KEY,
        "left",
    )
    issue = (
        when(col("has_object").isNull(), "no_object")
        .when(col("is_active").isNull(), "no_owner")
        .when(col("organization_id") != col("owner_organization"), "other_organization")
        .when(~col("is_active"), "owner_disabled")
        .when(~col("may_create"), "not_permitted")
    )
    return (
        lookup_join(group_ownership, owners, USER_KEY, "left")
        .select(*GROUP_KEY, "user_id", issue.alias("issue"))
        .filter("issue IS NOT NULL")
        .join(
            records.groupBy(GROUP_KEY).agg(count("*").alias("records")),
            GROUP_KEY,
            "left",
        )
        .fillna(0, "records")
    )
