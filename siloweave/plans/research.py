"""Record counts and usage profiles for research groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from siloweave.functions.text import equals_ignore_case_and_accents
from siloweave.operators.running import add_row_numbers
from siloweave.schema import GROUP_KEY, INSTALLATION_COL, RECORD_TABLES
from siloweave.storage import materialize

# The configuration key under which a group stores its inheritance settings.
INHERITANCE_KEY = "Inheritance"


def select_group_attributes(df: DataFrame, *attributes: str) -> DataFrame:
    """Select ``GROUP_KEY`` and ``attributes`` from research groups or their base objects."""
    return df.selectExpr(INSTALLATION_COL, "id AS research_group_id", *attributes)


def join_base_objects(groups: DataFrame, base_objects: DataFrame) -> DataFrame:
    """Inner join groups to their base objects to add the group name and owner."""
    group_details = select_group_attributes(
        base_objects, "name AS research_group_name", "user_id"
    )
    return select_group_attributes(groups, "organization_id").join(
        group_details, GROUP_KEY
    )


def filter_inheritance_settings(configuration: DataFrame) -> DataFrame:
    """Return settings whose key matches ``INHERITANCE_KEY`` under the source database collation."""
    return configuration.filter(
        equals_ignore_case_and_accents("configuration_key", INHERITANCE_KEY)
    )


def compute_group_sizes(records: DataFrame) -> DataFrame:
    """Count records per group, with one column per source table."""
    count_exprs = [
        expr(f"count_if(source_table = '{table}') AS {table}")
        for table in RECORD_TABLES
    ]
    return records.groupBy(GROUP_KEY).agg(*count_exprs)


def count_group_records(records: DataFrame) -> DataFrame:
    """Count germplasms, variables and scaled variables per group in a single pass.

    A count is null if the group has no records in the corresponding source table.
    """
    counts = (
        records.filter("source_table IN ('germplasms', 'variables')")
        .groupBy(GROUP_KEY)
        .agg(
            expr("count_if(source_table = 'germplasms') AS germplasms"),
            expr("count_if(source_table = 'variables') AS variables"),
            expr(
                "count_if(source_table = 'variables' AND scale_id IS NOT NULL) AS scaled"
            ),
        )
    )
    return counts.selectExpr(
        *GROUP_KEY,
        "nullif(germplasms, 0) AS germplasms_count",
        "nullif(variables, 0) AS variables_count",
        "IF(variables > 0, scaled, NULL) AS with_scales",
    )


def with_usage_counts(
    groups: DataFrame, records: DataFrame, configuration: DataFrame
) -> DataFrame:
    """Left join the four usage counts to ``groups`` on ``GROUP_KEY``.

    Child tables are pre-aggregated, so even a very large group contributes one row to each join.
    """
    inheritance_counts = (
        filter_inheritance_settings(configuration)
        .groupBy(GROUP_KEY)
        .agg(count("subkey").alias("with_inheritance"))
    )
    return groups.join(count_group_records(records), GROUP_KEY, "left").join(
        inheritance_counts, GROUP_KEY, "left"
    )


def research_group_profile(
    groups: DataFrame,
    base_objects: DataFrame,
    records: DataFrame,
    configuration: DataFrame,
) -> DataFrame:
    """Return the name, owner and usage counts of each group that has a base object.

    ``position`` is the 1-based rank within an installation by ascending germplasm count, nulls first.
    """
    profiles = with_usage_counts(
        join_base_objects(groups, base_objects), records, configuration
    )
    profiles = materialize(profiles, "group-profiles")
    profiles_with_size = profiles.withColumn(
        "size", coalesce("germplasms_count", lit(0))
    )
    return add_row_numbers(
        profiles_with_size, [INSTALLATION_COL], ["size", "research_group_id"], "place"
    ).selectExpr(
        "organization_id",
        "research_group_id",
        "research_group_name",
        "user_id",
        "germplasms_count",
        "variables_count",
        "with_scales",
        "with_inheritance",
        INSTALLATION_COL,
        "place + 1 AS position",
    )
