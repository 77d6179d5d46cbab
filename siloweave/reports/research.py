"""Reports on research group sizes and configuration usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from siloweave.functions.text import fold_case_and_accents
from siloweave.operators.ranks import percentile, cumulative_histogram
from siloweave.plans.research import select_group_attributes, compute_group_sizes
from siloweave.schema import GROUP_KEY, INSTALLATION_COL, RECORD_TABLES


def compute_group_size_distribution(groups: DataFrame, records: DataFrame) -> DataFrame:
    """Compute exact size percentiles per installation and record type, including empty groups."""
    key = [INSTALLATION_COL, "source_table"]
    sizes = (
        select_group_attributes(groups)
        .join(compute_group_sizes(records), GROUP_KEY, "left")
        .fillna(0)
        .unpivot(INSTALLATION_COL, list(RECORD_TABLES), "source_table", "size")
    )
    return (
        cumulative_histogram(sizes, key, "size")
        .groupBy(key)
        .agg(
            expr("sum(occurrences) AS group_count"),
            expr("sum(IF(size = 0, occurrences, 0)) AS empty_groups"),
            expr("sum(size * occurrences) AS records"),
            *[
                percentile("size", percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ],
            F.max("size").alias("largest"),
        )
    )


def configuration_key_usage(configuration: DataFrame) -> DataFrame:
    """Summarize usage of each configuration key, ignoring case and accents."""
    usage = (
        configuration.filter("configuration_key IS NOT NULL")
        .groupBy("configuration_key", *GROUP_KEY)
        .agg(count("*").alias("settings"), count("subkey").alias("with_subkey"))
        .withColumn("folded_key", fold_case_and_accents("configuration_key"))
    )
    grouped_usage = usage.groupingSets(
        [["folded_key", "configuration_key"], ["folded_key", *GROUP_KEY]],
        "folded_key",
        "configuration_key",
        *GROUP_KEY,
    ).agg(F.sum("settings").alias("uses"), F.sum("with_subkey").alias("subkeys"))
    spelling_filter = "FILTER (WHERE configuration_key IS NOT NULL)"
    return grouped_usage.groupBy("folded_key").agg(
        expr(f"sum(uses) {spelling_filter} AS settings"),
        expr(f"sum(subkeys) {spelling_filter} AS with_subkey"),
        expr("count(configuration_key) AS spellings"),
        expr(
            f"min_by(configuration_key, (-uses, configuration_key)) {spelling_filter}"
        ).alias("usual_spelling"),
        expr("count(research_group_id) AS group_count"),
    )
