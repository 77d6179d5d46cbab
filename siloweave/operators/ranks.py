"""Bottom-N rows and exact percentiles per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from siloweave.operators.idsets import pack_ids, unpack_ids
from siloweave.operators.joins import lookup_join
from siloweave.operators.running import add_exclusive_running_sum
from siloweave.storage import materialize


def bottom_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return the ``n`` rows with the lowest ``order_col`` in each group.

    Spark applies the limit in every map task before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(order_col))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def bottom_n_ids(df: DataFrame, group_cols: Sequence[str], n: int) -> DataFrame:
    """Return each group's ``n`` lowest distinct ids, sorting bitmaps instead of the input rows."""
    bitmaps = bottom_n_per_group(pack_ids(df, group_cols), group_cols, "word", n)
    return bottom_n_per_group(
        unpack_ids(bitmaps).select(*group_cols, "id"), group_cols, "id", n
    )


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a per-group cumulative histogram of a non-null integer column.

    ``occurrences`` counts the rows with each value, ``below`` the rows with a smaller value and
    ``population`` all rows in the group. Aggregate the result with ``percentile`` or ``median``.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("occurrences"))
    counts = materialize(counts, "histogram")
    group_totals = counts.groupBy(*group_cols).agg(
        F.sum("occurrences").alias("population")
    )
    cumulative = add_exclusive_running_sum(
        counts, group_cols, [value_col], col("occurrences"), "below"
    )
    return lookup_join(cumulative, group_totals, group_cols)


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the rows at or below it."""
    reaches_percentile = expr(f"100 * (below + occurrences) >= {percent} * population")
    return F.min(when(reaches_percentile, col(value_col)))


def median(value_col: str) -> Column:
    """Return the median, averaging the two middle values if the row count is even."""
    upper_median = F.min(
        when(expr("2 * (below + occurrences) > population"), col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2
