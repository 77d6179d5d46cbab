"""Skew-aware sessionization and previous-row lookups over each user's event history.

Events are grouped into time buckets. Row-level work stays within one user's bucket, and a window
over a whole user sees one row per bucket, so its size is bounded by the time range.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from siloweave.functions.times import interval_lit, time_bucket_index

# Time buckets with more rows (e.g. from a runaway script) are first split by second and by id.
MAX_SLOT_ROWS = 50_000
SAMPLE_FRACTION = 0.01
# Spark sizes tasks by compressed bytes, but sorting these narrow rows takes 20 times that size.
ROWS_PER_TASK = 500_000
# Minimum rows per task when adding tasks to use idle cores.
MIN_ROWS_PER_TASK = 65_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_SKEWED_KEYS = 1_000

_TIME_BUCKET_WIDTH = timedelta(minutes=30)
_ID_BLOCK_BITS = 14


def assign_session_numbers(
    buckets: DataFrame, key: Sequence[str], timeout: timedelta
) -> DataFrame:
    """Add a one-based ``session_no`` to time buckets that have ``started_at`` and ``ended_at``.

    Buckets must be no wider than ``timeout``. This ensures that no session boundary falls inside a
    bucket, so individual events do not need to be sorted.
    """
    window = Window.partitionBy(*key).orderBy("started_at")
    is_same_session = F.col("started_at") <= lag("ended_at").over(
        window
    ) + interval_lit(timeout)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        buckets.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(running_window))
        .drop("_opens")
    )


def with_previous_row(
    rows: DataFrame, key: Sequence[str], time: str, values: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows and add the previous row's ``time`` and ``values`` as ``previous_<name>``.

    Rows are ordered by ``time``, which must not be null, and then ``id``. Each key's first row is
    dropped. Most rows are resolved within their time bucket; only each bucket's first and last rows
    pass to the next, wider window. The task count scales with the input to keep task size bounded.
    """
    lag_cols = [time, *values]
    previous_cols = [f"previous_{name}" for name in lag_cols]
    has_previous = F.col(previous_cols[0]).isNotNull()
    levels = [[time_bucket_index(time, _TIME_BUCKET_WIDTH)], []]
    tasks, is_skewed = _plan_window_partitions(rows, key, time)
    if is_skewed:
        finest_level = [F.col(time), shiftright("id", _ID_BLOCK_BITS)]
        levels = [
            finest_level,
            [time_bucket_index(time, timedelta(seconds=1))],
            *levels,
        ]

    resolved_dfs = []
    remaining = rows.select(*dict.fromkeys([*key, "id", *lag_cols])).withColumn(
        "_searching", lit(True)
    )
    if is_skewed:
        # Duplicates may be causing the skew, so drop them before the first window's shuffle.
        remaining = remaining.distinct()
    for level in levels:
        bucket_cols = {f"_slot{i}": expr for i, expr in enumerate(level)}
        window = Window.partitionBy(*bucket_cols, *key).orderBy(time, "id")
        remaining = _spread(
            remaining.withColumns(bucket_cols), [*bucket_cols, *key], tasks
        )
        if not resolved_dfs and not is_skewed:
            remaining = remaining.distinct()
        remaining = remaining.withColumns(
            {
                **{
                    name: lag(col).over(window)
                    for name, col in zip(previous_cols, lag_cols)
                },
                "_is_last": lead(time).over(window).isNull(),
            }
        )
        resolved_dfs.append(remaining.filter(F.col("_searching") & has_previous))
        remaining = remaining.withColumn("_searching", ~has_previous).filter(
            "_searching OR _is_last"
        )
    return reduce(
        DataFrame.union,
        (df.select(*key, *lag_cols, *previous_cols) for df in resolved_dfs),
    )


def count_rows_and_keys(
    rows: DataFrame, by: Sequence[str], key: Sequence[str], sample_from: DataFrame
) -> DataFrame:
    """Return each group's ``row_count`` and exact number of distinct keys as ``key_count``.

    Keys must not be null. Rows with the same group and key are aggregated in one task, except for
    hot keys, which are salted and pre-aggregated. ``sample_from`` is a cheaper DataFrame with a
    similar key distribution; its sample affects only partitioning, never the result. The task count
    scales with the input to keep task size bounded.
    """
    key_hash = xxhash64(*key)
    tasks, hot_key_hashes = _plan_count_partitions(sample_from, key_hash)
    is_hot_key = key_hash.isin(hot_key_hashes)
    partition_cols = list(dict.fromkeys([*by, *key, "_part"]))
    salted = rows.withColumn("_part", spark_partition_id() * is_hot_key.cast("int"))
    partial_counts = (
        _spread(salted, partition_cols, tasks).groupBy(partition_cols).count()
    )
    hot_key_count = count_distinct(*(when(is_hot_key, F.col(name)) for name in key))
    return partial_counts.groupBy(*by).agg(
        F.sum("count").alias("row_count"),
        (count_if(~is_hot_key) + hot_key_count).alias("key_count"),
    )


def _spread(rows: DataFrame, by: Sequence[str], tasks: int) -> DataFrame:
    """Repartition into ``tasks`` partitions, or let Spark choose the count if ``tasks <= 1``."""
    return rows.repartition(tasks, *by) if tasks > 1 else rows.repartition(*by)


def _plan_window_partitions(
    rows: DataFrame, key: Sequence[str], time: str
) -> tuple[int, bool]:
    """Estimate from a sample the task count and whether any bucket is too large for one task."""
    spark = rows.sparkSession
    sample = rows.select(*key, time).sample(SAMPLE_FRACTION, seed=0)
    bucket_counts = sample.groupBy(
        *key, time_bucket_index(time, _TIME_BUCKET_WIDTH)
    ).count()
    max_bucket_rows, sampled_rows = (
        bucket_counts.selectExpr("max(count)", "sum(count)").fillna(0).first()
    )
    tasks = _estimate_task_count(spark, sampled_rows)
    sampled_per_task = sampled_rows / max(
        tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return tasks, max_bucket_rows > max(
        sampled_per_task, MAX_SLOT_ROWS * SAMPLE_FRACTION
    )


def _plan_count_partitions(rows: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Estimate from a sample the task count and the hashes of keys that fill over half a task."""
    sample = rows.select(key_hash.alias("key")).sample(SAMPLE_FRACTION, seed=0)
    sorted_counts = sample.rollup("key").count().orderBy(desc("count"), "key")
    key_counts = dict(sorted_counts.take(1 + MAX_SKEWED_KEYS))
    sampled_rows = key_counts.pop(None, 0)
    hot_key_hashes = [
        key
        for key, count in key_counts.items()
        if count > ROWS_PER_TASK * SAMPLE_FRACTION / 2
    ]
    return _estimate_task_count(rows.sparkSession, sampled_rows), hot_key_hashes


def _estimate_task_count(spark: SparkSession, sampled_rows: int) -> int:
    estimated_rows = sampled_rows / SAMPLE_FRACTION
    usable_cores = min(
        estimated_rows / MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return math.ceil(max(estimated_rows / ROWS_PER_TASK, usable_cores))
