"""Approximate reports based on mergeable sketches built in a single pass over the log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    xxhash64,
)

from siloweave.functions.times import truncate_to_period, seconds_between
from siloweave.operators.joins import lookup_join
from siloweave.operators.sequences import with_previous_row
from siloweave.plans.activity import user_events
from siloweave.schema import ACTION_KEY, INSTALLATION_COL, USER_KEY
from siloweave.storage import materialize

# 2**14 registers or entries give a standard error of 0.8%.
SKETCH_BITS = 14
# With this many counters, a count is overestimated by at most 0.05% of the total rows.
TRACKED_USERS = 6_000


def build_monthly_user_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active users per installation and month."""
    return (
        user_events(log)
        .groupBy(INSTALLATION_COL, truncate_to_period("date", "month").alias("month"))
        .agg(hll_sketch_agg(xxhash64(*USER_KEY), SKETCH_BITS).alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches across installations to estimate monthly, yearly and total distinct users."""
    level = "CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year' ELSE 'month' END"
    return (
        sketches.withColumn("year", trunc("month", "year"))
        .rollup("year", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users"))
        .selectExpr(
            f"{level} AS level", "coalesce(month, year) AS period_start", "active_users"
        )
    )


def estimate_gap_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of seconds between a user's events (rank error <= 1/``accuracy``)."""
    gap_seconds = seconds_between("previous_date", "date")
    quantiles = percentile_approx(
        gap_seconds, [percent / 100 for percent in percentiles], accuracy
    )
    return (
        with_previous_row(user_events(log), USER_KEY, "date")
        .groupBy(INSTALLATION_COL)
        .agg(count("*").alias("gaps"), quantiles.alias("seconds"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(INSTALLATION_COL, "gaps", inline(arrays_zip("percentile", "seconds")))
        .select(INSTALLATION_COL, "percentile", "gaps", "seconds")
    )


def find_heavy_users(log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find users estimated to account for at least ``min_share`` of rows with a non-null user."""
    top_k = (
        log.filter("user_id IS NOT NULL")
        .withColumn("lane", _merge_salt())
        .groupBy(INSTALLATION_COL, "lane")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {TRACKED_USERS}) AS sketch"),
            expr("count(*) AS row_count"),
        )
        .groupBy(INSTALLATION_COL)
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_USERS}) AS sketch"),
            expr("sum(row_count) AS row_count"),
        )
        .withColumn("sketch", expr(f"approx_top_k_estimate(sketch, {TRACKED_USERS})"))
    )
    top_k = materialize(top_k, "heavy-users")
    total_rows = top_k.agg(F.sum("row_count")).scalar()
    return (
        top_k.select(INSTALLATION_COL, inline("sketch"), total_rows)
        .toDF(*USER_KEY, "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def estimate_module_overlap(log: DataFrame, action_modules: DataFrame) -> DataFrame:
    """Estimate user union and intersection sizes for each module pair using theta sketches."""
    sketches = (
        lookup_join(log.filter("user_id IS NOT NULL"), action_modules, ACTION_KEY)
        .withColumn("lane", _merge_salt())
        .groupBy("module", "lane")
        .agg(theta_sketch_agg(xxhash64(*USER_KEY), SKETCH_BITS).alias("sketch"))
        .groupBy("module")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    sketches = materialize(sketches, "module-sketches")
    module_names = sketches.agg(collect_list("module")).scalar()
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.toDF("module_a", "a")
        .withColumn("names", module_names)
        .withColumn("module_b", explode("names"))
        .filter("module_a < module_b")
        .join(sketches.toDF("module_b", "b"), "module_b")
        .select(
            "module_a",
            "module_b",
            union_size.alias("either_users"),
            least(intersection_size, union_size).alias("both_users"),
        )
    )


def _merge_salt(num_buckets: int = 1_024) -> Column:
    """Return a salt for the first merge, so no single task merges every scan task's sketch."""
    return pmod(spark_partition_id(), lit(num_buckets))
