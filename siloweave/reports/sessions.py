"""Sessionization and peak concurrency reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
)

from siloweave.functions.times import (
    interval_lit,
    truncate_to_period,
    time_bucket_index,
)
from siloweave.operators.idsets import WORD_SIZE, id_bit, id_word, count_set_bits
from siloweave.operators.running import add_exclusive_running_sum
from siloweave.operators.sequences import assign_session_numbers
from siloweave.plans.activity import user_events
from siloweave.schema import INSTALLATION_COL, USER_KEY

SESSION_TIMEOUT = timedelta(minutes=30)

# Running sums are computed in blocks of 2**30 microseconds (about 18 minutes).
_TIME_BLOCK_BITS = (30,)


def user_sessions(log: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Split each user's events into sessions at inactivity gaps longer than ``timeout``."""
    # Encode (date, id) as one integer sort key within each time bucket and bitmap word. This keeps
    # the full log scan a hash aggregation; a struct key would force a sort aggregation.
    microsecond = timedelta(microseconds=1)
    sort_key = time_bucket_index("date", microsecond) % (
        timeout // microsecond
    ) * WORD_SIZE + pmod("id", lit(WORD_SIZE))
    bitmap_words = user_events(log).groupBy(
        *USER_KEY,
        time_bucket_index("date", timeout).alias("slot"),
        id_word().alias("word"),
    )
    bitmap_words = bitmap_words.agg(
        bit_or(id_bit()).alias("bits"),
        _build_event_struct(F.min("date"), min_by("action_id", sort_key)).alias(
            "entry"
        ),
        _build_event_struct(F.max("date"), max_by("action_id", sort_key)).alias("exit"),
    )
    time_buckets = bitmap_words.groupBy(*USER_KEY, "slot").agg(
        count_set_bits("bits").alias("actions"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
    )
    time_buckets = time_buckets.selectExpr(
        *USER_KEY,
        "actions",
        "entry.date AS started_at",
        "exit.date AS ended_at",
        "entry.action_id AS entry_action_id",
        "exit.action_id AS exit_action_id",
    )
    return (
        assign_session_numbers(time_buckets, USER_KEY, timeout)
        .groupBy(*USER_KEY, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("actions").alias("actions"),
            min_by("entry_action_id", "started_at").alias("entry_action_id"),
            max_by("exit_action_id", "ended_at").alias("exit_action_id"),
        )
    )


def compute_peak_concurrency(
    log: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute peak concurrent users and the time of the peak per installation and month.

    A user counts as online for ``timeout`` after each event. Each time bucket of a user's activity
    becomes an interval that ends no later than the start of their next one. A running sum over
    interval starts (+1) and ends (-1) gives the concurrency, which is measured only at event times.
    """
    next_start = lead("started_at").over(
        Window.partitionBy(USER_KEY).orderBy("started_at")
    )
    deltas = (
        user_events(log)
        .groupBy(*USER_KEY, time_bucket_index("date", timeout))
        .agg(F.min("date").alias("started_at"), F.max("date").alias("ended_at"))
        .withColumn(
            "left_at", least(col("ended_at") + interval_lit(timeout), next_start)
        )
        .selectExpr(
            INSTALLATION_COL, "stack(2, started_at, 1, left_at, -1) AS (instant, step)"
        )
        .groupBy(INSTALLATION_COL, "instant")
        .agg(F.sum("step").alias("change"), (F.max("step") > 0).alias("has_row"))
        .withColumn("tick", time_bucket_index("instant", timedelta(microseconds=1)))
    )
    running_totals = add_exclusive_running_sum(
        deltas, [INSTALLATION_COL], ["tick"], col("change"), "before", _TIME_BLOCK_BITS
    )
    return (
        running_totals.filter("has_row")
        .groupBy(
            INSTALLATION_COL,
            truncate_to_period("instant", "month").alias("month"),
            expr("before + change AS online"),
        )
        .agg(F.min("instant").alias("reached_at"))
        .groupBy(INSTALLATION_COL, "month")
        .agg(
            F.max("online").alias("peak_users"),
            max_by("reached_at", "online").alias("peak_at"),
        )
    )


def _build_event_struct(date: Column, action_id: Column) -> Column:
    return struct(date.alias("date"), "word", action_id.alias("action_id"))
