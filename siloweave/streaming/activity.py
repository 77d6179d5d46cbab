"""Streaming jobs for the incremental activity copy and live usage tables.

Rows can arrive months late and must never be dropped for it, which rules out event-time watermarks.
The state store is used only where state is bounded to one small row per key. State that has to
track every id is stored in Parquet tables, of which each micro-batch reads only a subset.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from siloweave.functions.times import (
    truncate_to_day,
    time_bucket_index,
    time_bucket_start,
)
from siloweave.operators.idsets import (
    IdSet,
    id_bit,
    id_word,
    count_set_bits,
    exclude_ids,
)
from siloweave.operators.joins import lookup_join
from siloweave.operators.ranges import compute_covering_ranges
from siloweave.operators.stacking import union_by_name
from siloweave.plans.activity import (
    ActivityRules,
    activity_tail,
    select_action_attributes,
    is_on_or_after,
    user_events,
    filter_visible_actions,
)
from siloweave.reports.sessions import SESSION_TIMEOUT
from siloweave.schema import ACTION_KEY, INSTALLATION_COL, ROW_KEY, USER_KEY
from siloweave.sinks.rollups import Rollup, RollupTable
from siloweave.sinks.sessions import SessionTable
from siloweave.sinks.tables import KeyedTable, Table
from siloweave.storage import join_path, materialize
from siloweave.streaming.job import StreamJob

_MINUTE = timedelta(minutes=1)


def build_activity_copy_job(
    log: DataFrame,
    watermarks: Mapping[int, int],
    rules: ActivityRules,
    table: Table,
    checkpoint: str,
) -> StreamJob:
    """Build a job that appends each qualifying row to ``table`` once, however late duplicates arrive.

    The watermarks are only a starting point. They never advance, so ids may arrive out of order.
    Each batch reads only the table ranges covering its ids and shuffles only the matching rows.
    """

    def append_new_rows(batch_df: DataFrame) -> None:
        incoming_df = materialize(rules.keep(batch_df).dropDuplicates(ROW_KEY), "batch")
        if existing_keys := [
            table.read_ranges(ranges).select(ROW_KEY)
            for ranges in compute_covering_ranges(incoming_df)
        ]:
            flagged_df = IdSet(incoming_df, [INSTALLATION_COL]).mark(
                union_by_name(existing_keys), "id", "is_due"
            )
            table.append(
                exclude_ids(
                    incoming_df, flagged_df.filter("is_due"), [INSTALLATION_COL]
                )
            )

    candidates = activity_tail(log, watermarks).filter(is_on_or_after(rules.start))
    return StreamJob(candidates, append_new_rows, table.read, checkpoint)


def build_last_seen_job(log: DataFrame, path: str) -> StreamJob:
    """Build a job that upserts each user's first-seen date and latest event (date, id and action)."""
    users = (
        user_events(log)
        .groupBy(USER_KEY)
        .agg(
            expr("min(date) AS first_seen"),
            expr("max((date, id, action_id)) AS latest"),
        )
        .selectExpr(
            *USER_KEY,
            "first_seen",
            "latest.date AS last_seen",
            "latest.id AS last_id",
            "latest.action_id AS last_action_id",
        )
    )
    table = KeyedTable(
        log.sparkSession, join_path(path, "results"), users.schema, USER_KEY
    )
    return StreamJob(
        users, table.upsert, table.read, join_path(path, "checkpoint"), "update"
    )


def build_daily_module_usage_job(
    log: DataFrame, actions: DataFrame, path: str
) -> StreamJob:
    """Build a job that counts visible actions per installation, day and module, with first and last times."""
    group_cols = [INSTALLATION_COL, "day", "appmod_id"]

    def compute_totals(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(group_cols).agg(
            count_set_bits("bits").alias("actions"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )

    modules = select_action_attributes(
        filter_visible_actions(actions).filter("appmod_id IS NOT NULL"), "appmod_id"
    )
    events = lookup_join(log.filter(is_on_or_after()), modules, ACTION_KEY).select(
        INSTALLATION_COL,
        truncate_to_day("date").alias("day"),
        "appmod_id",
        id_word().alias("word"),
        id_bit().alias("bits"),
        col("date").alias("first_at"),
        col("date").alias("last_at"),
    )
    measures = {"bits": bit_or, "first_at": F.min, "last_at": F.max}
    return _build_rollup_job(
        events, Rollup(group_cols, ["word"], measures, compute_totals, time="day"), path
    )


def build_burst_alerts_job(
    log: DataFrame, path: str, min_actions: int = 20
) -> StreamJob:
    """Build a job that emits one alert per user and clock minute with at least ``min_actions`` distinct events."""
    group_cols = [*USER_KEY, "minute_start"]

    def compute_alerts(bitmaps: DataFrame) -> DataFrame:
        return (
            bitmaps.groupBy(group_cols)
            .agg(
                count_set_bits("bits").alias("actions"),
                F.min("first_id").alias("first_id"),
            )
            .filter(col("actions") >= min_actions)
        )

    events = user_events(log).select(
        *USER_KEY,
        time_bucket_start(time_bucket_index("date", _MINUTE), _MINUTE).alias(
            "minute_start"
        ),
        id_word().alias("word"),
        id_bit().alias("bits"),
        col("id").alias("first_id"),
    )
    measures = {"bits": bit_or, "first_id": F.min}
    return _build_rollup_job(
        events,
        Rollup(group_cols, ["word"], measures, compute_alerts, time="minute_start"),
        path,
    )


def build_session_totals_job(
    log: DataFrame, path: str, timeout: timedelta = SESSION_TIMEOUT
) -> StreamJob:
    """Build a job that tracks each user's session count and total and maximum session duration."""
    table = SessionTable(log.sparkSession, join_path(path, "sessions"), timeout)
    return StreamJob(
        user_events(log), table.merge, table.read, join_path(path, "checkpoint")
    )


def _build_rollup_job(stream_df: DataFrame, rollup: Rollup, path: str) -> StreamJob:
    table = RollupTable(stream_df.sparkSession, path, rollup, stream_df.schema)
    return StreamJob(stream_df, table.merge, table.read, join_path(path, "checkpoint"))
