"""Per-user session totals that stay exact under late, duplicate and out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from siloweave.functions.times import (
    interval_lit,
    month_index,
    time_bucket_index,
    seconds_between,
)
from siloweave.operators.joins import lookup_join
from siloweave.schema import BIGINT, INT, TIME, USER_KEY, columns
from siloweave.sinks.tables import MAX_COMMITS, PERIOD, PeriodTable
from siloweave.storage import materialize

TOTALS_PERIOD = -1

_SESSION_COLUMNS = [*USER_KEY, "started_at", "ended_at"]
_SCHEMA = columns(
    installation_id=BIGINT,
    user_id=BIGINT,
    started_at=TIME,
    ended_at=TIME,
    sessions=BIGINT,
    total_seconds=BIGINT,
    longest_seconds=BIGINT,
    period=INT,
)


class SessionTable:
    """Incrementally maintained sessions, partitioned by month, and their per-user totals.

    A session is stored in every month in which an event could extend it, so a merge reads only the
    partitions for its events. It appends the changed sessions and the deltas to each user's totals.
    The totals are a partition of the same table, so both are committed atomically and merges are
    idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout: timedelta,
        max_commits: int = MAX_COMMITS,
    ):
        self.table = PeriodTable(spark, path, _SCHEMA, sort_by=["started_at"])
        self.timeout = timeout
        self.max_commits = max_commits

    def read(self) -> DataFrame:
        """Return each user's ``sessions``, ``total_seconds`` and ``longest_seconds``."""
        return _aggregate_user_totals(self.table.read_periods([TOTALS_PERIOD]))

    def merge(self, events: DataFrame) -> None:
        """Merge events into the stored sessions. Each event must have a user and a ``date``."""
        buckets = events.groupBy(
            *USER_KEY, time_bucket_index("date", self.timeout)
        ).agg(F.min("date").alias("started_at"), F.max("date").alias("ended_at"))
        incoming = materialize(self._sessions(buckets), "sessions")
        existing = self._sessions(self._stored_near(incoming))
        merged = self._sessions(existing.union(incoming))
        signed = merged.withColumn("sign", lit(1)).union(
            existing.withColumn("sign", lit(-1))
        )
        deltas = (
            signed.groupBy(_SESSION_COLUMNS)
            .agg(F.sum("sign").alias("sessions"))
            .filter("sessions != 0")
        )
        duration = seconds_between("started_at", "ended_at")
        metrics = {
            "total_seconds": col("sessions") * duration,
            "longest_seconds": duration,
        }
        deltas = materialize(deltas, "sessions").withColumns(metrics)

        timeout = interval_lit(self.timeout)
        start = col("started_at") - timeout
        end = col("ended_at") + timeout
        months = explode(sequence(month_index(start), month_index(end))).alias(PERIOD)
        self.table.append(
            _to_storage_rows(
                deltas.filter("sessions > 0").select(*_SESSION_COLUMNS, months), deltas
            )
        )
        self.table.fold(self._combine, self.max_commits)

    def _stored_near(self, incoming: DataFrame) -> DataFrame:
        """Read the stored sessions that could merge with the incoming ones.

        Filters to the same users and to each month's incoming time range, padded by the timeout.
        """
        timeout = interval_lit(self.timeout)
        start_month, end_month = (
            month_index(col(name)) for name in ("started_at", "ended_at")
        )
        month_bounds = (
            incoming.withColumn(PERIOD, explode(sequence(start_month, end_month)))
            .groupBy(PERIOD)
            .agg(F.min("started_at") - timeout, F.max("ended_at") + timeout)
            .collect()
        )
        predicates = [
            f"ended_at >= '{start}' AND started_at <= '{end}'"
            for _, start, end in month_bounds
        ]
        stored = self.table.read_periods(month for month, *_ in month_bounds)
        stored = stored.filter(" OR ".join(predicates) or "false")
        return lookup_join(
            stored, incoming.select(USER_KEY).distinct(), USER_KEY, "left_semi"
        )

    def _sessions(self, intervals: DataFrame, *extra_keys: str) -> DataFrame:
        """Merge intervals that overlap or are at most one timeout apart into sessions.

        Superseded sessions are absorbed by the longer sessions that contain them.
        """
        keys = [*USER_KEY, *extra_keys]
        window = Window.partitionBy(keys).orderBy("started_at", "ended_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = col("started_at") <= prev_max_end + interval_lit(self.timeout)
        return (
            intervals.withColumn("opens", when(is_same_session, 0).otherwise(1))
            .withColumn("session_no", F.sum("opens").over(window))
            .groupBy(*keys, "session_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
            )
            .drop("session_no")
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        is_total = col(PERIOD) == TOTALS_PERIOD
        return _to_storage_rows(
            self._sessions(df.filter(~is_total), PERIOD), df.filter(is_total)
        )


def _aggregate_user_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(USER_KEY).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("total_seconds").alias("total_seconds"),
        F.max("longest_seconds").alias("longest_seconds"),
    )


def _to_storage_rows(sessions: DataFrame, deltas: DataFrame) -> DataFrame:
    totals = _aggregate_user_totals(deltas).withColumn(PERIOD, lit(TOTALS_PERIOD))
    return sessions.unionByName(totals, allowMissingColumns=True)
