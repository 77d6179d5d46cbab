"""Incremental aggregate tables that stay exact with late, duplicate or out-of-order rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from siloweave.functions.times import month_index
from siloweave.operators.joins import lookup_join
from siloweave.session import create_local_df
from siloweave.sinks.tables import PERIOD, KeyedTable, PeriodTable
from siloweave.storage import join_path


@dataclass(frozen=True)
class Rollup:
    """A two-stage aggregation from rows to summaries (partial aggregates) to final results.

    Summaries have one row per ``key`` and ``grain``. Each of the ``measures`` must be an idempotent
    aggregate, such as min, max or bit_or. ``finish`` reduces summaries to one result per ``key``.
    If the key includes a date or timestamp column, setting ``time`` to it partitions summaries and
    results by month and lets a merge read only the affected days.
    """

    key: Sequence[str]
    grain: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]
    finish: Callable[[DataFrame], DataFrame]
    time: str | None = None

    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate input rows or overlapping summaries to one row per key and grain."""
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return df.groupBy(*self.key, *self.grain).agg(*aggregates)


class RollupTable:
    """Storage for a rollup's results and the summaries they are derived from.

    Merges are idempotent, so an interrupted merge can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, rollup: Rollup, input_schema: StructType
    ):
        self.rollup = rollup
        self._period = month_index(col(rollup.time)) if rollup.time else lit(0)
        summaries = self._summarize(create_local_df(spark, [], input_schema))
        results = rollup.finish(summaries.drop(PERIOD))
        sort_cols = [rollup.time] if rollup.time else []
        self.summaries = PeriodTable(
            spark, join_path(path, "summaries"), summaries.schema, sort_cols
        )
        self.results = KeyedTable(
            spark,
            join_path(path, "results"),
            results.schema,
            rollup.key,
            period=self._period,
        )

    def read(self) -> DataFrame:
        """Return the current results."""
        return self.results.read()

    def merge(self, df: DataFrame) -> None:
        """Merge new rows into the rollup and upsert results for the affected keys."""
        has_history = self.summaries.exists()
        new_summaries = self.summaries.append(self._summarize(df))
        affected_summaries = (
            self._with_history(new_summaries)
            if has_history
            else new_summaries.drop(PERIOD)
        )
        self.results.upsert(self.rollup.finish(affected_summaries))
        self.summaries.fold(self._summarize, self.results.max_commits)

    def _summarize(self, df: DataFrame) -> DataFrame:
        return self.rollup.summarize(df).withColumn(PERIOD, self._period)

    def _with_history(self, new_summaries: DataFrame) -> DataFrame:
        key = list(self.rollup.key)
        time_col = self.rollup.time
        if time_col:
            day = col(time_col).cast("date")
            date_ranges = (
                new_summaries.groupBy(PERIOD).agg(F.min(day), F.max(day) + 1).collect()
            )
            predicates = [
                f"`{time_col}` >= '{start}' AND `{time_col}` < '{end}'"
                for _, start, end in date_ranges
            ]
            stored_summaries = self.summaries.read_periods(
                month for month, *_ in date_ranges
            )
            stored_summaries = stored_summaries.filter(
                " OR ".join(predicates) or "false"
            )
        else:
            stored_summaries = self.summaries.read()
        affected_summaries = lookup_join(
            stored_summaries, new_summaries.select(key).distinct(), key, "left_semi"
        )
        return self.rollup.summarize(affected_summaries)
