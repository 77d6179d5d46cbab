"""Run one ad-hoc query, written for a single database, on every source."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from siloweave.functions.text import quoted
from siloweave.jobs.outcomes import Outcome, build_load_outcomes
from siloweave.operators.running import add_sorted_row_numbers
from siloweave.schema import INSTALLATION_COL
from siloweave.sinks.report import export_report, read_sheet
from siloweave.sources.failures import load_healthy_sources
from siloweave.sources.fleet import Fleet
from siloweave.storage import materialize


class AllSourcesFailed(Exception):
    """Raised when the query fails on every source. ``outcomes`` holds each source's error."""

    def __init__(self, outcomes: list[Outcome]):
        super().__init__(
            f"All {len(outcomes)} sources failed, for example {outcomes[0]}"
        )
        self.outcomes = outcomes


@dataclass(frozen=True)
class FanOutResult:
    """The stacked replies, with ``installation_id`` last, and how each source fared."""

    rows: DataFrame
    outcomes: list[Outcome]


def fan_out_query(fleet: Fleet, source_ids: Sequence[int], sql: str) -> FanOutResult:
    """Run ``sql`` against each source in isolation, skipping and reporting sources that fail.

    Database sources run the query in their own SQL dialect. File sources run it as Spark SQL.
    """
    sql = sql.strip().removesuffix(";")
    results_df, failures = load_healthy_sources(
        fleet,
        source_ids,
        lambda ids: fleet.query(sql, ids),
        lambda df, _: materialize(df, "replies"),
    )
    outcomes = build_load_outcomes("export", source_ids, results_df, failures)
    if results_df is None:
        raise AllSourcesFailed(outcomes)
    query_cols = [
        quoted(name) for name in results_df.columns if name != INSTALLATION_COL
    ]
    return FanOutResult(results_df.select(*query_cols, INSTALLATION_COL), outcomes)


def add_source_row_numbers(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Prepend a ``source_row`` column with the zero-based row number within each source.

    Rows are sorted by ``order_by`` and then the other columns from left to right, nulls first, so
    the numbering is deterministic regardless of input order.
    """
    other_cols = [
        name for name in df.columns if name not in (INSTALLATION_COL, *order_by)
    ]
    sort_cols = [quoted(name) for name in (*order_by, *other_cols)]
    numbered_df = add_sorted_row_numbers(
        df, [INSTALLATION_COL], sort_cols, "source_row"
    )
    return numbered_df.select("source_row", *map(quoted, df.columns))


def export_fan_out_result(
    df: DataFrame,
    root: str,
    order_by: Sequence[str] = (),
    now: datetime | None = None,
    guard_formulas: bool = False,
) -> DataFrame:
    """Write the numbered query results as a one-sheet report under ``root`` and read it back."""
    sheet_df = add_source_row_numbers(df, order_by).sortWithinPartitions(
        INSTALLATION_COL, "source_row"
    )
    (path,) = export_report(
        [sheet_df], root, now=now, guard_formulas=guard_formulas
    ).values()
    return read_sheet(df.sparkSession, path, sheet_df.schema, guard_formulas)
