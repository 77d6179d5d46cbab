"""Test that merging a small batch with a late row reads and rewrites only affected partitions.

Files in all other partitions are deliberately corrupted during the merge so that reading them fails.
"""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siloweave.operators.ranges import IdRange, compute_covering_ranges
from siloweave.plain_sql import load_sql_for_query
from siloweave.sinks.rollups import Rollup, RollupTable
from siloweave.sinks.sessions import TOTALS_PERIOD, SessionTable
from siloweave.streaming import queries
from tests.comparison import assert_matches_sql, create_df, sort_rows
from tests.datasets import event, write_exports, write_table

MARCH, DECEMBER = 12 * 2021 + 2, 12 * 2021 + 11


@contextmanager
def unreadable_except(folder: Path, *periods: int):
    """Temporarily corrupt the Parquet files outside the given period partitions.

    Yields a set that is populated on exit with the periods written inside the block.
    """
    readable_partitions = {f"period={period}" for period in periods}
    existing_files = set(folder.rglob("period=*/*.parquet"))
    backups = {
        path: path.read_bytes()
        for path in existing_files
        if path.parent.name not in readable_partitions
    }
    assert len(backups) >= 10
    for path in backups:
        path.write_bytes(b"this is not parquet")
    written_periods = set()
    yield written_periods
    for path, content in backups.items():
        path.write_bytes(content)
    new_files = set(folder.rglob("period=*/*.parquet")) - existing_files
    written_periods.update(
        int(path.parent.name.removeprefix("period=")) for path in new_files
    )


@pytest.fixture
def history(tmp_path) -> str:
    """Write exports with a 19-event burst in the middle of each month, a million IDs apart."""
    return write_exports(
        tmp_path / "exports",
        users_actions_log=[
            event(month * 10**6 + n, date=datetime(2021, month, 15, second=n))
            for month in range(1, 13)
            for n in range(19)
        ],
        users_actions=[dict(id=1, appmod_id=1, to_display=1, installation_id=1)],
        app_users=[dict(id=1, organization_id=1, installation_id=1)],
        installations=[dict(id=1, max_ual=0)],
    )


def write_log_batch(data_dir: str, *rows: dict) -> None:
    path = Path(data_dir, "users_actions_log.parquet", "batch.parquet")
    write_table(path, "users_actions_log", list(rows))


@pytest.mark.parametrize(
    "stream",
    [
        queries.stream_burst_alerts,
        queries.stream_daily_module_usage,
        queries.stream_session_totals,
    ],
)
def test_streaming_merge_touches_only_affected_partitions(
    spark, history, tmp_path, stream
):
    state_dir = tmp_path / "state"
    stream(spark, history, str(state_dir))
    late_event = event(13_000_001, date=datetime(2021, 3, 15, second=59))
    write_log_batch(history, event(13_000_000, date=datetime(2021, 12, 20)), late_event)
    with unreadable_except(state_dir, MARCH, DECEMBER) as written_periods:
        stream(spark, history, str(state_dir))
    assert written_periods - {TOTALS_PERIOD} == {MARCH, DECEMBER}
    assert_matches_sql(
        stream(spark, history, str(state_dir)), load_sql_for_query(stream), history
    )


def test_compacts_only_partitions_exceeding_max_commits(spark, tmp_path):
    def create_batch(value: int, *months: int):
        return create_df(
            spark, "day date, v long", [(date(2021, m, 1), value) for m in months]
        )

    rollup = Rollup(["day"], [], {"v": F.max}, lambda df: df, time="day")
    table = RollupTable(spark, str(tmp_path), rollup, create_batch(0).schema)
    table.results.max_commits = 2
    table.merge(create_batch(1, *range(1, 13)))
    with unreadable_except(tmp_path, MARCH) as written_periods:
        for value in (3, 2):
            table.merge(create_batch(value, 3))
    assert written_periods == {MARCH}
    for backing_table in (table.summaries, table.results):
        assert [
            backing_table.commits_by_period()[month] for month in (MARCH, DECEMBER)
        ] == [[4], [1]]
    assert [value for _, value in sort_rows(table.read())] == [1, 1, 3, *[1] * 9]


def test_late_event_merges_sessions_across_months(spark, tmp_path):
    table = SessionTable(spark, str(tmp_path), timedelta(days=20), max_commits=2)

    def merge_and_get_totals(*day_offsets: int) -> tuple:
        rows = [
            (1, 1, datetime(2021, 1, 1) + timedelta(days=offset))
            for offset in day_offsets
        ]
        table.merge(
            create_df(
                spark, "installation_id long, user_id long, date timestamp_ntz", rows
            )
        )
        ((_, _, session_count, total_seconds, longest_seconds),) = (
            table.read().collect()
        )
        return session_count, total_seconds / 86_400, longest_seconds / 86_400

    assert merge_and_get_totals(0, 20, 40, 55, 95, 115, 135, 300) == (3, 95, 55)
    assert merge_and_get_totals(75) == merge_and_get_totals(75) == (2, 135, 135)
    assert merge_and_get_totals(10, 155) == (2, 155, 155)


def test_covering_ranges_for_sparse_ids_skip_widest_gaps(spark):
    ids = [n * n * 10**6 for n in range(20)]
    covering_ranges = compute_covering_ranges(
        create_df(spark, "id long, installation_id long", [(i, 1) for i in ids])
    )
    assert covering_ranges == [
        {1: IdRange(-1, ids[12])},
        *({1: IdRange(i - 1, i)} for i in ids[13:]),
    ]
