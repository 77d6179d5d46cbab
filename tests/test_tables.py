"""Tests for Parquet tables, rollups and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day

from siloweave.jobs.marts import merge_daily_usage
from siloweave.schema import ACTIVITY_SCHEMA, BIGINT, columns
from siloweave.session import create_local_df
from siloweave.sinks.rollups import Rollup, RollupTable
from siloweave.sinks.tables import KeyedTable, TableLayout, ParquetTable
from siloweave.storage import materialize, get_shared_folder
from tests.comparison import sort_rows
from tests.datasets import event

KEY_VALUE_SCHEMA = columns(k=BIGINT, v=BIGINT)


@pytest.mark.parametrize("layout", [TableLayout(), TableLayout(["k"], ["k", "v % 2"])])
def test_append_accumulates_rows_and_replace_overwrites(spark, tmp_path, layout):
    table = ParquetTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, layout)
    assert sort_rows(table.read()) == []
    for rows in ([(1, 1)], [], [(1, 1), (2**40, 2)]):
        table.append(create_local_df(spark, rows, KEY_VALUE_SCHEMA))
    before_df = table.read()
    table.replace(before_df.distinct())
    assert sort_rows(table.read()) == [(1, 1), (2**40, 2)]
    assert sort_rows(before_df) == [(1, 1), (1, 1), (2**40, 2)]


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(99).selectExpr("IF(id = 98, raise_error('stopped'), id) AS id")
        )
    table.append(spark.range(2, 3))
    assert sort_rows(table.read()) == [(0,), (1,), (2,)]
    assert [Path(folder).name for folder in table.superseded_folders()] == ["commit=2"]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, str(tmp_path)).read()


def test_latest_upsert_wins_with_nulls_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_commits=2)
    expected = {}
    for rows in ([(1, 1), (2, 2)], [(1, None)], [(3, 3)], [(2, 0)]):
        table.upsert(create_local_df(spark, rows, KEY_VALUE_SCHEMA))
        expected |= dict(rows)
        assert sort_rows(table.read()) == sorted(expected.items())
    assert len(table.live_commits()) == 2


def test_rollup_is_correct_after_summary_compaction(spark, tmp_path):
    table = RollupTable(
        spark,
        str(tmp_path),
        Rollup(["k"], [], {"v": F.max}, lambda df: df),
        KEY_VALUE_SCHEMA,
    )
    table.results.max_commits = 1
    for rows in ([(1, 5), (2, 1)], [(1, 3)], [(2, 4), (1, 4)]):
        table.merge(create_local_df(spark, rows, KEY_VALUE_SCHEMA))
    assert sort_rows(table.read()) == [(1, 5), (2, 4)]
    assert len(table.summaries.live_commits()) == 1


def test_merge_daily_usage_is_idempotent(spark, tmp_path):
    def merge(load_no: int, *rows: dict) -> list[tuple]:
        log_df = create_local_df(
            spark, [list(row.values()) for row in rows], ACTIVITY_SCHEMA
        )
        daily_usage_df = merge_daily_usage(str(tmp_path), log_df, load_no)
        return sort_rows(daily_usage_df.select(day("day"), "actions", "active_users"))

    late_and_new_events = (
        event(900),
        event(901, user=None),
        event(902, date=datetime(2021, 1, 2)),
    )
    assert merge(1, event(1), event(2, user=2)) == [(1, 2, 2)]
    assert (
        merge(2, *late_and_new_events)
        == merge(3, *late_and_new_events)
        == merge(4)
        == [(1, 4, 2), (2, 1, 1)]
    )


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        folder in path for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
