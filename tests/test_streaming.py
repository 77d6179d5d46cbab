"""Tests that streaming results match batch results regardless of arrival pattern or restarts."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from siloweave.plain_sql import load_sql_for_query
from siloweave.sources.exports import ExportReader
from siloweave.streaming import activity, queries
from tests.comparison import assert_matches_sql
from tests.datasets import event, write_table

STREAMS = [
    queries.activity_stream_sync,
    queries.stream_burst_alerts,
    queries.stream_daily_module_usage,
    queries.stream_session_totals,
    queries.stream_user_last_seen,
]


def write_log_batch(data_dir: str, name: str, rows: list[dict]) -> None:
    path = Path(data_dir) / "users_actions_log.parquet" / f"{name}.parquet"
    write_table(path, "users_actions_log", rows)


def test_streams_log_partitioned_by_installation(spark, awkward_dir, tmp_path):
    log_df = ExportReader(spark, awkward_dir)["users_actions_log"]
    log_df.write.partitionBy("installation_id").parquet(
        str(tmp_path / "users_actions_log.parquet")
    )
    query_fn = queries.stream_session_totals
    assert_matches_sql(
        query_fn(spark, str(tmp_path)), load_sql_for_query(query_fn), awkward_dir
    )


def test_running_job_picks_up_new_files(spark, awkward_dir, tmp_path):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "exports"))
    log_stream = ExportReader(spark, data_dir).stream(
        "users_actions_log", max_bytes_per_batch=1
    )
    job = activity.build_last_seen_job(log_stream, str(tmp_path / "state"))
    streaming_query = job.follow(every=timedelta(seconds=0.2))
    try:
        write_log_batch(data_dir, "later", [event(1, installation=77)])
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql(
        job.read(), load_sql_for_query(queries.stream_user_last_seen), data_dir
    )
