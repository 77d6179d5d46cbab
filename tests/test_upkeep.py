"""Tests for data erasure, recovery after a backup restore, and user history."""

from datetime import datetime
from pathlib import Path

import pytest
from siloweave.jobs import history
from siloweave.jobs.recovery import get_activity_archive_table, recover_restored_sources
from siloweave.sinks.warehouse import FolderWarehouse
from siloweave.sources.exports import ExportReader
from tests.comparison import assert_same_rows, sort_rows
from tests.datasets import event, write_exports


def keys(table) -> list[tuple]:
    return sort_rows(table.read().select("installation_id", "id"))


def test_user_history_is_same_for_bulk_incremental_and_replayed_merges(
    spark, warehouse, tmp_path
):
    def month_start(month: int | None) -> datetime | None:
        return month and datetime(2021, month, 1)

    roles_by_user = {1: ["a", "a", "b", "a"], 2: ["a", None, "a", None]}
    snapshot_rows = [
        dict(
            installation_id=1,
            id=user_id,
            role=role,
            name=f"n{n}",
            refreshed_at=month_start(n),
        )
        for user_id, roles in roles_by_user.items()
        for n, role in enumerate(roles, 2)
        if role
    ]
    events = [event(n, date=month_start(m)) for n, m in enumerate([1, 3, 4, 12, None])]
    export_dir = write_exports(
        tmp_path, user_snapshots=snapshot_rows * 2, users_actions_log=events * 2
    )
    reader = ExportReader(spark, export_dir)
    history_table = history.get_user_history_table(warehouse)
    for month in (2, 3, 3, 4, 5, 4):
        snapshot_df = reader["user_snapshots"].filter(f"month(refreshed_at) = {month}")
        history.merge_user_snapshots(history_table, snapshot_df)

    versions_df = history.add_action_counts(
        history_table.read(), reader["users_actions_log"]
    )
    actual_df = versions_df.select(
        "user_id", "version", "user_role", "valid_from", "valid_to", "actions"
    )
    assert sort_rows(actual_df) == [
        (1, 1, "a", month_start(2), month_start(4), 2),
        (1, 2, "b", month_start(4), month_start(5), 1),
        (1, 3, "a", month_start(5), None, 1),
        (2, 1, "a", month_start(2), month_start(3), 0),
        (2, 2, "a", month_start(4), month_start(5), 0),
    ]
    bulk_table = history.get_user_history_table(FolderWarehouse.fresh(spark))
    assert_same_rows(
        history.merge_user_snapshots(bulk_table, reader["user_snapshots"]),
        history_table.read(),
    )
