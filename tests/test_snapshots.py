"""Tests for snapshot contents and detection of incomplete snapshots."""

from pathlib import Path

import pytest
from siloweave.jobs import snapshot
from siloweave.jobs.fanout import fan_out_query
from siloweave.jobs.run import import_state
from siloweave.schema import RECORD_TABLES
from siloweave.sources.exports import ExportReader, IncompleteSnapshotError
from siloweave.sources.fleet import FolderFleet
from tests.comparison import create_df


@pytest.fixture
def registry(spark, sites):
    for source_id in (1, 2):
        for table in (
            "research_groups",
            "base_objects",
            "system_configuration",
            *RECORD_TABLES,
        ):
            sites.add(source_id, table, [])
    columns_ddl = "entry_no long, connect string, installation_id string, host string, port string"
    return create_df(
        spark,
        f"{columns_ddl}, user string",
        [(i, "1", str(i), "h", "1", "u") for i in (1, 2)],
    )


def test_snapshot_excludes_passwords_and_keeps_other_new_columns(
    spark, fleet, warehouse, registry, tmp_path, monkeypatch
):
    # The password is a dummy value.
    extra_columns = ("'made-up' AS password_hash", "'x' AS theme")
    original_table = FolderFleet.table
    monkeypatch.setattr(
        FolderFleet,
        "table",
        lambda *args: original_table(*args).selectExpr("*", *extra_columns),
    )
    snapshot.take_snapshot(fleet, warehouse, registry, str(tmp_path / "snapshot"))
    stored_columns = (
        ExportReader(spark, str(tmp_path / "snapshot")).whole("users").columns
    )
    assert "theme" in stored_columns and "password_hash" not in stored_columns


def test_reading_interrupted_snapshot_raises(
    spark, fleet, warehouse, registry, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(snapshot, "concurrently", raise_interrupted)
    snapshot_dir = str(tmp_path / "snapshot")
    with pytest.raises(InterruptedError):
        snapshot.take_snapshot(fleet, warehouse, registry, snapshot_dir)
    assert Path(snapshot_dir, "am_ual.parquet").exists()
    with pytest.raises(IncompleteSnapshotError):
        ExportReader(spark, snapshot_dir)["am_ual"]
