"""End-to-end tests for the CLI."""

import pytest

from siloweave.catalog import QUERIES
from siloweave.cli import main
from siloweave.jobs.run import get_load_history_table
from siloweave.sources.exports import ExportReader
from tests.comparison import assert_same_rows, sort_rows


def test_run_continues_after_source_failure_and_reports_it(
    spark, sites, warehouse, tmp_path
):
    registry = tmp_path / "sources.csv"
    registry.write_text(
        "connect,installation_id,host,port,user,password\n1,1,h,1,u,\n1,8,h,1,u,\n"
    )
    sites.add(7, "installations", [dict(id=1, max_ual=1), dict(id=8, max_ual=1)])
    sites.log(1, 1, 2)
    steps = ["catalog", "installations", "users", "organizations", "activity", "export"]
    exit_code = main(
        [
            "run",
            "--folders",
            str(sites.root),
            "--registry",
            str(registry),
            "--steps",
            *steps,
        ]
        + ["--warehouse", warehouse.root, "--reports", str(tmp_path / "reports")]
    )

    history_df = get_load_history_table(warehouse).read()
    loaded_df = history_df.filter("status = 'loaded'").select("step", "row_count")
    assert exit_code == 1 and dict(loaded_df.collect()) == dict(
        zip(steps, [1, 2, 2, 1, 1, 2])
    )
    assert (
        sort_rows(history_df.filter("status = 'failed'").select("installation_id"))
        == [(8,)] * 4
    )
    assert list((tmp_path / "reports").glob("output_*/sheet0/*.csv"))


def test_compact_deduplicates_and_repair_backfills(
    spark, sites, fleet, warehouse, tmp_path
):
    registry = tmp_path / "sources.csv"
    registry.write_text(
        "connect,installation_id,host,port,user,password\n1,1,h,1,u,\n1,2,h,1,u,\n"
    )
    for source_id in (1, 2):
        sites.log(source_id, 1, 2)
    first_rows_df = fleet.read("users_actions_log", [1, 2]).filter("id = 1")
    warehouse.activity.append(first_rows_df.union(first_rows_df))
    warehouse.watermarks.advance({1: 2, 2: 2})
    sites.damage(2, "users")

    def read_activity_keys() -> list[tuple]:
        return sort_rows(warehouse.activity.read().select("installation_id", "id"))

    assert main(["compact", "--warehouse", warehouse.root]) == 0
    assert read_activity_keys() == [(1, 1), (2, 1)]
    source_args = ["--folders", str(sites.root), "--registry", str(registry)]
    assert main(["repair", *source_args, "--warehouse", warehouse.root]) == 1
    assert read_activity_keys() == [(1, 1), (1, 2), (2, 1)]


def test_catalog_queries_match_on_snapshot_and_sources(
    spark, awkward_dir, warehouse, tmp_path
):
    path_args = ["--exports", awkward_dir, "--warehouse", warehouse.root]
    snapshot_dir = str(tmp_path / "snapshot")
    main(["adopt", *path_args])
    main(["run", *path_args, "--steps", "installations"])
    assert main(["snapshot", *path_args, "--to", snapshot_dir]) == 0

    is_enabled = "installation_id BETWEEN 1 AND 6"
    for name in (
        "activity_reconcile",
        "research_group_profile",
        "action_catalog_drift",
    ):
        snapshot_df, source_df = (
            QUERIES[name](spark, d) for d in (snapshot_dir, awkward_dir)
        )
        assert_same_rows(snapshot_df.filter(is_enabled), source_df.filter(is_enabled))
    assert (
        "password" not in ExportReader(spark, snapshot_dir)["source_registry"].columns
    )
    with pytest.raises(FileExistsError):
        main(["snapshot", *path_args, "--to", snapshot_dir])


def test_queries_can_be_listed_shown_and_exported(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    main(["query", "highest_log_ids", "--exports", awkward_dir])
    main(
        [
            "query",
            "highest_log_ids",
            "--exports",
            awkward_dir,
            "--reports",
            str(tmp_path),
        ]
    )
    stdout = capsys.readouterr().out
    assert "user_sessions" in stdout and "max_id" in stdout
    assert list(tmp_path.glob("output_*/highest_log_ids/*.csv"))


def test_guard_formulas_flag_escapes_csv_formulas(spark, awkward_dir, tmp_path):
    query_args = [
        "fanout_query",
        "--exports",
        awkward_dir,
        "--sql",
        "SELECT '=1+1' AS cell",
    ]
    main(["query", *query_args, "--reports", str(tmp_path), "--guard-formulas"])
    lines = [
        line
        for path in tmp_path.rglob("*.csv")
        for line in path.read_text().splitlines()
    ]
    assert {line.partition(",")[0] for line in lines} == {"cell", "'=1+1"}


def test_query_accepts_only_supported_options(spark, awkward_dir, capsys):
    main(
        [
            "query",
            "fanout_query",
            "--exports",
            awkward_dir,
            "--sql",
            "SELECT 41 + 1 AS answer",
        ]
    )
    assert "42" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(
            ["query", "fanout_query", "--exports", awkward_dir, "--as-of", "2023-01-01"]
        )


@pytest.mark.parametrize(
    "arguments", [["--jdbc"], ["--exports", "x", "--steps", "export"]]
)
def test_run_fails_fast_on_missing_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", "--warehouse", "unused", *arguments])
