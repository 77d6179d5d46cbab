"""Tests for fan-out queries, which evaluate ad-hoc SQL separately for each installation."""

from datetime import datetime

import pytest

from siloweave.jobs.fanout import AllSourcesFailed, export_fan_out_result, fan_out_query
from siloweave.sources.exports import ExportReader
from siloweave.sources.fleet import ExportFleet, FolderFleet
from tests.comparison import assert_same_rows, sort_rows, fetch_sql_rows

SOURCE_IDS = [1, 2, 6]
QUERIES = [
    "SELECT count(*) AS n FROM organizations",
    "SELECT count(*) AS n, max(id) AS top FROM organizations HAVING count(*) < 3",
    "SELECT DISTINCT count(*) + 1 AS n FROM organizations ORDER BY n LIMIT 1",
    "SELECT count(*) AS n, rank() OVER (ORDER BY count(*)) AS place FROM organizations",
    "SELECT coalesce(max(id), -1) AS top FROM organizations WHERE false",
    "SELECT count(*) AS n FROM organizations o JOIN installations i ON i.id = o.id",
    "SELECT n FROM (SELECT count(*) AS n FROM organizations) t WHERE n = 0",
    "SELECT count(*) AS n FROM app_users UNION ALL SELECT count(*) FROM research_groups",
    "SELECT DISTINCT role FROM app_users",
    "SELECT 1 AS one FROM app_users LIMIT 2",
    "SELECT id FROM organizations ORDER BY id DESC LIMIT 2 OFFSET 1",
    "SELECT id FROM organizations ORDER BY id OFFSET 4",
    "SELECT id FROM organizations ORDER BY coalesce(country_id, 0), id LIMIT 2",
    "SELECT to_display FROM users_actions GROUP BY 1 ORDER BY count(*) DESC, max(id) LIMIT 1",
    "SELECT id, rank() OVER (ORDER BY id) AS place FROM organizations",
    "SELECT id FROM organizations EXCEPT SELECT organization_id FROM app_users",
    "SELECT id FROM organizations WHERE id NOT IN (SELECT id FROM research_groups)",
    "SELECT id, (SELECT max(id) FROM app_users) AS top FROM organizations",
    "SELECT o.id, role FROM organizations o FULL JOIN app_users ON organization_id = o.id",
    "SELECT o.id, role FROM organizations o LEFT JOIN app_users ON organization_id = o.id",
    "SELECT o.id, hosting FROM organizations o LEFT JOIN installations i ON i.id = o.id",
    "SELECT role, active, count(*) AS n FROM app_users GROUP BY role, ROLLUP (active)",
    "WITH named AS (SELECT * FROM app_users WHERE name <> '{x}') SELECT id FROM named -- note",
    "SELECT count(*) AS n FROM installations",
    "SELECT extract(year FROM creation_date) AS y, count(*) AS n FROM app_users GROUP BY 1",
    "SELECT id FROM organizations WHERE EXISTS (TABLE research_groups)",
    "SELECT 1 AS one;",
]


@pytest.mark.parametrize("sql", QUERIES)
def test_combined_exports_match_per_source_results(spark, awkward_dir, sql):
    tables = ("organizations", "app_users", "research_groups", "users_actions")
    expected = []
    for source_id in SOURCE_IDS:
        ctes = [
            f"{t} AS (FROM main.{t} WHERE installation_id = {source_id})"
            for t in tables
        ]
        source_sql = (
            f"WITH {', '.join(ctes)} SELECT *, {source_id} FROM ({sql.rstrip(';')}\n)"
        )
        expected += fetch_sql_rows(awkward_dir, source_sql)
    assert_same_rows(
        fan_out_query(
            ExportFleet(ExportReader(spark, awkward_dir)), SOURCE_IDS, sql
        ).rows,
        expected,
    )


def test_overwrites_installation_id_and_renames_duplicate_columns(
    spark, awkward_dir, fleet
):
    sql = "SELECT 'x' AS installation_id, id, id, id AS `a.b` FROM organizations WHERE id = 1"
    for source_fleet in (fleet, ExportFleet(ExportReader(spark, awkward_dir))):
        result_df = fan_out_query(source_fleet, [1], sql).rows
        assert result_df.columns == ["id", "id_2", "a.b", "installation_id"]
        assert sort_rows(result_df) == [(1, 1, 1, 1)]


def test_failing_source_is_skipped_and_reported(sites, fleet):
    sites.damage(2, "organizations")
    result = fan_out_query(
        fleet, [1, 2, 8, 1], "SELECT name FROM organizations WHERE id = 1"
    )
    assert sort_rows(result.rows) == [("farm1", 1)]
    assert [o.status for o in result.outcomes] == ["loaded", "failed", "failed"]


def test_raises_when_all_sources_fail(spark, awkward_dir):
    with pytest.raises(AllSourcesFailed, match="misspelt"):
        fan_out_query(
            ExportFleet(ExportReader(spark, awkward_dir)),
            [1, 2],
            "SELECT misspelt FROM users",
        )


def test_export_indexes_rows_from_zero_per_source(fleet, tmp_path):
    result_df = fan_out_query(
        fleet, [1, 2], "SELECT id AS `o.id`, name FROM organizations"
    ).rows
    exported_df = export_fan_out_result(
        result_df, str(tmp_path), ["name"], now=datetime(2023, 4, 5, 6, 7, 8)
    )
    expected = [
        (0, 15, None, 1),
        (1, 1, "farm1", 1),
        (0, 15, None, 2),
        (1, 1, "farm2", 2),
    ]
    assert_same_rows(exported_df, expected)
    assert list((tmp_path / "output_230405_060708" / "sheet0").glob("*.csv"))


def test_database_names_are_resolved_from_registry(spark, awkward_dir, sites):
    sql = "SELECT app.organizations.id, 'app.organizations' FROM `app` . organizations WHERE id = 1"
    folder_fleet = FolderFleet(spark, str(sites.root), {2: "app", 3: "App"})
    for source_fleet in (folder_fleet, ExportFleet(ExportReader(spark, awkward_dir))):
        result = fan_out_query(source_fleet, [1, 2, 3], sql)
        assert sort_rows(result.rows) == [(1, "app.organizations", 2)]
        assert [o.status for o in result.outcomes] == ["failed", "loaded", "failed"]
