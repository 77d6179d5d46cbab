"""Tests for the physical plan properties that determine whether a query scales."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from siloweave.catalog import QUERIES
from siloweave.operators import joins, sequences
from siloweave.operators.joins import fits_broadcast
from siloweave.plans.activity import ActivityRules
from siloweave.reports.identity import match_organization_names
from siloweave.reports.navigation import action_transitions, extract_transitions
from siloweave.sources.exports import ExportReader
from siloweave.sources.fleet import ExportFleet
from tests.comparison import create_df, sort_rows


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_log_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "users_actions_log.parquet" in node]


def test_activity_delta_pushes_down_filters_and_avoids_sort_merge_join(plan_of):
    plan = plan_of("activity_delta")
    (scan,) = find_log_scans(plan)
    assert "GreaterThanOrEqual(date,2020-01-01" in scan
    assert re.search(r"EqualTo\(installation_id,\d+\),GreaterThan\(id,\d+\)", scan)
    assert "SortMergeJoin" not in plan


def test_user_join_is_salted_above_broadcast_threshold(plan_of, as_if_huge):
    plan = plan_of("activity_delta")
    assert re.search(r"hashpartitioning\(installation_id#\w+, _word#\w+, _salt", plan)
    assert not re.search("BroadcastHashJoin (LeftSemi|Inner)", plan)


def test_packed_user_ids_fit_broadcast_threshold(
    spark, sample_dir, tmp_path, session_settings, capsys
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    users_df = spark.range(10**6).selectExpr(
        "id", "id AS organization_id", "1L AS installation_id"
    )
    users_df.write.parquet(str(tmp_path / "users"))
    reader = ExportReader(spark, sample_dir)
    rules = ActivityRules(
        reader["users_actions"], spark.read.parquet(str(tmp_path / "users"))
    )
    assert not fits_broadcast(rules.customers())
    rules.keep(reader["users_actions_log"]).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_per_source_limit_applies_before_shuffle(plan_of):
    assert re.search(r"row_number\(.*\), 100, Partial", plan_of("next_log_rows"))


def test_per_source_limit_prefilters_backlog_with_broadcast_semi_join(plan_of):
    plan_tree = plan_of("next_log_rows").partition("\n\n")[0]
    assert re.search(
        r"LeftSemi.*BroadcastExchange.*WindowGroupLimit", plan_tree, re.DOTALL
    )
    assert plan_tree.partition("Scan parquet")[0].count(" Exchange") == 1


def test_pending_log_pushes_down_watermark_filters(plan_of):
    (scan,) = find_log_scans(plan_of("pending_log"))
    assert re.search(r"EqualTo\(installation_id,\d+\),GreaterThan\(id,\d+\)", scan)


def test_source_groups_uses_single_scan(plan_of):
    assert plan_of("source_groups").count("research_groups.parquet") == 1


def test_matches_for_skewed_name_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    rows = [
        (100 + n, "acme seeds", installation_id)
        for installation_id in (1, 2)
        for n in range(200)
    ]
    pairs_df = match_organization_names(
        create_df(spark, "id long, name string, installation_id long", rows)
    )
    partition_sizes = (
        pairs_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        pairs_df.distinct().count()
        == sum(count for _, count in partition_sizes)
        == 200 * 200
    )
    assert max(count for _, count in partition_sizes) < 200 * 200 / 4


def test_sessions_avoid_sort_before_shuffle_and_transitions_shuffle_log_once(plan_of):
    def get_plan_from_scan_to(node: str, query_name: str) -> str:
        return plan_of(query_name).partition("Scan parquet")[0].rpartition(node)[2]

    assert "Sort" not in get_plan_from_scan_to("Exchange", "user_sessions")
    assert get_plan_from_scan_to("Window", "action_transitions").count("Exchange") == 1


def test_transition_extraction_bounds_partition_size_for_large_log(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 400)
    rows = [
        (n, n // 3, datetime(2021, 1, 1, 9, n % 3 * 20), n % 3, 1)
        for n in range(12_000)
    ]
    schema = "id long, user_id long, date timestamp_ntz, action_id long, installation_id long"
    log_df = create_df(spark, schema, rows)
    partition_sizes_df = (
        extract_transitions(log_df)
        .withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 400
    assert sort_rows(action_transitions(log_df)) == [
        (1, n, n + 1, 4_000, 4_000, 1.0) for n in (0, 1)
    ]


@pytest.mark.parametrize("scripts", [0, 1])
def test_transition_user_counts_scale_partitions_with_input_size(
    spark, monkeypatch, capsys, scripts
):
    monkeypatch.setattr(sequences, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 300)
    rows = [
        (n, n // 4, datetime(2021, 1, 1, 9, n % 4 * 15), n % 2, 1) for n in range(6_000)
    ]
    start = datetime(2021, 1, 2)
    rows += [
        (-1 - n, -1, start + timedelta(minutes=n), n % 2, 1)
        for n in range(3_000 * scripts)
    ]
    schema = "id long, user_id long, date timestamp_ntz, action_id long, installation_id long"
    transitions_df = action_transitions(create_df(spark, schema, rows))
    assert sort_rows(transitions_df) == [
        (1, 0, 1, 3_000 + 1_500 * scripts, 1_500 + scripts, 1.0),
        (1, 1, 0, 1_500 + 1_499 * scripts, 1_500 + scripts, 1.0),
    ]
    transitions_df.explain()
    # Match shuffles keyed on plain columns. The expression-keyed one only merges hot users' counts.
    shuffles = re.findall(
        r"hashpartitioning\(([\w#, ]*), (\d+)\)", capsys.readouterr().out
    )
    partition_counts = {
        int(count)
        for keys, count in shuffles
        if "user_id" in keys and "to_action_id" in keys
    }
    assert partition_counts == {len(rows) // 300}


def test_log_id_gaps_reads_only_key_columns(plan_of):
    scans = find_log_scans(plan_of("log_id_gaps"))
    assert scans and all(
        "struct<id:bigint,installation_id:bigint>" in scan for scan in scans
    )


def test_ad_hoc_query_scans_each_table_once_for_all_sources(plan_of):
    assert plan_of("organizations_per_country").count("organizations.parquet") == 1


def test_sql_keyword_inside_function_does_not_add_scans(spark, sample_dir, capsys):
    sql = "SELECT extract(year FROM date), count(*) FROM users_actions_log GROUP BY 1"
    ExportFleet(ExportReader(spark, sample_dir)).query(sql, [1, 2, 3]).explain(
        "formatted"
    )
    assert len(find_log_scans(capsys.readouterr().out)) == 1


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT l.id, u.name FROM users_actions_log l LEFT JOIN users u ON u.id = l.user_id",
        "SELECT id FROM users_actions_log WHERE user_id IN (SELECT id FROM users)",
    ],
)
def test_per_source_query_uses_partition_pruning(spark, sample_dir, capsys, sql):
    ExportFleet(ExportReader(spark, sample_dir)).query(sql, [1, 2, 3]).explain(
        "formatted"
    )
    scans = [
        node for node in capsys.readouterr().out.split("\n\n") if "Location:" in node
    ]
    partition_filter_pattern = r"PartitionFilters: .*\(installation_id#\w+ = (\d)\)"
    assert sorted(re.search(partition_filter_pattern, scan)[1] for scan in scans) == [
        *"112233"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "action_catalog_drift",
        "action_transitions",
        "active_users_rolling",
        "activity_reconcile",
        "country_usage_rollup",
        "late_activity",
        "numbered_log",
        "organization_monthly_usage",
        "peak_concurrent_users",
        "usage_by_weekday_hour",
        "user_sessions",
    ],
)
def test_log_queries_avoid_python_udfs_and_use_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan_of(name))
