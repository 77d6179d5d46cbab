"""Tests that approximate aggregations stay within tolerance of the exact results."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from siloweave.plain_sql import load_sql
from siloweave.reports import queries
from tests.comparison import sort_rows, fetch_sql_rows
from tests.datasets import write_exports


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write a high-cardinality log with far more users than any sketch can count exactly."""
    export_dir = tmp_path_factory.mktemp("crowded")
    modules = [
        dict(id=n, appmod_id=n, name=f"m{n}", installation_id=1) for n in range(3)
    ]
    lookups = [module | {"source_table": "application_modules"} for module in modules]
    write_exports(export_dir, users_actions=modules, lookup_names=lookups)
    spark.range(400_000).selectExpr(
        "id",
        "IF(id % 2 = 0, bigint(pow(400, rand(1))), pmod(xxhash64(id), 150000)) AS user_id",
        "TIMESTAMP_NTZ '2021-11-01' + make_dt_interval(0, 0, 0, id * 20) AS date",
        "id % 3 AS action_id",
        "1L AS installation_id",
    ).write.mode("append").parquet(str(export_dir / "users_actions_log.parquet"))
    return str(export_dir)


@pytest.fixture(params=["awkward_dir", "sample_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_users_within_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""SELECT level, period_start, count(DISTINCT (installation_id, user_id))
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS level,
                     unnest([date_trunc('month', date), date_trunc('year', date), NULL])::DATE
                         AS period_start
              FROM ({load_sql("siloweave.plans", "user_events")}))
        GROUP BY ALL""",
    )
    estimates = sort_rows(queries.approx_active_users(spark, data_dir))
    for estimate, expected in zip(estimates, sort_rows(exact_rows), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2] == pytest.approx(expected[2], rel=0.04, abs=2)


def test_approx_action_gap_quantiles_within_tolerance(spark, data_dir):
    gaps_by_installation = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT installation_id, list(pause)
            FROM (SELECT installation_id, (epoch_us(date) - lag(epoch_us(date)) OVER (
                        PARTITION BY installation_id, user_id ORDER BY date)) // 1000000 AS pause
                  FROM ({load_sql("siloweave.plans", "user_events")}))
            WHERE pause IS NOT NULL GROUP BY ALL""",
        )
    )
    estimates = sort_rows(queries.approx_action_gap_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (i, p) for i in sorted(gaps_by_installation) for p in (50, 75, 90, 99)
    ]
    for installation_id, percentile, count, seconds in estimates:
        gaps = np.array(gaps_by_installation[installation_id])
        assert count == len(gaps) and seconds in gaps
        assert 100 * np.mean(gaps <= seconds) >= percentile - 0.5
        assert 100 * np.mean(gaps < seconds) <= percentile + 0.5


def test_approx_heavy_users_within_tolerance(spark, data_dir):
    sql = "SELECT installation_id, user_id, count(user_id) FROM users_actions_log GROUP BY ALL"
    exact_counts = {
        (installation_id, user_id): count
        for installation_id, user_id, count in fetch_sql_rows(data_dir, sql)
    }
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row[2:]
        for row in sort_rows(queries.approx_heavy_users(spark, data_dir))
    }
    assert {
        user_key for user_key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for user_key, (estimate, reported_total) in estimates.items():
        assert reported_total == total and exact_counts[user_key] >= 0.001 * total
        assert abs(estimate - exact_counts[user_key]) <= 0.001 * total


def test_approx_module_overlap_within_tolerance(spark, data_dir):
    users_by_module = defaultdict(set)
    for module, *user_key in fetch_sql_rows(
        data_dir,
        f"""SELECT DISTINCT lower(trim(a.appmod, ' ')), l.installation_id, l.user_id
        FROM users_actions_log l
        JOIN ({load_sql("siloweave.plans", "named_actions")}) a
          ON a.installation_id = l.installation_id AND a.id = l.action_id
        WHERE a.appmod IS NOT NULL AND l.user_id IS NOT NULL""",
    ):
        users_by_module[module].add(tuple(user_key))
    estimates = sort_rows(queries.approx_module_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(users_by_module), 2)
    )
    for a, b, union_size, intersection_size in estimates:
        tolerance = max(2, 0.06 * len(users_by_module[a] | users_by_module[b]))
        assert (
            abs(union_size - len(users_by_module[a] | users_by_module[b])) <= tolerance
        )
        assert (
            abs(intersection_size - len(users_by_module[a] & users_by_module[b]))
            <= tolerance
            and 0 <= intersection_size <= union_size
        )
