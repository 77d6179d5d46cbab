"""Test that the models beat simple baselines on holdout periods without data leakage."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from siloweave.models import queries
from siloweave.plain_sql import load_sql
from tests.comparison import assert_same_rows, sort_rows, fetch_sql_rows
from tests.datasets import event, write_exports

USER_EVENTS_SQL = f"({load_sql('siloweave.plans', 'user_events')})"


def read_tables(data_dir: str, *names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in names
    }


def write_exports_before_cutoff(
    data_dir: str, cutoff: datetime, output_dir: Path
) -> str:
    tables = read_tables(data_dir, "users_actions_log", "users_actions")
    pre_cutoff_rows = [
        row
        for row in tables["users_actions_log"]
        if row["date"] and row["date"] < cutoff
    ]
    return write_exports(
        output_dir, **tables | {"users_actions_log": pre_cutoff_rows[::-1]}
    )


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    positive = scores[labels][:, None]
    negative = scores[~labels][None, :]
    return np.mean((positive > negative) + 0.5 * (positive == negative))


def get_churn_ground_truth(data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        f"""SELECT installation_id, user_id,
                   NOT bool_or(date >= '2022-10-01' AND date < '2022-12-30'),
                   -epoch(max(date) FILTER (date < '2022-10-01'))
        FROM {USER_EVENTS_SQL} GROUP BY ALL
        HAVING bool_or(date >= '2022-04-04' AND date < '2022-10-01') ORDER BY ALL""",
    )


def test_churn_scores_cover_recently_active_users(spark, data_dir):
    scores = sort_rows(queries.user_churn_scores(spark, data_dir))
    assert [row[:3] for row in scores] == [
        row[:3] for row in get_churn_ground_truth(data_dir)
    ]
    assert scores and all(0 <= row[3] <= 1 for row in scores)


def test_churn_beats_recency_baseline_without_leakage(spark, sample_dir, tmp_path):
    scores_df = queries.user_churn_scores(spark, sample_dir).drop("churned")
    probability = np.array([row[2] for row in sort_rows(scores_df)])
    _, _, churned, recency = map(np.array, zip(*get_churn_ground_truth(sample_dir)))
    assert area_under_curve(churned, probability) > area_under_curve(churned, recency)
    assert np.mean((probability - churned) ** 2) < churned.var()

    pre_cutoff_dir = write_exports_before_cutoff(
        sample_dir, datetime(2022, 10, 1), tmp_path
    )
    assert_same_rows(
        queries.user_churn_scores(spark, pre_cutoff_dir).drop("churned"), scores_df
    )


def test_churn_probability_defaults_to_half_without_history(spark, tmp_path):
    data_dir = write_exports(
        tmp_path, users_actions_log=[event(1, date=datetime(2022, 9, 1))]
    )
    assert sort_rows(queries.user_churn_scores(spark, data_dir)) == [(1, 1, True, 0.5)]


def test_users_are_assigned_to_nearest_segment_centroid(spark, data_dir):
    module_usage = fetch_sql_rows(
        data_dir,
        f"""SELECT l.installation_id, l.user_id, lower(trim(a.appmod, ' ')), count(DISTINCT l.id)
        FROM users_actions_log l
        JOIN ({load_sql("siloweave.plans", "named_actions")}) a
          ON a.installation_id = l.installation_id AND a.id = l.action_id
        WHERE a.appmod IS NOT NULL AND l.user_id IS NOT NULL GROUP BY ALL""",
    )
    counts = (
        pd.DataFrame(module_usage)
        .pivot(index=[0, 1], columns=2, values=3)
        .fillna(0)
        .sort_index()
    )
    actual = sort_rows(queries.user_segments(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*user, n) for user, n in counts.sum(axis=1).items()
    ]

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    segments = np.array([row[3] for row in actual])
    assert set(segments) == set(range(6))
    centroids = np.stack(
        [profiles[segments == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    nearest_segments = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_segments == segments) >= 0.99


def test_equal_profiles_share_a_segment(spark, tmp_path):
    data_dir = write_exports(
        tmp_path,
        users_actions_log=[event(1, user=1), event(2, user=2), event(3, user=2)],
        users_actions=[dict(id=1, appmod_id=1, installation_id=1)],
        lookup_names=[
            dict(id=1, name="m", source_table="application_modules", installation_id=1)
        ],
    )
    assert sort_rows(queries.user_segments(spark, data_dir)) == [
        (1, 1, 1, 0),
        (1, 2, 2, 0),
    ]


def get_untried_actions(data_dir: str) -> dict[tuple, dict[int, bool]]:
    """Return each user's untried actions, most popular first, flagged if used after the cutoff."""
    candidates = defaultdict(dict)
    for installation_id, user_id, action_id, is_hit in fetch_sql_rows(
        data_dir,
        f"""WITH offered AS (
            SELECT installation_id, id AS action_id FROM users_actions WHERE to_display = 1
        ), used AS (
            SELECT installation_id, user_id, action_id, min(date) < '2022-01-01' AS earlier
            FROM {USER_EVENTS_SQL} e JOIN offered USING (installation_id, action_id) GROUP BY ALL
        ), popular AS (
            SELECT installation_id, action_id, count(*) FILTER (earlier) AS users
            FROM offered LEFT JOIN used USING (installation_id, action_id) GROUP BY ALL
        )
        SELECT installation_id, user_id, action_id, earlier IS NOT NULL
        FROM (SELECT DISTINCT installation_id, user_id FROM used WHERE earlier) known
        JOIN popular USING (installation_id)
        LEFT JOIN used USING (installation_id, user_id, action_id)
        WHERE earlier IS NOT TRUE ORDER BY users DESC, action_id""",
    ):
        candidates[installation_id, user_id][action_id] = is_hit
    return candidates


def test_recommendations_are_untried_visible_actions_ranked_by_score(spark, data_dir):
    candidates = get_untried_actions(data_dir)
    recommendations_by_user = defaultdict(list)
    for row in sort_rows(queries.action_recommendations(spark, data_dir)):
        recommendations_by_user[row[:2]].append(row[2:])
    assert set(recommendations_by_user) == set(candidates)
    for user, recommendations in recommendations_by_user.items():
        ranks, actions, scores = map(list, zip(*recommendations))
        assert ranks == list(range(1, min(5, len(candidates[user])) + 1))
        assert len(set(actions) & set(candidates[user])) == len(actions)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    candidates = get_untried_actions(sample_dir)
    recommendations = sort_rows(queries.action_recommendations(spark, sample_dir))
    hits = sum(candidates[row[:2]][row[3]] for row in recommendations)
    assert hits > 1.3 * sum(
        sum(list(actions.values())[:5]) for actions in candidates.values()
    )

    pre_cutoff_dir = write_exports_before_cutoff(
        sample_dir, datetime(2022, 1, 1), tmp_path
    )
    assert_same_rows(
        queries.action_recommendations(spark, pre_cutoff_dir), recommendations
    )


def get_weekly_ground_truth(data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        """SELECT installation_id, week_start,
                  count(*) FILTER (date >= week_start AND date < week_start + 7),
                  count(*) FILTER (date >= '2021-10-04' AND date < '2022-10-03') / 52
        FROM (SELECT DISTINCT *, DATE '2022-10-03' + 7 * unnest(range(12))::INTEGER AS week_start
              FROM users_actions_log WHERE date >= '2020-01-01')
        GROUP BY installation_id, week_start HAVING min(date) < '2022-10-03' ORDER BY ALL""",
    )


def test_forecast_covers_twelve_weeks_with_actual_volumes(spark, data_dir):
    forecast = sort_rows(queries.installation_load_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        row[:3] for row in get_weekly_ground_truth(data_dir)
    ]
    assert forecast and all(0 <= row[3] < np.inf for row in forecast)


def test_forecast_beats_yearly_mean_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    forecast_df = queries.installation_load_forecast(spark, sample_dir)
    total_abs_error = sum(
        abs(row.actual - row.forecast) for row in forecast_df.collect()
    )
    assert total_abs_error < sum(
        abs(actual - mean) for _, _, actual, mean in get_weekly_ground_truth(sample_dir)
    )

    pre_cutoff_dir = write_exports_before_cutoff(
        sample_dir, datetime(2022, 10, 3), tmp_path
    )
    pre_cutoff_forecast_df = queries.installation_load_forecast(spark, pre_cutoff_dir)
    assert_same_rows(pre_cutoff_forecast_df.drop("actual"), forecast_df.drop("actual"))


@pytest.fixture
def planted_dir(sample_dir, tmp_path) -> str:
    """Write the sample with injected accounts: a script, a shared login and unmarked staff."""
    tables = read_tables(sample_dir, "users_actions_log", "app_users", "users_actions")
    staff_logins = fetch_sql_rows(
        sample_dir, "SELECT mode(name) FROM app_users WHERE organization_id = 15"
    )
    start = datetime(2022, 3, 1, 8)
    activity_patterns = {
        9001: ("robot", [timedelta(seconds=n) for n in range(300)]),
        9002: (
            "lab",
            [timedelta(days=n // 60, minutes=10 * (n % 60)) for n in range(900)],
        ),
        9003: (
            staff_logins[0][0],
            [timedelta(days=n // 4, minutes=n % 4) for n in range(60)],
        ),
    }
    for user_id, (login, offsets) in activity_patterns.items():
        account = dict(
            id=user_id,
            name=login,
            organization_id=1,
            is_adminisrator=1,
            installation_id=1,
        )
        tables["app_users"].append(account)
        tables["users_actions_log"] += [
            event(user_id * 1_000 + n, user_id, start + offset, action=1 + 13 * n % 120)
            for n, offset in enumerate(offsets)
        ]
    return write_exports(tmp_path, **tables)


def test_detects_injected_accounts_with_few_false_positives(spark, planted_dir):
    accounts = queries.unusual_account_detection(spark, planted_dir).collect()
    verdicts = {(row.installation_id, row.user_id): row.verdict for row in accounts}
    injected_verdicts = [verdicts[1, user_id] for user_id in (9001, 9002, 9003)]
    assert injected_verdicts == ["script", "shared_login", "unmarked_staff"]
    assert max(accounts, key=lambda row: row.actions).verdict == "script"
    assert sum(v not in ("ordinary", "staff") for v in verdicts.values()) < 0.08 * len(
        verdicts
    )
