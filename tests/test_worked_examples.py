"""Tests for audits and reports on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from siloweave.audits import copy_health, integrity, log_order
from siloweave.models.unusual_accounts import build_behavior_features
from siloweave.plans.activity import ActivityRules
from siloweave.reports import engagement, identity, navigation, sessions, volume
from siloweave.schema import ACTIVITY_SCHEMA
from siloweave.session import create_local_df
from siloweave.sources.exports import ExportReader
from tests.comparison import create_df, sort_rows
from tests.datasets import event, write_exports

START = datetime(2021, 1, 31, 23, 30)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_timestamp(minutes: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes)


@pytest.fixture
def log(spark):
    return lambda *rows: create_local_df(
        spark, [list(row.values()) for row in rows], ACTIVITY_SCHEMA
    )


def test_gap_of_exactly_thirty_minutes_continues_session(log):
    log_df = log(
        event(2, date=make_timestamp(0), action=7),
        event(1, date=make_timestamp(0), action=None),
        event(3, date=make_timestamp(30), action=8),
        event(3, date=make_timestamp(30), action=8),
        event(4, date=make_timestamp(60) + ONE_MICROSECOND, action=9),
    )
    assert sort_rows(
        sessions.user_sessions(log_df).drop("installation_id", "user_id")
    ) == [
        (1, make_timestamp(0), make_timestamp(30), 3, None, 8),
        (
            2,
            make_timestamp(60) + ONE_MICROSECOND,
            make_timestamp(60) + ONE_MICROSECOND,
            1,
            9,
            9,
        ),
    ]
    assert sort_rows(navigation.action_transitions(log_df)) == [(1, 7, 8, 1, 1, 1.0)]


def test_peak_concurrency_spans_month_boundary_and_expires_users_at_thirty_minutes(log):
    log_df = log(
        event(1, user=1, date=make_timestamp(10)),
        event(2, user=2, date=make_timestamp(20)),
        event(3, user=3, date=make_timestamp(25)),
        event(4, user=3, date=make_timestamp(40)),
    )
    assert sort_rows(sessions.compute_peak_concurrency(log_df)) == [
        (1, date(2021, 1, 1), 3, make_timestamp(25)),
        (1, date(2021, 2, 1), 2, make_timestamp(40)),
    ]


def test_rolling_active_users_use_seven_and_thirty_day_windows(log):
    log_df = log(
        *(event(n, user=n, date=make_timestamp(days=n)) for n in (0, 6, 7, 29, 30))
    )
    rolling_df = engagement.compute_rolling_active_users(log_df).select(
        "day", "weekly_users", "monthly_users"
    )
    assert [row[1:] for row in sort_rows(rolling_df)] == [
        (1, 1),
        (2, 2),
        (2, 3),
        (1, 4),
        (2, 4),
    ]


def test_lifecycle_counts_new_retained_churned_and_reactivated_users(log):
    log_df = log(*(event(month, date=datetime(2021, month, 5)) for month in (1, 2, 5)))
    monthly_counts = [
        (row[1].month, *row[2:])
        for row in sort_rows(engagement.compute_monthly_lifecycle(log_df))
    ]
    assert monthly_counts == [
        (1, 1, 0, 0, 0),
        (2, 0, 1, 0, 0),
        (3, 0, 0, 0, 1),
        (5, 0, 0, 1, 0),
    ]


def test_funnel_stages_are_strictly_ordered(spark, log, tmp_path):
    action_types = {1: "Write", 2: " transfer"}
    base_row = dict(installation_id=1)
    export_dir = write_exports(
        tmp_path,
        app_users=[
            dict(base_row, id=n, organization_id=1, creation_date=START)
            for n in (1, 2, 3)
        ],
        users_actions=[dict(base_row, id=n, action_type_id=n) for n in action_types],
        lookup_names=[
            dict(base_row, id=n, name=name, source_table="users_actions_types")
            for n, name in action_types.items()
        ],
    )
    reader = ExportReader(spark, export_dir)
    steps = [
        (1, 1, 1),
        (1, 2, 2),
        (2, -5, 9),
        (2, 2, 9),
        (2, 3, 1),
        (2, 4, 2),
        (3, -1, 1),
    ]
    log_df = log(
        *(
            event(n, user_id, make_timestamp(minute), action_id)
            for n, (user_id, minute, action_id) in enumerate(steps)
        )
    )
    funnel_df = engagement.compute_onboarding_funnel(
        reader["users"], log_df, reader["users_actions"], reader["users_actions_types"]
    )
    assert sort_rows(funnel_df) == [(1, 2021, 3, 2, 1, 1, 90.0)]


def test_day_without_events_is_volume_anomaly(log):
    weekly_events = [
        event(10 * w + n, date=make_timestamp(days=7 * w))
        for w in range(8)
        for n in range(2 + w % 2)
    ]
    zero_event_day, single_event_day = sort_rows(
        volume.score_volume_anomalies(
            log(*weekly_events, event(99, date=make_timestamp(days=57)))
        )
    )
    assert zero_event_day[2:] == (
        0,
        2.5,
        pytest.approx(0.5345225),
        pytest.approx(-4.677072),
    )
    assert single_event_day[2:] == (1, 0.0, 0.0, None)


def test_row_exactly_one_day_behind_is_not_late(log):
    dates = [
        make_timestamp(),
        make_timestamp(days=-1),
        make_timestamp(days=-1) - ONE_MICROSECOND,
        None,
        make_timestamp(days=-3) + ONE_MICROSECOND,
    ]
    late_df = log_order.find_late_rows(
        log(*(event(n * 2**20, date=d) for n, d in enumerate(dates)))
    )
    assert sort_rows(late_df.select("id", "days_late")) == [
        (2 * 2**20, 1),
        (4 * 2**20, 2),
    ]


def test_reports_first_longest_id_gap_on_tie(log):
    log_df = log(*(event(row_id) for row_id in (58, 59, 59, 61, 66, 71)))
    assert sort_rows(log_order.summarize_id_gaps(log_df)) == [(1, 5, 3, 9, 4, 62)]


def test_reconciliation_classifies_each_discrepancy_type(spark, log, tmp_path):
    export_dir = write_exports(
        tmp_path,
        app_users=[dict(id=1, organization_id=1, installation_id=1)],
        users_actions=[dict(id=1, to_display=1, installation_id=1)],
    )
    reader = ExportReader(spark, export_dir)
    rules = ActivityRules(reader["users_actions"], reader["users"])
    source_df = log(event(1), event(3, user=None), *map(event, (4, 5, 6, 7)))
    target_df = log(*map(event, (2, 3, 4, 5, 5, 6)), event(4, date=None))

    assert [
        row[1:]
        for row in sort_rows(
            copy_health.reconcile_with_log(source_df, target_df, {1: 6}, rules)
        )
    ] == [
        (1, "missing", 0),
        (2, "gone", 1),
        (3, "unqualified", 1),
        (4, "changed", 2),
        (5, "repeated", 2),
    ]
    duplicates_df = integrity.find_duplicate_keys({"copied": target_df}).select(
        "id", "copies", "versions"
    )
    assert sort_rows(duplicates_df) == [(4, 2, 2), (5, 2, 1)]


def test_clusters_customers_transitively_by_name_and_login_excluding_staff(
    spark, tmp_path
):
    org_names = {
        (1, 9): "Acme ",
        (2, 1): "acme",
        (3, 1): "ann",
        (4, 1): "bob",
        (4, 15): "acme",
    }
    logins = {(2, 1): "BOB", (3, 1): "bob", (4, 1): " ", (4, 15): "bob"}
    export_dir = write_exports(
        tmp_path,
        organizations=[
            dict(installation_id=source_id, id=org_id, name=name)
            for (source_id, org_id), name in org_names.items()
        ],
        app_users=[
            dict(
                installation_id=source_id, id=org_id, organization_id=org_id, name=login
            )
            for (source_id, org_id), login in logins.items()
        ],
    )
    reader = ExportReader(spark, export_dir)
    clusters_df = identity.cluster_customers(reader["organizations"], reader["users"])
    assert sort_rows(clusters_df) == [
        (1, 9, 1, 9, 3),
        (2, 1, 1, 9, 3),
        (3, 1, 1, 9, 3),
        (4, 1, 4, 1, 1),
    ]


def test_distinct_module_count_is_exact_and_ignores_nulls(spark, log):
    action_rows = [(1, 1, 1), (2, 65, 1), (3, None, 1), (4, 1, 1)]
    actions_df = create_df(
        spark, "id long, appmod_id long, installation_id long", action_rows
    )
    log_df = log(
        *(event(n, action=n) for n in (1, 2, 3, 4)), event(5, user=2, action=3)
    )
    features_df = build_behavior_features(log_df, actions_df).select(
        "user_id", "modules_per_day"
    )
    # One observed day, smoothed with a prior of two days with one module each.
    assert sort_rows(features_df) == [(1, (2 + 2) / 3), (2, (0 + 2) / 3)]
