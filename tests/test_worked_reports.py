"""Tests for reports on two small synthetic installations with hand-computed expected rows."""

from datetime import date, datetime
from hashlib import sha256

import pytest

from siloweave.catalog import QUERIES
from siloweave.session import concurrently
from tests.comparison import assert_same_rows
from tests.datasets import make_registry_entry, event, write_exports

BEFORE_HISTORY_START = datetime(2019, 12, 31, 23)  # a Tuesday
NINE, HALF_PAST, TEN = (
    datetime(2021, 1, 11, *time) for time in [(9,), (9, 30), (10,)]
)  # a Monday
NEXT_WEEK = datetime(2021, 1, 18, 9, 59)
FEBRUARY = datetime(2021, 2, 7, 12)  # a Sunday
JULY = datetime(2021, 7, 1)  # a Thursday
START_2022, START_2023 = datetime(2022, 1, 1), datetime(
    2023, 1, 1
)  # a Saturday and a Sunday


def table(column_names: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(["installation_id", *column_names.split()], row, strict=True))
        for row in rows
    ]


TABLES = dict(
    source_registry=[
        make_registry_entry(1, "1"),
        make_registry_entry(2, "3"),
        make_registry_entry(3, "2", connect="0"),
    ],
    installations=[
        dict(id=1, name="north", max_ual=2),
        dict(id=2),
        dict(id=3, max_ual=5),
    ],
    app_users=table(
        "id organization_id name role creation_date is_adminisrator active create_research_group",
        *[(1, 1, 1, "Ann", "breeder", datetime(2021, 1, 10), 1, 1, 1)] * 2,
        (1, 2, 1, "bob", None, datetime(2021, 1, 31), 0, 0, 1),
        (1, 3, 15, "eve", None, datetime(2021, 1, 1), 0, 1, 0),
        (1, 4, None, "", None, None, 0, 1, 1),
        (2, 1, 1, " ann ", None, datetime(2021, 2, 1), None, 1, None),
        (2, 2, 7, "EVE", None, None, 0, 1, 1),
    ),
    organizations=table(
        "id name country_id",
        *[
            (1, 1, "Acme", 1),
            (1, 15, "Vendor", None),
            (2, 1, "Beta", 2),
            (2, 2, "Idle", 9),
        ],
    ),
    lookup_names=table(
        "source_table id name",
        *[(1, "countries", 1, "Peru"), (2, "countries", 2, "PERU ")],
        (0, "application_modules", 1, "Master trials"),
        *[
            (1, "application_modules", 1, "Trials"),
            (1, "application_modules", 2, "Labels"),
        ],
    ),
    users_actions=table(
        "id name path appmod_id to_display",
        *[
            (0, 1, "open", "/o", 1, 1),
            (0, 2, "save", "/s", None, 1),
            (0, 3, "purge", None, 1, 0),
        ],
        *[(1, 1, "open", "/o", 1, 1), (1, 2, "Save", "/s", None, 1)],
        *[(1, 3, "purge", None, 2, None), (1, 4, "local", None, None, 1)],
        *[(2, 1, "open", "/x", 1, 1), (2, 3, "purge", None, None, 1)],
    ),
    users_actions_log=table(
        "id user_id date action_id",
        *[
            (1, 1, 1, BEFORE_HISTORY_START, 1),
            (1, 2, 1, NINE, 1),
            (1, 2, 1, NINE, 1),
            (1, 3, 1, HALF_PAST, 2),
        ],
        *[(1, 4, 2, NEXT_WEEK, 1), (1, 5, 1, JULY, 2), (1, 6, 3, START_2022, 1)],
        *[
            (1, 7, 1, None, 1),
            (1, 8, 1, TEN, 3),
            (1, 9, 4, TEN, 1),
            (1, 10, None, TEN, 1),
        ],
        *[(1, 11, 9, TEN, 99), (1, 12, 2, BEFORE_HISTORY_START, None)],
        *[(2, 1, 1, FEBRUARY, 1), (2, 2, 1, START_2023, 2)],
    ),
    am_ual=table(
        "id user_id date action_id",
        *[
            (1, 2, 1, NINE, 1),
            (1, 2, 1, NINE, 1),
            (1, 2, 9, NINE, 3),
            (1, 3, 1, HALF_PAST, 2),
        ],
        (2, 5, 2, None, 2),
    ),
    research_groups=table(
        "id organization_id",
        *[(1, 1, 1), (1, 2, 1), (1, 3, 1), (1, 4, 1), (1, 5, 15), (1, 6, 1), (2, 1, 1)],
    ),
    base_objects=table(
        "id name user_id",
        *[(1, 1, "wheat", 1), (1, 2, "rye", 2), (1, 3, None, 9), (1, 5, "demo", 3)],
        *[(1, 6, "oat", 3), (2, 1, "rice", 1)],
    ),
    research_records=table(
        "source_table id research_group_id scale_id",
        *[
            (1, "germplasms", n, group_id, None)
            for n, group_id in enumerate([1, 1, 5, 5, 99])
        ],
        *[
            (1, "variables", 1, 1, 7),
            (1, "variables", 2, 1, None),
            (1, "variables", 3, 2, None),
        ],
        *[(1, "field_entities", 1, 1, None), (1, "field_entities", 2, None, None)],
        (2, "field_entities", 1, 1, None),
    ),
    system_configuration=table(
        "research_group_id configuration_key subkey",
        *[(1, 1, "Inheritance", "a")] * 2,
        *[(1, 1, "Inhe\u0301ritance", ""), (1, 2, "INHÉRITANCE", None)],
        *[
            (1, 3, "Inheritance ", "a"),
            (1, 5, "Inheritance\u200b", "a"),
            (1, None, None, "a"),
        ],
    ),
)

EXPECTED = {
    "research_group_profile": [
        (1, 2, "rye", 2, None, 1, 0, 0, 1, 1),
        (1, 3, None, 9, None, None, None, None, 1, 2),
        (1, 6, "oat", 3, None, None, None, None, 1, 3),
        (1, 1, "wheat", 1, 2, 2, 1, 3, 1, 4),
        (15, 5, "demo", 3, 2, None, None, None, 1, 5),
        (1, 1, "rice", 1, None, None, None, None, 2, 1),
    ],
    "field_entity_counts": [(2, 1), (0, 3)],
    "activity_enriched": [
        (2, 1, NINE, 1, 1, "north", "Ann", 1, "Acme", "Peru", "open", "Master trials"),
        (2, 9, NINE, 3, 1, "north", None, None, None, None, None, None),
        (3, 1, HALF_PAST, 2, 1, "north", "Ann", 1, "Acme", "Peru", "save", None),
        (5, 2, None, 2, 2, None, "EVE", 7, None, None, "save", None),
    ],
    "organization_monthly_usage": [
        (1, 1, date(2021, 1, 1), 3, 2, 2, 2, 2 / 3),
        (1, 1, date(2021, 7, 1), 1, 1, 1, 1, 1.0),
        (2, 1, date(2021, 2, 1), 1, 1, 1, 1, 1.0),
    ],
    "organization_usage_change": [
        (1, 1, date(2021, 1, 1), 3, 0, None),
        (1, 1, date(2021, 4, 1), 0, 3, -1.0),
        (1, 1, date(2021, 7, 1), 1, 0, None),
        (2, 1, date(2021, 1, 1), 1, 0, None),
        (2, 1, date(2021, 4, 1), 0, 1, -1.0),
    ],
    "organization_overview": [
        (1, 1, "Acme", 2, 1, 1, 5, 2, 3, 1, 8, JULY),
        (2, 1, "Beta", 1, 1, 0, 1, 0, 0, 1, 2, START_2023),
        (2, 2, "Idle", 0, 0, 0, 0, 0, 0, 0, 0, None),
    ],
    "country_usage_rollup": [
        ("year", "peru", 2021, 5, 3, 2),
        ("country", "peru", None, 5, 3, 2),
        ("total", None, None, 5, 3, 2),
    ],
    "module_adoption": [
        (1, 1, "Trials", 2, 2, NINE, 1.0),
        (1, 2, "Labels", 0, 0, None, 0.0),
    ],
    "top_actions_per_organization": [
        (1, 1, 1, 1, "open", 2, 0.5),
        (1, 1, 2, 2, "Save", 2, 0.5),
        (2, 1, 1, 1, "open", 1, 1.0),
    ],
    "unused_actions": [
        (1, 2, "Save", 2, JULY),
        (1, 4, "local", 0, None),
        (2, 1, "open", 1, FEBRUARY),
        (2, 3, "purge", 0, None),
    ],
    "dormant_accounts": [
        (1, 1, 1, JULY, 549),
        (2, 1, 1, FEBRUARY, 693),
        (2, 2, 7, None, None),
    ],
    "cross_installation_users": [
        ("ann", 2, 2, 0, 8, START_2023),
        ("eve", 2, 2, 1, 1, START_2022),
    ],
    "signup_cohort_retention": [
        (date(2021, 1, 1), 0, 2, 2, 1.0),
        (date(2021, 1, 1), 6, 1, 2, 0.5),
        (date(2021, 2, 1), 0, 1, 1, 1.0),
        (date(2021, 2, 1), 23, 1, 1, 1.0),
    ],
    "research_group_size_distribution": [
        (1, "germplasms", 6, 4, 4, 0, 2, 2, 2),
        (1, "variables", 6, 4, 3, 0, 2, 2, 2),
        (1, "field_entities", 6, 5, 1, 0, 1, 1, 1),
        (2, "germplasms", 1, 1, 0, 0, 0, 0, 0),
        (2, "variables", 1, 1, 0, 0, 0, 0, 0),
        (2, "field_entities", 1, 0, 1, 1, 1, 1, 1),
    ],
    "configuration_key_usage": [
        ("inheritance", 4, 3, 3, "Inheritance", 2),
        ("inheritance ", 1, 1, 1, "Inheritance ", 1),
        ("inheritance\u200b", 1, 1, 1, "Inheritance\u200b", 1),
    ],
    "group_owner_audit": [
        (1, 2, 2, "owner_disabled", 1),
        (1, 3, 9, "no_owner", 0),
        (1, 4, None, "no_object", 0),
        (1, 5, 3, "not_permitted", 2),
        (1, 6, 3, "other_organization", 0),
        (2, 1, 1, "not_permitted", 1),
    ],
    "action_catalog_drift": [
        *[(1, 2, "name", 2), (1, 4, "extra", 0)],
        *[(2, 1, "path", 1), (2, 2, "missing", 1), (2, 3, "visibility", 0)],
    ],
    "source_column_profile": [
        ("users_actions_log", "user_id", 1, 13, 1, 5, 7),
        ("users_actions_log", "date", 1, 13, 1, 7, 4),
        ("users_actions_log", "action_id", 1, 13, 1, 4, 8),
        ("users_actions_log", "user_id", 2, 2, 0, 1, 2),
        ("users_actions_log", "date", 2, 2, 0, 2, 1),
        ("users_actions_log", "action_id", 2, 2, 0, 2, 1),
        ("app_users", "organization_id", 1, 5, 1, 2, 3),
        ("app_users", "name", 1, 5, 0, 4, 2),
        ("app_users", "role", 1, 5, 3, 1, 2),
        ("app_users", "creation_date", 1, 5, 1, 3, 2),
        ("app_users", "active", 1, 5, 0, 2, 4),
        ("app_users", "organization_id", 2, 2, 0, 2, 1),
        ("app_users", "name", 2, 2, 0, 2, 1),
        ("app_users", "role", 2, 2, 2, 0, 0),
        ("app_users", "creation_date", 2, 2, 1, 1, 1),
        ("app_users", "active", 2, 2, 0, 1, 2),
    ],
    "orphan_references": [
        ("users_actions_log.user_id", 1, 13, 1, 1),
        ("users_actions_log.user_id", 2, 2, 0, 0),
        ("users_actions_log.action_id", 1, 13, 1, 1),
        ("users_actions_log.action_id", 2, 2, 0, 1),
        ("app_users.organization_id", 1, 5, 1, 0),
        ("app_users.organization_id", 2, 2, 0, 1),
        ("organizations.country_id", 1, 2, 1, 0),
        ("organizations.country_id", 2, 2, 0, 1),
        ("research_groups.id", 1, 6, 0, 1),
        ("research_groups.id", 2, 1, 0, 0),
        ("research_records.research_group_id", 1, 10, 1, 1),
        ("research_records.research_group_id", 2, 1, 0, 0),
        ("system_configuration.research_group_id", 1, 7, 1, 0),
    ],
    "sync_backlog": [
        (1, 2, 12, 3, 10, BEFORE_HISTORY_START, "interrupted"),
        (2, None, 2, 5, 2, FEBRUARY, "no_watermark"),
        (3, 5, None, None, 0, None, "empty_log"),
    ],
    "activity_exclusion_reasons": [
        *[(1, "already_seen", 2), (1, "no_date", 1), (1, "before_2020", 1)],
        *[(1, "unknown_action", 1), (1, "hidden_action", 1), (1, "unknown_user", 1)],
        *[
            (1, "no_organization", 1),
            (1, "staff", 1),
            (1, "due", 3),
            (2, "no_watermark", 2),
        ],
    ],
}

BUSY_HOURS = {
    (1, 1, 9): (3, 2, 3 / 11),
    (1, 1, 10): (4, 3, 4 / 11),
    (1, 2, 23): (2, 2, 2 / 11),
    (1, 4, 0): (1, 1, 1 / 11),
    (1, 6, 0): (1, 1, 1 / 11),
    (2, 7, 0): (1, 1, 0.5),
    (2, 7, 12): (1, 1, 0.5),
}
EXPECTED["usage_by_weekday_hour"] = [
    (
        installation_id,
        weekday,
        hour,
        *BUSY_HOURS.get((installation_id, weekday, hour), (0, 0, 0.0)),
    )
    for installation_id in (1, 2)
    for weekday in range(1, 8)
    for hour in range(24)
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    export_dir = write_exports(tmp_path_factory.mktemp("tiny"), **TABLES)
    query_results = concurrently(
        spark, lambda name: QUERIES[name](spark, export_dir).collect(), EXPECTED
    )
    return dict(zip(EXPECTED, query_results))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])


def test_audit_sample_selects_fifty_lowest_hashes_per_year(spark, tmp_path):
    events = [
        *map(event, range(80)),
        *[event(90, date=BEFORE_HISTORY_START)] * 2,
        event(91, date=None),
    ]
    export_dir = write_exports(
        tmp_path, users_actions_log=events, am_ual=[event(90, user=5)] * 2
    )
    expected_ids = sorted(
        range(80), key=lambda n: sha256(f"1:{n}".encode()).hexdigest()
    )[:50]
    sample_df = QUERIES["activity_audit_sample"](spark, export_dir).select(
        "id", "copied"
    )
    assert_same_rows(sample_df, [(90, True), *((n, False) for n in expected_ids)])
