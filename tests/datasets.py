"""Builders for test exports. All names, hosts and passwords are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "": pa.int64(),
    "text": pa.string(),
    "flag": pa.int32(),
    "time": pa.timestamp("us"),
}
_LOG_SCHEMA_SPEC = "id user_id date:time action_id installation_id"
_USERS_SCHEMA_SPEC = (
    "id organization_id name:text role:text language_id creation_date:time"
    " is_adminisrator:flag active:flag create_research_group:flag varieties:flag"
)
_SCHEMA_SPECS = {
    "source_registry": "entry_no connect:text installation_id:text name:text host:text port:text"
    " database:text user:text password:text ssh_host:text ssh_port:text ssh_user:text"
    " ssh_password:text",
    "installations": "id name:text hosting:text max_ual",
    "users_actions_log": _LOG_SCHEMA_SPEC,
    "am_ual": _LOG_SCHEMA_SPEC,
    "app_users": f"{_USERS_SCHEMA_SPEC} installation_id",
    "user_snapshots": f"{_USERS_SCHEMA_SPEC} refreshed_at:time installation_id",
    "erasure_requests": "request_no organization_id requested_at:time installation_id",
    "source_columns": "installation_id table_name:text column_name:text column_type:text"
    " ordinal_position:flag",
    "organizations": "id name:text country_id notes:text installation_id",
    "users_actions": "id name:text path:text arguments:text action_type_id category_id appmod_id"
    " to_display:flag installation_id",
    "lookup_names": "id name:text source_table:text installation_id",
    "research_groups": "id organization_id installation_id",
    "base_objects": "id name:text user_id installation_id",
    "research_records": "id research_group_id scale_id source_table:text installation_id",
    "system_configuration": "research_group_id configuration_key:text subkey:text"
    " configuration_value:text installation_id",
}
SCHEMAS = {
    table: pa.schema(
        [(c.partition(":")[0], _ARROW_TYPES[c.partition(":")[2]]) for c in spec.split()]
    )
    for table, spec in _SCHEMA_SPECS.items()
}

# Strings chosen to exercise edge cases in CSV handling and comparisons.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "007",
    "=1+1",
    "-2",
    "@home",
    "'quoted",
    ' "a", b ',
    '""',
    "back\\slash\\",
    "tab\tstop",
    "two\nlines",
    "dos\r\nlines\r",
    "#hash",
    "種苗 🌱",
    "é" * 255,
]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file. Missing columns are filled with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_exports(folder: Path, **tables: list[dict]) -> str:
    """Write all export tables. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(
            folder / f"{table}.parquet" / "part-0.parquet", table, tables.get(table, [])
        )
    return str(folder)


def event(row_id, user=1, date=datetime(2021, 1, 1), action=1, installation=1) -> dict:
    """Build an activity log row."""
    return dict(
        id=row_id,
        user_id=user,
        date=date,
        action_id=action,
        installation_id=installation,
    )


def make_registry_entry(entry_no: int, installation_id, **overrides) -> dict:
    """Build a registry entry that is enabled by default."""
    defaults = dict(connect="1", host="db.example.invalid", port="3306", user="reader")
    return {
        **defaults,
        "entry_no": entry_no,
        "installation_id": installation_id,
        **overrides,
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with boundary values and ids that collide across installations."""
    rng = random.Random(seed)
    source_ids = [1, 2, 3, 4, 5, 9]

    def generate_rows(ids, installations=source_ids, **choices) -> list[dict]:
        return [
            dict(
                id=row_id,
                installation_id=source_id,
                **{k: rng.choice(v) for k, v in choices.items()},
            )
            for source_id in installations
            for row_id in ids
            if rng.random() < 0.93
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    flags = [1, 1, 1, 1, 0, 2, None]
    small_ids = [1, 2, 3, 4, 99, None]
    usernames = [
        *EDGE_CASE_TEXTS[:3],
        "ann",
        " ANN",
        "Änn",
        *(f"user{n}" for n in range(60)),
    ]
    org_names = [
        "acme seeds",
        "Acme Seeds ",
        "acme seed",
        "acne sseds",
        "ácme seeds",
        "agro",
        "agros",
    ]
    lookups = {
        "countries": ["Peru", "PERU ", "Chad", "", None],
        "application_modules": ["Trials", "trials ", "Labels", "Crosses", None],
        "users_actions_categories": EDGE_CASE_TEXTS,
        "users_actions_types": [
            "Read",
            "Write",
            "WRITE ",
            "Transfer",
            "transfer",
            None,
        ],
    }
    log = [
        row for source_id in source_ids for row in _make_edge_case_log(rng, source_id)
    ]
    copied_rows = [
        row for row in log if rng.random() < (0.7 if row["id"] <= 120 else 0.05)
    ]
    for row in rng.sample(copied_rows, 40):
        changes = [{"user_id": None}, {"action_id": 2}, {"date": None}, {"id": -500}]
        copied_rows.append(row | rng.choice(changes))
    watermarks = {1: 120, 2: 0, 3: None, 5: 2**50, 6: 10, 7: None, 9: 64}

    tables = dict(
        source_registry=[
            make_registry_entry(1, "1", connect="0", name=' "first", one\r\n'),
            make_registry_entry(
                2, "1", name="é", password="made-up,secret", ssh_host=" "
            ),
            make_registry_entry(4, "001", name=""),
            make_registry_entry(5, "002", database="app"),
            make_registry_entry(6, "3", database="App"),
            make_registry_entry(7, "4", database="app", ssh_host=""),
            make_registry_entry(8, "5"),
            make_registry_entry(
                9, "6", database="app", ssh_host="gate.example.invalid"
            ),
            make_registry_entry(10, "9", connect="1 "),
            make_registry_entry(11, "9\n"),
            make_registry_entry(12, "٩"),
            make_registry_entry(13, "1234567890"),
            make_registry_entry(14, None),
            make_registry_entry(15, "9", port=""),
        ],
        installations=[
            dict(
                id=source_id,
                name=rng.choice(EDGE_CASE_TEXTS),
                hosting="cloud",
                max_ual=watermark,
            )
            for source_id, watermark in watermarks.items()
        ],
        users_actions_log=with_duplicates(log),
        am_ual=with_duplicates([*copied_rows, event(1, installation=8)]),
        app_users=with_duplicates(
            generate_rows(
                range(1, 9),
                organization_id=[1, 1, 2, 3, 15, 99, None],
                name=usernames,
                role=["breeder", "Breeder", "", None],
                language_id=small_ids,
                creation_date=[None, *_BOUNDARY_TIMESTAMPS],
                is_adminisrator=flags,
                active=flags,
                create_research_group=flags,
                varieties=flags,
            )
        ),
        organizations=generate_rows(
            [-1, 1, 2, 3, 4, 15, 2**40],
            name=EDGE_CASE_TEXTS + org_names,
            country_id=small_ids,
            notes=EDGE_CASE_TEXTS,
        ),
        users_actions=generate_rows(
            [1, 2, 3, 4, 5, 6, 10, 11, 12, 129],
            [0, *source_ids, 6],
            name=["open", "open", "open", "Open", None, "é" * 255],
            path=["/a", "/a", "/a", "/a", None],
            arguments=EDGE_CASE_TEXTS,
            action_type_id=small_ids,
            category_id=small_ids,
            appmod_id=small_ids,
            to_display=flags,
        )
        + [dict(id=13, name="x" * 256, installation_id=2)],
        lookup_names=[
            row
            for table, names in lookups.items()
            for row in generate_rows(
                range(1, 5), [0, *source_ids], name=names, source_table=[table]
            )
        ],
        research_groups=generate_rows(
            [-3, *range(1, 8), 2**40], organization_id=small_ids
        ),
        base_objects=generate_rows(
            [-3, *range(1, 10), 2**40], name=EDGE_CASE_TEXTS, user_id=small_ids
        ),
        research_records=[
            row
            for table in ("germplasms", "variables", "field_entities", "other")
            for row in generate_rows(
                range(9),
                research_group_id=small_ids,
                scale_id=[1, None],
                source_table=[table],
            )
        ],
        system_configuration=generate_rows(
            range(20),
            research_group_id=small_ids,
            configuration_key=[
                *(
                    "Inheritance",
                    "INHERITANCE",
                    "Inh\u00e9ritance",
                    "Inhe\u0301ritance",
                ),
                *("Inheritance ", "InheritanceMode", "Météo", "meteo", "", None),
            ],
            subkey=["a", "", None],
        ),
    )
    snapshots = [
        user
        for refreshed_at in _BOUNDARY_TIMESTAMPS[2:8]
        for user in generate_rows(
            range(1, 7),
            rng.sample(source_ids, 4),
            organization_id=[1] * 8 + [2, None],
            role=["breeder"] * 8 + ["breeder ", None],
            name=usernames,
            refreshed_at=[refreshed_at],
        )
    ]
    requests = [(1, 1), (1, 1), (2, None), (3, 2), (4, 1), (8, 1), (9, 99)]
    return tables | dict(
        user_snapshots=with_duplicates(snapshots),
        erasure_requests=[
            dict(
                request_no=request_no,
                installation_id=source_id,
                organization_id=organization_id,
            )
            for request_no, (source_id, organization_id) in enumerate(requests)
        ],
        source_columns=[
            column | dict(table_name=table, column_name=name)
            for table, table_source_ids in [
                ("users", [0, *source_ids]),
                ("Users", source_ids),
                ("countries", [0, 1]),
            ]
            for name in ("id", " ID", "name", "notes", "größe")
            for column in generate_rows(
                [1], table_source_ids, column_type=["int", "int", "INT ", "text", None]
            )
            if rng.random() < 0.8
        ],
    )


# Year and month boundaries, report cutoffs, and New York DST transitions.
_BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2019, 12, 31, 23, 59, 59, 999_999),
    datetime(2020, 1, 1),
    datetime(2021, 3, 14, 1, 45),
    datetime(2021, 11, 7, 0, 45),
    datetime(2021, 11, 30, 23, 40),
    datetime(2021, 12, 31, 23, 30),
    datetime(2022, 9, 30, 23, 30),
    datetime(2022, 10, 3),
    datetime(2022, 12, 31, 23, 30),
]
_GAP_SECONDS = [
    0,
    0,
    1e-6,
    1,
    59.5,
    600,
    1799.999_999,
    1800,
    1800,
    1800.000_001,
    86_400,
    7 * 86_400,
]


def _make_edge_case_log(rng: random.Random, source_id: int) -> list[dict]:
    log, row_id = [], -70
    for visit in range(30):
        user = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 99, None])
        event_time = rng.choice(_BOUNDARY_TIMESTAMPS)
        is_burst = visit == 20
        for _ in range(25 if is_burst else rng.randint(1, 9)):
            row_id += (
                rng.choice([1] * 20 + [2, 3, 64]) if rng.random() > 0.004 else 2**33
            )
            date = event_time if rng.random() > 0.05 else None
            log.append(
                event(
                    row_id,
                    user,
                    date,
                    rng.choice([1, 2, 3, 4, 10, 129, 99, None]),
                    source_id,
                )
            )
            event_time += timedelta(
                seconds=0.25 if is_burst else rng.choice(_GAP_SECONDS)
            )
    return log
