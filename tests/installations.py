"""Small fake installations, one per folder, that tests can append to and corrupt."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from siloweave.schema import RECORD_TABLES
from tests.datasets import SCHEMAS, event

_SCHEMA_NAME_BY_TABLE = {
    "users": "app_users",
    **dict.fromkeys(RECORD_TABLES, "research_records"),
}


class FakeInstallations:
    """Installations seeded with customer user 1, staff user 2, visible action 1 and hidden action 2."""

    def __init__(self, root: Path, source_ids: list[int]):
        self.root = root
        for source_id in source_ids:
            customer = dict(id=1, organization_id=1, name=f"ann{source_id}")
            self.add(source_id, "users", [customer, dict(id=2, organization_id=15)])
            visible_action = dict(id=1, name="open", appmod_id=1, to_display=1)
            self.add(
                source_id, "users_actions", [visible_action, dict(id=2, to_display=0)]
            )
            customer_org = dict(id=1, name=f"farm{source_id}", country_id=1)
            self.add(source_id, "organizations", [customer_org, dict(id=15)])
            self.add(source_id, "countries", [dict(id=1, name=f"land{source_id}")])
            self.add(source_id, "application_modules", [dict(id=1, name="trials")])
            for table in (
                "users_actions_types",
                "users_actions_categories",
                "users_actions_log",
            ):
                self.add(source_id, table, [])

    def add(self, source_id: int, table: str, rows: list[dict]) -> Path:
        """Append rows to a source's table as a new Parquet file."""
        folder = self.root / str(source_id) / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        schema = SCHEMAS.get(
            _SCHEMA_NAME_BY_TABLE.get(table, table), SCHEMAS["lookup_names"]
        )
        source_schema = pa.schema(
            [f for f in schema if f.name not in ("installation_id", "source_table")]
        )
        path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, source_schema), path)
        return path

    def log(self, source_id: int, *ids: int, **overrides) -> Path:
        """Append log rows. Without ``overrides``, they pass the activity filters."""
        return self.add(
            source_id,
            "users_actions_log",
            [event(row_id, **overrides) for row_id in ids],
        )

    def damage(self, source_id: int, table: str):
        """Add a corrupt file that fails only at scan time, and return a callback that repairs it."""
        path = self.add(source_id, table, [])
        original_bytes = path.read_bytes()
        path.write_bytes(b"this is not parquet")
        return lambda: path.write_bytes(original_bytes)
