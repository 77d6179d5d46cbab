"""Read a folder of Parquet exports, each containing the combined rows of all installations."""

import logging
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from siloweave.schema import (
    ACTIVITY_SCHEMA,
    BIGINT,
    INSTALLATION_COL,
    LOOKUP_TABLES,
    RECORD_TABLES,
    SOURCE_SCHEMAS,
    TEXT,
    TIME,
    columns,
)
from siloweave.storage import join_path, glob, is_file

logger = logging.getLogger(__name__)

# The marker file that identifies a snapshot, and the export that records each source's status.
SNAPSHOT_MARKER = "_SNAPSHOT"
SNAPSHOT_OUTCOMES = "snapshot_outcomes"

# Explicit schemas avoid schema inference from Parquet footers on every read.
_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "am_ual": ACTIVITY_SCHEMA,
    "app_users": SOURCE_SCHEMAS["users"],
    "installations": columns(id=BIGINT, name=TEXT, max_ual=BIGINT),
    "lookup_names": columns(
        id=BIGINT, name=TEXT, source_table=TEXT, installation_id=BIGINT
    ),
    "research_records": columns(
        id=BIGINT,
        research_group_id=BIGINT,
        scale_id=BIGINT,
        source_table=TEXT,
        installation_id=BIGINT,
    ),
    # Password columns are omitted from this schema, so they are never read.
    "source_registry": columns(
        entry_no=BIGINT,
        connect=TEXT,
        installation_id=TEXT,
        name=TEXT,
        host=TEXT,
        port=TEXT,
        database=TEXT,
        user=TEXT,
        ssh_host=TEXT,
        url=TEXT,
    ),
}
QUERYABLE_TABLES = [name for name in _SCHEMAS if name != "source_registry"]

# Tables that describe the installations but are maintained outside them.
_SCHEMAS |= {
    "user_snapshots": StructType(
        [*SOURCE_SCHEMAS["users"], *columns(refreshed_at=TIME)]
    ),
    "erasure_requests": columns(organization_id=BIGINT, installation_id=BIGINT),
    "source_columns": columns(
        installation_id=BIGINT, table_name=TEXT, column_name=TEXT, column_type=TEXT
    ),
}

# Source tables that share an export, with ``source_table`` as the discriminator column.
_SHARED_EXPORTS = {
    **dict.fromkeys(LOOKUP_TABLES, "lookup_names"),
    **dict.fromkeys(RECORD_TABLES, "research_records"),
}
_EXPORT_BY_TABLE = {
    **{table: table for table in SOURCE_SCHEMAS},
    "users": "app_users",
    **_SHARED_EXPORTS,
}

SOURCE_TABLES_BY_EXPORT = {
    export: [table for table in _EXPORT_BY_TABLE if _EXPORT_BY_TABLE[table] == export]
    for export in _EXPORT_BY_TABLE.values()
}


class IncompleteSnapshotError(Exception):
    """Raised when a snapshot is missing requested data."""


class ExportReader:
    """Reads ``<folder>/<export>.parquet``, either a file or an optionally partitioned folder.

    Tables can be referenced by export name (``app_users``, ``lookup_names``) or by source table
    name (``users``, ``countries``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._found_schemas: dict[str, StructType] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table for reporting. For snapshots, include only fully exported sources."""
        df = self.stored(table)
        if self._snapshot_outcomes is None or table == "source_registry":
            return df
        attempted_ids = {
            i for i, export in self._snapshot_outcomes if export != "installations"
        }
        source_col = col("id" if table == "installations" else INSTALLATION_COL)
        return df.filter(source_col.isin(list(attempted_ids - self.failures.keys())))

    def stored(self, table: str) -> DataFrame:
        """Read all rows of a table using its declared schema."""
        return self._load(table, _SCHEMAS[_EXPORT_BY_TABLE.get(table, table)])

    def whole(self, table: str) -> DataFrame:
        """Read all rows and columns of a table using the schema inferred from its files."""
        if table not in self._found_schemas:
            inferred_schema = self.spark.read.parquet(self.path(table)).schema
            if self.is_partitioned(table):
                inferred_schema[INSTALLATION_COL].dataType = BIGINT
            self._found_schemas[table] = inferred_schema
        return self._load(table, self._found_schemas[table])

    def is_partitioned(self, table: str) -> bool:
        """Return whether a table's export is partitioned by installation."""
        return bool(
            glob(self.spark, join_path(self.path(table), f"{INSTALLATION_COL}=*"))
        )

    @cached_property
    def failures(self) -> dict[int, str]:
        """The failure reason for each source that has a table missing from the snapshot."""
        failures = {
            source_id: f"{export}: {reason}"
            for (source_id, export), reason in (self._snapshot_outcomes or {}).items()
            if reason and export != "installations"
        }
        if failures:
            logger.warning(
                "The snapshot is incomplete for the sources %s.", sorted(failures)
            )
        return failures

    def require(self, table: str, source_ids: Iterable[int]) -> None:
        """Raise if the snapshot is incomplete for any of the given sources.

        Without this check, a missing source would be indistinguishable from an empty one.
        """
        export = _EXPORT_BY_TABLE.get(table, table)
        if self._snapshot_outcomes is None or export == "am_ual":
            return
        for source_id in source_ids:
            reason = self._snapshot_outcomes.get(
                (source_id, export), f"{export} was not exported"
            )
            if export != "installations":
                reason = self.failures.get(source_id, reason)
            if reason:
                raise IncompleteSnapshotError(
                    f"The snapshot lacks source {source_id} ({reason})"
                )

    def stream(self, export: str, max_bytes_per_batch: int = 2**38) -> DataFrame:
        """Stream an export's files as they arrive, splitting large backlogs into micro-batches."""
        if self.failures:
            raise IncompleteSnapshotError(
                f"A stream would skip the sources {sorted(self.failures)}."
            )
        reader = self.spark.readStream.schema(_SCHEMAS[export])
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if is_file(self.spark, self.path(export)):
            # The file source requires a folder or a glob. Braces turn a single file into a glob.
            return reader.parquet(join_path(self.folder, f"{{{export}}}.parquet"))
        return reader.parquet(self.path(export))

    def path(self, table: str) -> str:
        """Return the path of a table's export."""
        return join_path(self.folder, f"{_EXPORT_BY_TABLE.get(table, table)}.parquet")

    @cached_property
    def _snapshot_outcomes(self) -> dict[tuple[int, str], str | None] | None:
        """Failure reasons by ``(source_id, export)``, with None for successful exports.

        The property itself is None if the folder is not a snapshot.
        """
        markers = {
            path.rpartition("/")[2]
            for path in glob(self.spark, join_path(self.folder, "_S*"))
        }
        if SNAPSHOT_MARKER not in markers:
            return None
        if "_SUCCESS" not in markers:
            raise IncompleteSnapshotError(
                f"The snapshot in {self.folder} was never finished."
            )
        outcomes = self.spark.read.parquet(self.path(SNAPSHOT_OUTCOMES)).collect()
        return {(row.installation_id, row.step): row.detail for row in outcomes}

    def _load(self, table: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if table in _SHARED_EXPORTS:
            return df.filter(col("source_table") == table).drop("source_table")
        return df
