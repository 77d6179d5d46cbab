"""The consolidated warehouse, backed by a folder of Parquet tables or a SQL database."""

from abc import ABC, abstractmethod

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from siloweave.schema import ACTIVITY_SCHEMA, INSTALLATION_COL, WATERMARK_SCHEMA
from siloweave.sinks.erasures import (
    ERASED_ORGANIZATIONS_SCHEMA,
    ERASED_USERS_SCHEMA,
    ErasureStore,
)
from siloweave.sinks.jdbc import DatabaseTable
from siloweave.sinks.tables import COMMIT, TableLayout, ParquetTable, Table
from siloweave.sinks.watermarks import WatermarkStore
from siloweave.sources.jdbc import Database
from siloweave.storage import OwnedFolders, join_path, new_scratch_path, glob

# Each file holds one installation, so its id statistics let scans skip it if it has no rows above
# that installation's watermark. Blocks of 65,536 ids are assigned round-robin to 32 buckets to
# spread a skewed installation across multiple write tasks.
ACTIVITY_LAYOUT = TableLayout(
    [INSTALLATION_COL], [INSTALLATION_COL, "pmod(shiftright(id, 16), 32)"]
)


class Warehouse(ABC):
    """Base class for accessing the destination tables that jobs write to."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(
        self,
        name: str,
        schema: StructType | None = None,
        layout: TableLayout = TableLayout(),
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""

    @property
    def activity(self) -> Table:
        """The activity log rows ingested from all installations."""
        return self.table("am_ual", ACTIVITY_SCHEMA, ACTIVITY_LAYOUT)

    @property
    def watermarks(self) -> WatermarkStore:
        """The ingestion watermarks of the installations' logs."""
        return WatermarkStore(self.spark, self.table("watermarks", WATERMARK_SCHEMA))

    @property
    def erasures(self) -> ErasureStore:
        """The erased organizations and users whose data must be excluded."""
        organizations = self.table("erased_organizations", ERASED_ORGANIZATIONS_SCHEMA)
        return ErasureStore(
            organizations, self.table("erased_users", ERASED_USERS_SCHEMA)
        )


class FolderWarehouse(Warehouse):
    """A warehouse with one folder per table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = str(root)
        self._own_folders = OwnedFolders(spark)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "FolderWarehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        layout: TableLayout = TableLayout(),
    ) -> ParquetTable:
        return ParquetTable(
            self.spark, join_path(self.root, name), schema, layout, self._own_folders
        )

    def superseded_folders(self) -> list[str]:
        """List all tables' replaced and aborted commit folders, which new readers never open."""
        commit_paths = glob(self.spark, join_path(self.root, "*", f"{COMMIT}=*"))
        table_names = sorted({path.split("/")[-2] for path in commit_paths})
        return [
            folder
            for name in table_names
            for folder in self.table(name).superseded_folders()
        ]


class DatabaseWarehouse(Warehouse):
    """A warehouse in a SQL database, which manages its own physical table layout."""

    def __init__(self, spark: SparkSession, database: Database):
        super().__init__(spark)
        self.database = database

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        layout: TableLayout = TableLayout(),
    ) -> DatabaseTable:
        return DatabaseTable(self.spark, self.database, name, schema, layout)
