"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files first, so an interrupted job loses the table. Here
every write goes to a new ``commit=<n>`` folder, which readers ignore until an empty marker file
publishes it. Nothing is renamed or overwritten, which also suits object stores. Concurrent writers
are not supported.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from siloweave.operators.ranges import IdRange, filter_by_id_ranges
from siloweave.session import create_local_df
from siloweave.storage import OwnedFolders, join_path, glob, create_file

Audit = Callable[[DataFrame], None]

COMMIT, PERIOD = "commit", "period"
MAX_COMMITS = 32
_REPLACES = "_PUBLISHED_WHOLE"
_APPENDS = "_PUBLISHED_APPEND"
_FOLDS = "_PUBLISHED_FOLD"


class Table(Protocol):
    """Interface for destination tables. Write methods return the rows written."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def read_ranges(self, ranges: Mapping[int, IdRange]) -> DataFrame: ...

    def append(self, df: DataFrame) -> DataFrame: ...

    def replace(self, df: DataFrame, audit: Audit | None = None) -> DataFrame: ...

    def clear_superseded(self) -> list[str]: ...


class TableLayout(NamedTuple):
    """Physical storage options for a table.

    Parquet tables take partition columns, SQL expressions that group rows into files, and an
    optional sort order and row limit per file. Rebalancing coalesces small groups and splits large
    ones. Database tables take SQL type overrides for individual columns.
    """

    partition_by: Sequence[str] = ()
    rebalance_by: Sequence[str] = ()
    column_types: str | None = None
    sort_by: Sequence[str] = ()
    max_file_rows: int = 0


class ParquetTable:
    """A Parquet table in a folder. Given a ``schema``, it reads as empty before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        layout: TableLayout = TableLayout(),
        owned_folders: OwnedFolders | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.layout = layout
        self._own_folders = owned_folders or OwnedFolders(spark)

    def exists(self) -> bool:
        """Return whether any commit has been published."""
        return bool(self.live_commits())

    def read(self) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        return self._read(self.live_commits(), self.schema).drop(COMMIT)

    def read_ranges(self, ranges: Mapping[int, IdRange]) -> DataFrame:
        """Read the rows within each installation's id range."""
        return filter_by_id_ranges(self.read(), ranges)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows in a new commit."""
        return self._commit(df, _APPENDS)

    def replace(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Atomically replace all rows. ``df`` may be derived from the table itself.

        ``audit`` validates the written rows before they are published and can raise to abort the
        commit (write-audit-publish).
        """
        return self._commit(df, _REPLACES, audit)

    def live_commits(self) -> list[int]:
        """Return the commit numbers of the latest full replacement and subsequent appends."""
        markers = glob(self.spark, join_path(self.path, f"{COMMIT}=*", "_PUBLISHED_*"))
        base_commit = max(
            (
                _parse_commit_number(path)
                for path in markers
                if path.endswith(_REPLACES)
            ),
            default=0,
        )
        return sorted(
            commit
            for commit in map(_parse_commit_number, markers)
            if commit >= base_commit
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of replaced and aborted commits.

        A retention job can delete them once they have no active readers.
        """
        live_commits = self.live_commits()
        older_commits = (
            commit
            for commit in self._all_commits()
            if commit < max(live_commits, default=0)
        )
        return [
            self._folder(commit)
            for commit in older_commits
            if commit not in live_commits
        ]

    def clear_superseded(self) -> list[str]:
        """Delete superseded folders created by this run and return those left by earlier runs."""
        self._own_folders.delete_among(self.superseded_folders())
        return self.superseded_folders()

    def _commit(
        self, df: DataFrame, marker: str, audit: Audit | None = None
    ) -> DataFrame:
        commit = max(self._all_commits(), default=0) + 1
        if self.layout.rebalance_by:
            rebalance_key = xxhash64(*map(expr, self.layout.rebalance_by))
            df = (
                df.withColumn("_group", rebalance_key)
                .hint("rebalance", "_group")
                .drop("_group")
            )
        if self.layout.sort_by:
            df = df.sortWithinPartitions(
                *self.layout.partition_by, *self.layout.sort_by
            )
        writer = df.write.partitionBy(*self.layout.partition_by)
        writer = writer.option("maxRecordsPerFile", self.layout.max_file_rows)
        self._own_folders.create(writer, self._folder(commit))
        written_df = self._read([commit], df.schema).drop(COMMIT)
        if audit:
            audit(written_df)
        create_file(self.spark, join_path(self._folder(commit), marker))
        return written_df

    def _read(self, commits: Sequence[int], schema: StructType | None) -> DataFrame:
        return self._read_folders([self._folder(commit) for commit in commits], schema)

    def _read_folders(
        self, folders: Sequence[str], schema: StructType | None
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if schema is None:
            if not folders:
                raise FileNotFoundError(f"No table has been published in {self.path}")
            return reader.parquet(*folders)
        schema = StructType([*schema, StructField(COMMIT, IntegerType())])
        if not folders:
            return create_local_df(self.spark, [], schema)
        df = reader.schema(schema).parquet(*folders)
        return df.select(schema.names) if self.layout.partition_by else df

    def _all_commits(self) -> list[int]:
        return sorted(
            map(
                _parse_commit_number,
                glob(self.spark, join_path(self.path, f"{COMMIT}=*")),
            )
        )

    def _folder(self, commit: int) -> str:
        return join_path(self.path, f"{COMMIT}={commit}")


class PeriodTable(ParquetTable):
    """A table for frequent small appends, partitioned by an integer ``period`` column.

    Reads and compactions touch only the files of the selected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, schema, TableLayout([PERIOD], [PERIOD], sort_by=sort_by)
        )

    def read(self) -> DataFrame:
        return self.read_periods().drop(COMMIT)

    def read_periods(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the given periods (all by default), including each row's ``commit`` number."""
        live_commits = self.commits_by_period()
        selected_periods = (
            live_commits if periods is None else live_commits.keys() & set(periods)
        )
        folders = [
            join_path(self._folder(n), f"{PERIOD}={p}")
            for p in selected_periods
            for n in live_commits[p]
        ]
        return self._read_folders(folders, self.schema)

    def fold(self, combine: Callable[[DataFrame], DataFrame], max_commits: int) -> None:
        """Compact each period with more than ``max_commits`` live commits using ``combine``."""
        live_commits = self.commits_by_period()
        if periods_to_compact := [
            period for period in live_commits if len(live_commits[period]) > max_commits
        ]:
            self._commit(combine(self.read_periods(periods_to_compact)), _FOLDS)

    def live_commits(self) -> list[int]:
        return sorted(set().union(*self.commits_by_period().values()))

    def commits_by_period(self) -> dict[int, list[int]]:
        """Map each period to the commits of its latest compaction and subsequent appends."""
        published = set(super().live_commits())
        compactions = set(
            map(
                _parse_commit_number,
                glob(self.spark, join_path(self.path, f"{COMMIT}=*", _FOLDS)),
            )
        )
        folders = glob(self.spark, join_path(self.path, f"{COMMIT}=*", f"{PERIOD}=*"))
        live_commits = defaultdict(list)
        for commit, period in sorted(
            (_parse_commit_number(f), int(f.rpartition("=")[2])) for f in folders
        ):
            if commit in published:
                live_commits[period] = (
                    [commit]
                    if commit in compactions
                    else [*live_commits[period], commit]
                )
        return dict(live_commits)


class KeyedTable(PeriodTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    For keys that increase over time, ``period`` derives the partition value from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_commits: int = MAX_COMMITS,
        period: Column | None = None,
    ):
        super().__init__(
            spark, path, StructType([*schema, StructField(PERIOD, IntegerType())])
        )
        self.key = list(key)
        self.max_commits = max_commits
        self._period = lit(0) if period is None else period

    def read(self) -> DataFrame:
        """Return the most recently written row for each key."""
        versions = self.read_periods()
        is_deduplicated = len(self.live_commits()) <= 1
        return (versions if is_deduplicated else self._latest(versions)).drop(
            COMMIT, PERIOD
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key, then compact any period that exceeds ``max_commits``."""
        self.append(df.withColumn(PERIOD, self._period))
        self.fold(self._latest, self.max_commits)

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_values = [max_by(name, COMMIT).alias(name) for name in value_cols]
        return versions.groupBy(self.key).agg(*latest_values).select(self.schema.names)


def _parse_commit_number(path: str) -> int:
    return int(re.findall(rf"/{COMMIT}=(\d+)", path)[-1])
