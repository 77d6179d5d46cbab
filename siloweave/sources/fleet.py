"""A common interface for reading tables across installations, regardless of storage backend.

A fleet returns a table from many installations as a single DataFrame tagged with installation ids,
so each step runs as one Spark job regardless of the number of sources.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from siloweave.operators.ranges import IdRange, filter_by_id_ranges
from siloweave.operators.ranks import bottom_n_ids
from siloweave.operators.stacking import (
    conform_to_schema,
    union_by_name,
    with_installation_id,
    deduplicate_column_names,
)
from siloweave.schema import (
    BIGINT,
    DIRECTORY_SOURCE_ID,
    INSTALLATION_COL,
    SOURCE_SCHEMAS,
    columns,
)
from siloweave.session import concurrently, create_local_df
from siloweave.sources import adhoc
from siloweave.sources.exports import QUERYABLE_TABLES, ExportReader
from siloweave.sources.jdbc import Database
from siloweave.sources.registry import (
    NO_ADDRESS_MESSAGE,
    get_database_names,
    strip_passwords,
)
from siloweave.storage import join_path, glob, materialize

logger = logging.getLogger(__name__)

LOG_TABLE = "users_actions_log"

# View templates that table names in an ad-hoc query can be bound to.
_FULL_TABLE_SQL = "SELECT * FROM {table}"
_SOURCE_ROWS_SQL = (
    "SELECT * EXCEPT (installation_id) FROM {table} WHERE installation_id = _source_id"
)


class Fleet(ABC):
    """A set of installations that share a schema."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, source_id: int, name: str) -> DataFrame:
        """Read all columns of one source's table, without an installation id column."""

    @abstractmethod
    def answer(self, source_id: int, sql: str) -> DataFrame:
        """Run a query against a single source."""

    def read(
        self, name: str, source_ids: Sequence[int], only: Sequence[str] = ()
    ) -> DataFrame:
        """Union a table across sources, tagging each row with its installation id.

        Selects the declared columns, or the subset listed in ``only``.
        """
        tables = concurrently(
            self.spark,
            lambda i: with_installation_id(self.table(i, name), i),
            source_ids,
        )
        return self._stack_as(_get_table_schema(name, only), tables)

    def read_whole(self, name: str, source_ids: Sequence[int]) -> DataFrame:
        """Like ``read``, but include every column present in any of the sources."""
        tables = concurrently(
            self.spark,
            lambda i: with_installation_id(self.table(i, name), i),
            source_ids,
        )
        return self._stack_whole(name, tables)

    def read_log(self, ranges: Mapping[int, IdRange]) -> DataFrame:
        """Read the log rows within each source's id range."""
        return filter_by_id_ranges(self.read(LOG_TABLE, list(ranges)), ranges)

    def highest_log_ids(
        self, watermarks: Mapping[int, int], limit: int | None = None
    ) -> dict[int, int]:
        """Return each source's maximum log id above its watermark.

        If ``limit`` is set, only the lowest ``limit`` new ids per source are considered. Sources
        with no new ids are omitted.
        """
        new_rows = self.read_log(
            {
                source_id: IdRange(watermark)
                for source_id, watermark in watermarks.items()
            }
        )
        if limit is not None:
            new_rows = bottom_n_ids(new_rows, [INSTALLATION_COL], limit)
        return dict(new_rows.groupBy(INSTALLATION_COL).agg(F.max("id")).collect())

    def log_extents(self, source_ids: Sequence[int]) -> DataFrame:
        """Return ``log_rows`` and ``log_max_id`` per source. Empty logs may be omitted."""
        logs = self.read(LOG_TABLE, source_ids, only=["id"]).groupBy(INSTALLATION_COL)
        return logs.agg(count("*").alias("log_rows"), F.max("id").alias("log_max_id"))

    def query(self, sql: str, source_ids: Sequence[int]) -> DataFrame:
        """Run a query on each source, add the installation id and union the results by name."""

        def query_source(source_id: int) -> DataFrame:
            return with_installation_id(
                deduplicate_column_names(self.answer(source_id, sql)), source_id
            )

        if not source_ids:
            raise ValueError("There is no source to ask.")
        return union_by_name(concurrently(self.spark, query_source, source_ids))

    def ping(self, source_id: int) -> None:
        """Raise if a source is unreachable. This is a no-op for file-backed sources."""

    def redact(self, message: str) -> str:
        """Redact this fleet's secrets from a message."""
        return message

    def _stack_as(self, schema: StructType, tables: Sequence[DataFrame]) -> DataFrame:
        if not tables:
            return create_local_df(self.spark, [], schema)
        return union_by_name(conform_to_schema(table, schema) for table in tables)

    def _stack_whole(self, name: str, tables: Sequence[DataFrame]) -> DataFrame:
        """Union tables, keeping all columns and casting known ones to their declared types."""
        if not tables:
            return create_local_df(self.spark, [], SOURCE_SCHEMAS[name])
        casts = {f.name: col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[name]}
        return union_by_name(table.withColumns(casts) for table in tables)


class FileFleet(Fleet):
    """Base class for file-backed fleets, whose ad-hoc queries run in Spark SQL.

    ``databases`` maps source ids to database names, for resolving ``database.table`` references.
    """

    def __init__(self, spark: SparkSession, databases: Mapping[int, str] | None = None):
        super().__init__(spark)
        self.databases = databases

    def _with_bare_names(self, sql: str, source_ids: Sequence[int]) -> str:
        """Strip a query's database qualifiers, raising if any differs from a source's database."""
        qualified_tables = adhoc.find_qualified_tables(self.spark, sql)
        for database in {database for database, _ in qualified_tables}:
            for source_id in source_ids:
                if self._database_names().get(source_id) != database:
                    raise LookupError(
                        f"Source {source_id} has no database '{database}'."
                    )
            sql = adhoc.strip_database_qualifier(
                sql, database, (table for _, table in qualified_tables)
            )
        return sql

    def _database_names(self) -> Mapping[int, str]:
        return self.databases or {}

    def _run(self, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self.spark.sql(
            adhoc.build_sql_template(sql, dict.fromkeys(tables, _FULL_TABLE_SQL)),
            **tables,
        )


class ExportFleet(FileFleet):
    """A fleet backed by exports that already combine the rows of all installations.

    Reading a source that is incomplete or missing in a snapshot raises an error.
    """

    def __init__(
        self, exports: ExportReader, databases: Mapping[int, str] | None = None
    ):
        super().__init__(exports.spark, databases)
        self.exports = exports

    def table(self, source_id: int, name: str) -> DataFrame:
        return _select_source_rows(self._stacked(name, [source_id]), source_id)

    def answer(self, source_id: int, sql: str) -> DataFrame:
        sql = self._with_bare_names(sql, [source_id])
        table_names = adhoc.find_referenced_tables(QUERYABLE_TABLES, sql)
        return self._run(
            sql, {name: self.table(source_id, name) for name in table_names}
        )

    def read(
        self, name: str, source_ids: Sequence[int], only: Sequence[str] = ()
    ) -> DataFrame:
        self.exports.require(name, source_ids)
        df = self.exports.stored(name).filter(
            col(INSTALLATION_COL).isin(list(source_ids))
        )
        return conform_to_schema(df, _get_table_schema(name, only))

    def read_whole(self, name: str, source_ids: Sequence[int]) -> DataFrame:
        return self._stack_whole(
            name, [self._stacked(name, source_ids)] if source_ids else []
        )

    def query(self, sql: str, source_ids: Sequence[int]) -> DataFrame:
        """Run a query for all given sources with a single scan of the exports.

        A lateral join against the source ids gives the query per-source semantics, and Catalyst
        decorrelates it by adding the installation id to each join, grouping, window and limit. This
        does not work for subqueries or outer joins. Those queries fall back to running per source,
        on tables that are first partitioned by installation if necessary.
        """
        sql = self._with_bare_names(sql, source_ids)
        tables = {
            n: self._stacked(n, source_ids)
            for n in adhoc.find_referenced_tables(QUERYABLE_TABLES, sql)
        }
        if adhoc.is_single_select(self.spark, sql):
            with suppress(PySparkException, Py4JJavaError):
                return self._query_laterally(sql, source_ids, tables)

        def query_source(source_id: int) -> DataFrame:
            source_tables = {
                name: _select_source_rows(df, source_id) for name, df in tables.items()
            }
            return with_installation_id(
                deduplicate_column_names(self._run(sql, source_tables)), source_id
            )

        # This also rejects an invalid query before any table is materialized.
        first_result = (
            query_source(source_ids[0]) if source_ids else query_source(0).limit(0)
        )
        if len(source_ids) <= 1:
            return first_result
        logger.debug(
            "The query cannot share scans between sources; planning it per source."
        )
        for name, df in tables.items():
            if INSTALLATION_COL in df.columns and not self.exports.is_partitioned(name):
                tables[name] = materialize(
                    df, "by-source", partition_by=INSTALLATION_COL
                )
        return union_by_name(concurrently(self.spark, query_source, source_ids))

    def _query_laterally(
        self, sql: str, source_ids: Sequence[int], tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        views = {
            name: (
                _SOURCE_ROWS_SQL if INSTALLATION_COL in df.columns else _FULL_TABLE_SQL
            )
            for name, df in tables.items()
        }
        sources_df = create_local_df(
            self.spark, [(i,) for i in source_ids], columns(_source_id=BIGINT)
        )
        joined_df = self.spark.sql(
            "SELECT reply.*, _source_id FROM {_sources}"
            f" JOIN LATERAL ({adhoc.build_sql_template(sql, views)}) AS reply",
            _sources=sources_df,
            **tables,
        )
        # inputFiles() forces plan optimization, where Catalyst can still reject the subquery.
        joined_df.inputFiles()
        result_df = deduplicate_column_names(joined_df).drop(INSTALLATION_COL)
        return result_df.withColumnRenamed("_source_id", INSTALLATION_COL)

    def _stacked(self, name: str, source_ids: Sequence[int]) -> DataFrame:
        """Read all columns for the given sources. The installations table is shared by all."""
        self.exports.require(
            name, [DIRECTORY_SOURCE_ID] if name == "installations" else source_ids
        )
        df = self.exports.whole(name)
        if INSTALLATION_COL not in df.columns:
            return df
        return df.filter(col(INSTALLATION_COL).isin(list(source_ids)))

    def _database_names(self) -> Mapping[int, str]:
        if self.databases is None:
            self.databases = get_database_names(self.exports["source_registry"])
        return self.databases


class FolderFleet(FileFleet):
    """A fleet whose installations each export to ``<root>/<installation id>/<table>.parquet``."""

    def __init__(
        self, spark: SparkSession, root: str, databases: Mapping[int, str] | None = None
    ):
        super().__init__(spark, databases)
        self.root = root

    def table(self, source_id: int, name: str) -> DataFrame:
        return self.spark.read.parquet(
            join_path(self.root, str(source_id), f"{name}.parquet")
        )

    def answer(self, source_id: int, sql: str) -> DataFrame:
        sql = self._with_bare_names(sql, [source_id])
        paths = glob(self.spark, join_path(self.root, str(source_id), "*.parquet"))
        table_names = [
            path.rpartition("/")[2].removesuffix(".parquet") for path in paths
        ]
        return self._run(
            sql,
            {
                n: self.table(source_id, n)
                for n in adhoc.find_referenced_tables(table_names, sql)
            },
        )


class DatabaseFleet(Fleet):
    """A fleet backed by live SQL databases.

    Reads are materialized to a scratch table, so each database is queried once regardless of Spark
    rescans or retries, and all downstream stages see the same rows. A source whose database is None
    is behind SSH with no direct address, and any attempt to access it fails.
    """

    def __init__(self, spark: SparkSession, databases: Mapping[int, Database | None]):
        super().__init__(spark)
        self.databases = dict(databases)

    def table(self, source_id: int, name: str) -> DataFrame:
        return self._database(source_id).read_in_chunks(self.spark, name)

    def answer(self, source_id: int, sql: str) -> DataFrame:
        return self._database(source_id).query(self.spark, sql)

    def read(
        self, name: str, source_ids: Sequence[int], only: Sequence[str] = ()
    ) -> DataFrame:
        return materialize(super().read(name, source_ids, only), name)

    def read_whole(self, name: str, source_ids: Sequence[int]) -> DataFrame:
        return materialize(strip_passwords(super().read_whole(name, source_ids)), name)

    def read_log(self, ranges: Mapping[int, IdRange]) -> DataFrame:
        def read_source_log(source_id: int) -> DataFrame:
            df = self._database(source_id).read_ids(
                self.spark, LOG_TABLE, ranges[source_id]
            )
            return with_installation_id(df, source_id)

        tables = concurrently(self.spark, read_source_log, ranges)
        return materialize(self._stack_as(SOURCE_SCHEMAS[LOG_TABLE], tables), LOG_TABLE)

    def highest_log_ids(
        self, watermarks: Mapping[int, int], limit: int | None = None
    ) -> dict[int, int]:
        def get_max_id(source_id: int) -> int | None:
            id_range = IdRange(watermarks[source_id])
            return self._database(source_id).highest_id(
                self.spark, LOG_TABLE, id_range, limit
            )

        max_ids = zip(watermarks, concurrently(self.spark, get_max_id, watermarks))
        return {
            source_id: max_id for source_id, max_id in max_ids if max_id is not None
        }

    def log_extents(self, source_ids: Sequence[int]) -> DataFrame:
        def get_log_stats(source_id: int) -> tuple:
            row_count, _, max_id = self._database(source_id).extent(
                self.spark, LOG_TABLE
            )
            return source_id, row_count, max_id

        schema = columns(installation_id=BIGINT, log_rows=BIGINT, log_max_id=BIGINT)
        return create_local_df(
            self.spark, concurrently(self.spark, get_log_stats, source_ids), schema
        )

    def query(self, sql: str, source_ids: Sequence[int]) -> DataFrame:
        return materialize(super().query(sql, source_ids), "replies")

    def ping(self, source_id: int) -> None:
        self._database(source_id).execute(self.spark)

    def redact(self, message: str) -> str:
        configured_databases = filter(None, self.databases.values())
        passwords = {database.password for database in configured_databases} - {
            None,
            "",
        }
        for password in sorted(passwords, key=len, reverse=True):
            message = message.replace(password, "***")
        return message

    def _database(self, source_id: int) -> Database:
        if source_id not in self.databases:
            raise LookupError(f"No connection is known for source {source_id}.")
        if self.databases[source_id] is None:
            raise LookupError(NO_ADDRESS_MESSAGE.format(source_id))
        return self.databases[source_id]


def _get_table_schema(table: str, only: Sequence[str]) -> StructType:
    schema = SOURCE_SCHEMAS[table]
    return (
        StructType([schema[name] for name in (*only, INSTALLATION_COL)])
        if only
        else schema
    )


def _select_source_rows(df: DataFrame, source_id: int) -> DataFrame:
    if INSTALLATION_COL not in df.columns:
        return df
    return df.filter(col(INSTALLATION_COL) == source_id).drop(INSTALLATION_COL)
