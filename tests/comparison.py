"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siloweave.plain_sql import load_sql_for_query
from siloweave.session import concurrently, create_local_df

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each export in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query in DuckDB and return all rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a small DataFrame from a DDL schema and tuples."""
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the reference SQL."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{result.dtypes} != {expected_types}"
    assert_same_rows(result, expected.fetchall())


def run_and_check_queries(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Exception | None]:
    """Run queries concurrently, check those with reference SQL, and return each one's exception or None.

    Query planning dominates on small data, so this is several times faster than running sequentially.
    """

    def check_query(query: Callable) -> Exception | None:
        try:
            result = query(spark, data_dir)
            sql = load_sql_for_query(query)
            if sql:
                assert_matches_sql(result, sql, data_dir)
            else:
                result.collect()
        except Exception as error:
            return error
        return None

    return dict(
        zip(queries, concurrently(spark, check_query, queries.values(), threads=6))
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
