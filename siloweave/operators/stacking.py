"""Tag per-source query results with their installation ID and union them into one DataFrame."""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from siloweave.functions.text import quoted
from siloweave.schema import INSTALLATION_COL


def with_installation_id(df: DataFrame, installation_id: int) -> DataFrame:
    """Add the installation ID as the last column, replacing any existing column of that name."""
    return df.drop(INSTALLATION_COL).withColumn(
        INSTALLATION_COL, lit(installation_id).cast("bigint")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Rename duplicate columns (e.g. from ``SELECT *`` over a join) to ``id``, ``id_2``, ..."""
    used_names = {name.lower() for name in df.columns}
    unique_names: list[str] = []
    for name in df.columns:
        if name.lower() in map(str.lower, unique_names):
            candidates = (
                f"{name}_{suffix}" for suffix in range(2, len(used_names) + 3)
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
        unique_names.append(name)
    return df.toDF(*unique_names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, handling schema drift and keeping every row.

    Missing columns are filled with nulls. Mixed numeric types are widened, as are mixed dates and
    timestamps. Columns with any other type conflict are cast to string.
    """
    dfs = list(dfs)
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].add(field.dataType)
    conflicts = {
        name for name, types in types_by_column.items() if not _have_common_type(types)
    }

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        conflicting_cols = [name for name in df.columns if name.lower() in conflicts]
        return df.withColumns(
            {name: quoted(name).cast("string") for name in conflicting_cols}
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(cast_conflicting_columns, dfs),
    )


def _have_common_type(types: set[DataType]) -> bool:
    non_null_types = types - {NullType()}
    return len(non_null_types) <= 1 or any(
        all(isinstance(data_type, type_family) for data_type in non_null_types)
        for type_family in (NumericType, (DateType, TimestampNTZType))
    )
