"""Filter a multi-installation table to one id range per installation."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    row_number,
    shiftright,
    try_subtract,
)

from siloweave.operators.joins import lookup_join
from siloweave.schema import BIGINT, INSTALLATION_COL, columns
from siloweave.session import create_local_df

# More terms than this make the scan's generated method too large for the JVM to compile.
MAX_LITERAL_RANGES = 28
# Ids less than 2**16 apart are usually stored together, so they share a covering range.
COVER_BLOCK_BITS = 16
MAX_COVERING_RANGES = 8


class IdRange(NamedTuple):
    """An id range from ``after`` (exclusive) to ``through`` (inclusive). None means unbounded."""

    after: int | None = None
    through: int | None = None

    def predicate(self, id_col: str = "id") -> str:
        """Return the range as a standard SQL predicate, valid in Spark and any SQL database."""
        bounds = [(">", self.after), ("<=", self.through)]
        terms = [
            f"{id_col} {op} {int(bound)}" for op, bound in bounds if bound is not None
        ]
        return " AND ".join(terms) or "1 = 1"


def filter_by_id_ranges(df: DataFrame, ranges: Mapping[int, IdRange]) -> DataFrame:
    """Keep rows within their installation's id range, dropping installations without a range.

    Bounds from a join cannot be pushed down to the scan, so they are inlined as literals. Parquet
    then skips old row groups and databases filter at the source. If there are too many ranges,
    installations with similar lower bounds share the lowest, and a join applies the exact bounds.
    """
    if len(ranges) <= MAX_LITERAL_RANGES:
        terms = [
            f"({INSTALLATION_COL} = {int(i)} AND {id_range.predicate()})"
            for i, id_range in ranges.items()
        ]
        return df.filter(" OR ".join(terms) or "false")

    df = df.filter(_build_lower_bound_predicate(ranges))
    bounds = create_local_df(
        df.sparkSession,
        [(installation_id, *id_range) for installation_id, id_range in ranges.items()],
        columns(installation_id=BIGINT, _after=BIGINT, _through=BIGINT),
    )
    in_range = (
        "(_after IS NULL OR id > _after) AND (_through IS NULL OR id <= _through)"
    )
    return (
        lookup_join(df, bounds, [INSTALLATION_COL]).filter(in_range).select(df.columns)
    )


def compute_covering_ranges(df: DataFrame) -> list[dict[int, IdRange]]:
    """Compute a few id ranges per installation that cover ``df``, split at the largest id gaps.

    The nth entry of the result maps each installation to its nth range.
    """
    id_blocks = df.groupBy(INSTALLATION_COL, shiftright("id", COVER_BLOCK_BITS))
    window = Window.partitionBy(INSTALLATION_COL)
    largest_gap_first = try_subtract("low", "before").desc_nulls_first(), "low"
    range_starts = (
        id_blocks.agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .withColumn("before", lag("high").over(window.orderBy("low")))
        .withColumn("last", F.max("high").over(window))
        .filter(f"before IS NULL OR low > before + {2**COVER_BLOCK_BITS}")
        .withColumn("place", row_number().over(window.orderBy(*largest_gap_first)))
        .filter(col("place") <= MAX_COVERING_RANGES)
    )
    range_end = coalesce(lead("before").over(window.orderBy("low")), "last")
    range_maps = [{} for _ in range(MAX_COVERING_RANGES)]
    for installation_id, low, high in sorted(
        range_starts.select(INSTALLATION_COL, "low", range_end).collect()
    ):
        ranges = next(ranges for ranges in range_maps if installation_id not in ranges)
        ranges[installation_id] = IdRange(low - 1, high)
    return [ranges for ranges in range_maps if ranges]


def _build_lower_bound_predicate(ranges: Mapping[int, IdRange]) -> str:
    installation_ids = sorted(
        ranges, key=lambda i: (ranges[i].after is not None, ranges[i].after)
    )
    group_size = math.ceil(len(ranges) / MAX_LITERAL_RANGES)
    groups = [
        installation_ids[start : start + group_size]
        for start in range(0, len(installation_ids), group_size)
    ]
    return " OR ".join(
        f"({INSTALLATION_COL} IN ({', '.join(f'{i:d}' for i in group)})"
        f" AND {IdRange(ranges[group[0]].after).predicate()})"
        for group in groups
    )
