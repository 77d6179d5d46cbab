"""Row numbers, running sums and running maxima over groups of any size.

A window over a whole installation would sort it in one task. Here the last ordering column, an
integer, is cut into blocks. Each block has a window of its own and is then corrected by what the
earlier blocks add up to, which is the same problem on one row per block.

Grouping and ordering columns must not be null. The input is read once for the block totals and
once for the rows, so it has to be stable: files, or a frame derived from files.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from siloweave.functions.text import quoted
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.schema import BIGINT, INSTALLATION_COL, columns
from siloweave.session import create_local_df
from siloweave.storage import materialize

# A block spans 2**14 values of the ordering column; 2**18 blocks make one of the next level.
BLOCK_BITS = (14, 18)
MAX_BLOCK_ROWS = 100_000
# A monotonically increasing id holds the partition above this many bits of row number.
_ROW_BITS = 33


def add_exclusive_running_sum(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    block_bits: Sequence[int] = BLOCK_BITS,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows, 0 for its first.

    Rows that tie in ``order`` go by ``then_by``. Without it, a retried task may swap them.
    """

    def add(*parts: Column) -> Column:
        return sum(coalesce(part, lit(0)) for part in parts)

    return _aggregate_preceding_rows(
        rows, group, order, value, name, F.sum, add, block_bits, then_by
    )


def add_exclusive_running_max(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the group's earlier rows, null for its first."""

    def greatest(*parts: Column) -> Column:
        return F.greatest(*parts) if len(parts) > 1 else parts[0]

    return _aggregate_preceding_rows(
        rows, group, order, value, name, F.max, greatest, block_bits
    )


def add_row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: each group's rows numbered from 0 without gaps."""
    return add_exclusive_running_sum(rows, group, order, lit(1), name)


def add_sorted_row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Like ``number_rows``, for an order on any columns, at the price of a distributed sort.

    The sorted rows are not shuffled again. Each is numbered within its partition, and shifted by
    the rows that its group has in earlier partitions.
    """
    ordered = rows.orderBy(*group, *order).withColumn(
        "_rising", monotonically_increasing_id()
    )
    stored = materialize(ordered, "sorted").withColumn(
        "_part", shiftright("_rising", _ROW_BITS)
    )
    part = [*group, "_part"]
    parts = stored.groupBy(part).agg(
        F.max("_rising").alias("_last"), count("*").alias("_rows")
    )
    rows_so_far = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_part"))
    shifts = materialize_if_large(
        parts.select(*part, (rows_so_far - 1 - col("_last")).alias("_shift"))
    )
    number = (col("_rising") + col("_shift")).alias(name)
    return stored.join(shifts, part).select(*map(quoted, rows.columns), number)


def with_index(
    rows: DataFrame, id_column: str, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Put ``index`` first: a number from 0 without gaps, by installation and then ``id_column``."""
    keyed = rows.withColumn(
        "_order", coalesce(col(id_column).cast("bigint"), lit(-(2**63)))
    )
    blocks = keyed.groupBy(
        INSTALLATION_COL, shiftright("_order", BLOCK_BITS[0])
    ).count()
    sites = (
        blocks.groupBy(INSTALLATION_COL).agg(F.sum("count"), F.max("count")).collect()
    )
    sizes = {installation_id: size for installation_id, size, _ in sorted(sites)}

    if all(fullest_block <= max_block_rows for _, _, fullest_block in sites):
        numbered = add_row_numbers(keyed, [INSTALLATION_COL], ["_order"], "_place")
    else:
        # Only copies of one id overfill a block. Their places in a stored table tell them apart.
        copies = materialize(keyed, "copies").withColumn(
            "_copy", monotonically_increasing_id()
        )
        numbered = add_sorted_row_numbers(
            copies, [INSTALLATION_COL], ["_order", "_copy"], "_place"
        )

    offsets = create_local_df(
        rows.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=0)),
        columns(installation_id=BIGINT, _offset=BIGINT),
    )
    placed = lookup_join(numbered, offsets, [INSTALLATION_COL], sample_from=rows)
    return placed.select(expr("_offset + _place AS index"), *rows.columns)


def _aggregate_preceding_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[..., Column],
    block_bits: Sequence[int],
    then_by: Sequence[str] = (),
) -> DataFrame:
    def earlier(partition: Sequence[str], by: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition).orderBy(*by, *then_by)
        return aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not block_bits:
        return rows.withColumn(name, combine(earlier(group, order)))

    bits, *coarser = block_bits
    *leading, last = order
    block, total, carried = (
        f"_{part}{len(block_bits)}" for part in ("block", "total", "carried")
    )
    block_key = [*group, *leading, block]

    # A block that cannot be null keeps the join from pushing a different filter into each of its
    # sides, so the sides can share the shuffles below them.
    blocked = rows.withColumn(block, coalesce(shiftright(last, bits), lit(0)))
    totals = blocked.groupBy(*block_key).agg(aggregate(value).alias(total))
    before_block = _aggregate_preceding_rows(
        totals,
        group,
        [*leading, block],
        col(total),
        carried,
        aggregate,
        combine,
        coarser,
    )
    return (
        blocked.withColumn(name, earlier(block_key, [last]))
        .join(before_block, block_key)
        .select(
            *map(quoted, rows.columns), combine(col(carried), col(name)).alias(name)
        )
    )
