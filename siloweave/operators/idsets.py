"""Exact sets of row ids, stored as bitmaps of 64-bit words.

Log rows can be delivered twice, so nearly every count is a count of distinct ids. Ids increase in
arrival order, so rows that are read together have nearby ids. OR-ing one bit per id into a word
deduplicates them during map-side partial aggregation and shuffles up to 64 times fewer rows than
``distinct``. Sparse ids give the same results but compress less.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, shiftright

from siloweave.operators.joins import lookup_join, materialize_if_large

WORD_BITS = 6
WORD_SIZE = 1 << WORD_BITS

# A duplicate-insensitive aggregate function (min, max, bit_or) and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def id_word(id_col: str = "id") -> Column:
    """Return the index of the bitmap word that contains an id."""
    return shiftright(id_col, WORD_BITS)


def id_bit(id_col: str = "id") -> Column:
    """Return the bitmask for an id within its word."""
    return expr(f"shiftleft(1L, CAST({id_col} & {WORD_SIZE - 1} AS INT))")


def count_set_bits(bits_col: str) -> Column:
    """Return an aggregate that counts the ids in a group. Each word must appear only once."""
    return F.sum(bit_count(bits_col))


def pack_ids(
    df: DataFrame, group_cols: Sequence[str], **extra_aggs: AggregateSpec
) -> DataFrame:
    """Pack each group's ids into ``word`` and ``bits`` rows, with any extra aggregates."""
    return df.groupBy(*group_cols, id_word().alias("word")).agg(
        bit_or(id_bit()).alias("bits"),
        *[agg_fn(value).alias(alias) for alias, (agg_fn, value) in extra_aggs.items()],
    )


def count_distinct_ids(
    df: DataFrame, group_cols: Sequence[str], name: str, **extra_aggs: AggregateSpec
) -> DataFrame:
    """Count each group's distinct ids as column ``name``, with any extra aggregates."""
    bitmaps = pack_ids(df, group_cols, **extra_aggs)
    return bitmaps.groupBy(*group_cols).agg(
        count_set_bits("bits").alias(name),
        *[agg_fn(alias).alias(alias) for alias, (agg_fn, _) in extra_aggs.items()],
    )


def unpack_ids(bitmaps: DataFrame) -> DataFrame:
    """Explode bitmaps into one row per ``id``. ``lower_bits`` holds the smaller ids in its word."""
    return (
        bitmaps.selectExpr("*", f"explode(sequence(0, {WORD_SIZE - 1})) AS _place")
        .filter("getbit(bits, _place) = 1")
        .selectExpr(
            "*",
            f"shiftleft(word, {WORD_BITS}) + _place AS id",
            "bits & ~shiftleft(-1L, _place) AS lower_bits",
        )
        .drop("_place")
    )


class IdSet:
    """A bitmap of the ``id`` values in ``members``, grouped by ``group_cols``.

    Packing fits up to 64 times more ids under the broadcast threshold. When the set is broadcast,
    membership tests do not shuffle the rows being tested.
    """

    def __init__(self, members: DataFrame, group_cols: Sequence[str]):
        self._key = [*group_cols, "_word"]
        self._words = materialize_if_large(
            pack_ids(members, group_cols).toDF(*self._key, "_bits")
        )

    def mark(self, df: DataFrame, id_col: str, name: str) -> DataFrame:
        """Add flag column ``name``: true if ``id_col`` is in the set, otherwise false or null."""
        keyed = df.withColumn("_word", id_word(id_col))
        is_member = (col("_bits").bitwiseAND(id_bit(id_col)) != 0).alias(name)
        return lookup_join(keyed, self._words, self._key, "left").select(
            *df.columns, is_member
        )


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose id does not appear in the same group of ``excluded_df``."""
    flagged = IdSet(excluded_df, group_cols).mark(df, "id", "_taken")
    return flagged.filter("_taken IS NOT TRUE").drop("_taken")
