"""Skew-aware joins that distribute hot keys across multiple tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from siloweave.session import create_local_df
from siloweave.storage import materialize

SAMPLE_FRACTION = 0.01
ROWS_PER_SHARD = 10_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
TILE_ROWS = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def materialize_if_large(dimension: DataFrame) -> DataFrame:
    """Materialize a dimension estimated too large to broadcast, so Spark uses its actual size.

    Spark overestimates the output size of filters, joins and aggregates. Writing the small side
    once is much cheaper than shuffling the large side unnecessarily.
    """
    return (
        dimension if fits_broadcast(dimension) else materialize(dimension, "dimension")
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join facts to a dimension as ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Spark broadcasts the dimension if it is within the broadcast threshold. Otherwise, the facts
    are sampled to detect hot keys (including null), and only those keys are salted. The sample
    affects only partitioning, never the result. If the facts are expensive to compute, pass a
    cheaper DataFrame with a similar key distribution as ``sample_from``.

    If ``may_broadcast`` is false, the dimension is never broadcast, regardless of its size.
    """

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        return left.join(
            right if may_broadcast else right.hint("merge"), join_keys, how
        )

    on = list(on)
    skip_salting = facts.isStreaming or (may_broadcast and fits_broadcast(dimension))
    shard_counts = (
        None if skip_salting else _plan_hot_key_shards(sample_from or facts, on)
    )
    if shard_counts is None:
        return join(facts, dimension, on)

    def with_shard_count(df: DataFrame) -> DataFrame:
        join_condition = [col(name).eqNullSafe(col(f"_hot_{name}")) for name in on]
        return df.join(broadcast(shard_counts), join_condition, "left").select(
            *df.columns, coalesce("_shards", lit(1)).alias("_shards")
        )

    # Hashing the input partition id spreads duplicate rows across shards. Unlike a random salt, it
    # is deterministic, so a retried task sends each row to the same shard.
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), col("_shards"))
    all_salts = explode(sequence(lit(0), col("_shards") - 1))
    salted_facts = with_shard_count(facts).withColumn("_salt", salt).drop("_shards")
    replicated_dimension = (
        with_shard_count(dimension).withColumn("_salt", all_salts).drop("_shards")
    )
    return join(salted_facts, replicated_dimension, [*on, "_salt"]).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join in tiles of about ``TILE_ROWS`` by ``TILE_ROWS`` pairs.

    Both inputs must have ``left_rows`` and ``right_rows``: the join key's row count on each side.
    """
    tile_keys = [*on, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            ceil(col(f"{s}_rows") / TILE_ROWS) for s in (side, other_side)
        )
        tiled = df.withColumn(f"_{side}", pmod(xxhash64(*df.columns), num_tiles))
        tiled = tiled.withColumn(
            f"_{other_side}", explode(sequence(lit(0), num_other_tiles - 1))
        )
        # The join inputs are small, so set the partition count or AQE would coalesce them into one.
        return tiled.drop("left_rows", "right_rows").repartition(
            num_partitions, *tile_keys
        )

    pairs = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left"), tile_keys
    )
    return pairs.drop("_left", "_right")


def _plan_hot_key_shards(facts: DataFrame, on: list[str]) -> DataFrame | None:
    """Return shard counts for up to ``MAX_HOT_KEYS`` hot keys, or None if there are none."""
    spark = facts.sparkSession
    sampled_per_shard = ROWS_PER_SHARD * SAMPLE_FRACTION
    key_counts = facts.select(on).sample(SAMPLE_FRACTION, seed=0).groupBy(on).count()
    hot_keys = key_counts.filter(col("count") > sampled_per_shard).orderBy(
        desc("count")
    )
    max_shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_counts = [
        (*key, min(math.ceil(count / sampled_per_shard), max_shards))
        for *key, count in hot_keys.take(MAX_HOT_KEYS)
    ]
    if not shard_counts:
        return None
    key_fields = [
        StructField(f"_hot_{name}", facts.schema[name].dataType) for name in on
    ]
    schema = StructType([*key_fields, StructField("_shards", IntegerType())])
    return create_local_df(spark, shard_counts, schema)
