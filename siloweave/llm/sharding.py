"""Shard a corpus with best-fit decreasing bin packing, keeping each group in a single shard."""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, octet_length, struct, xxhash64

from siloweave.llm.bins import BinPlan, Placement, assign_bins, compute_size_histogram
from siloweave.llm.documents import text_or_empty
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.operators.running import add_sorted_row_numbers
from siloweave.storage import materialize

# Group sizes are rounded up to this many significant bits. This overestimates a size by under 0.05%
# and leaves at most 2,048 distinct sizes per power of two.
SIZE_DIGITS = 12


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, ``size``, the ``carried`` columns, ``shard`` and ``slot`` for each row.

    Pass either a ``capacity`` in bytes, to pack rows into few shards within that limit, or a number
    of ``shards``, to balance their sizes. Rows with the same ``group`` (by default, the same text)
    share a shard and get consecutive slots. An oversized group gets a dedicated shard.

    ``size`` is the text's UTF-8 byte length plus one; null text is treated as empty and has size 1.
    Slots are zero-based and contiguous. Equal-sized groups are ordered by hash, and rows within a
    group by ID. Duplicate rows and rows with null IDs each get their own slot.
    """
    if (capacity is None) == (shards is None):
        raise ValueError("Give either a capacity or a number of shards")
    size = (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    # Hash collisions are harmless: the colliding groups just share a shard.
    group_key = xxhash64(text_or_empty() if group is None else group).alias("group")
    doc_sizes = materialize(docs.select(group_key, "doc_id", size, *carried), "sizes")

    dropped_bits = f"greatest(length(bin(sum(size))) - {SIZE_DIGITS}, 0)"
    rounded_size = expr(
        f"shiftleft(shiftright(sum(size) - 1, {dropped_bits}) + 1, {dropped_bits}) AS size"
    )
    group_sizes = materialize(doc_sizes.groupBy("group").agg(rounded_size), "groups")
    histogram = compute_size_histogram(group_sizes)
    plan = (
        plan_equal_shards(histogram, shards)
        if capacity is None
        else plan_shards(histogram, capacity)
    )

    assignments = assign_bins(group_sizes, ["group"], plan).selectExpr(
        "group", "int(bin) AS shard"
    )
    sharded_docs = lookup_join(doc_sizes, materialize_if_large(assignments), ["group"])
    return add_sorted_row_numbers(
        sharded_docs, ["shard"], ["group", "doc_id"], "slot"
    ).drop("group")


def write_shards(
    docs: DataFrame,
    path: str,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> None:
    """Write each ``document`` and its ``slot`` to new Parquet partitions, ``<path>/shard=<n>``."""
    sharded_docs = assign_shards(
        docs, capacity, shards, group, [struct("*").alias("document")]
    )
    sorted_docs = sharded_docs.select("shard", "slot", "document").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def plan_shards(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``histogram[size]`` groups of each size into shards using best-fit decreasing."""
    plan = BinPlan(capacity)
    plan.best_fit_decreasing(histogram)
    return plan.placements


def plan_equal_shards(histogram: Mapping[int, int], shards: int) -> list[Placement]:
    """Balance shards using best-fit decreasing, with the floored mean shard size as the capacity.

    Fewer than ``shards`` groups can overflow: each exceeds the free space of every shard, and
    together they exceed the total free space by under ``shards`` bytes. They are assigned to the
    least-loaded shards, so shard sizes differ by at most one group.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    plan = BinPlan(_target_shard_bytes(histogram, shards))
    plan.best_fit_decreasing(histogram)
    load_heap = sorted(
        (-run.room, shard)
        for run in plan.runs
        for shard in range(run.first_bin, min(run.first_bin + run.bins, shards))
    )
    placements = []
    for placement in plan.placements:
        bins_in_range = min(placement.bins, max(shards - placement.first_bin, 0))
        placements.append(placement._replace(bins=bins_in_range))
        for group_index in range(
            bins_in_range * placement.per_bin, placement.bins * placement.per_bin
        ):
            excess_bytes, shard = load_heap[0]
            heapq.heapreplace(load_heap, (excess_bytes + placement.size, shard))
            rank = placement.first_rank + group_index
            offset = plan.capacity + excess_bytes
            placements.append(Placement(placement.size, rank, shard, 1, 1, offset))
    return placements


def _target_shard_bytes(histogram: Mapping[int, int], shards: int) -> int:
    """Return the target bytes per shard, after giving each oversized group a dedicated shard."""
    total_bytes = sum(size * count for size, count in histogram.items())
    for size in Counter(dict(sorted(histogram.items(), reverse=True))).elements():
        if size * shards <= total_bytes:
            break
        total_bytes = total_bytes - size
        shards = shards - 1
    return max(total_bytes // shards, 1)
