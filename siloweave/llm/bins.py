"""Scalable bin packing, planned from a histogram of item sizes.

Items of the same size are interchangeable, so a plan only maps the *ranks* within each size to
bins. Spark counts the sizes, ranks the items within each size, and joins them to the plan. Each
size adds at most two ranges of equally full bins, and filling a range at least halves its remaining
capacity, so a plan has O(sizes * log(capacity)) rows regardless of the number of items and bins.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from siloweave.llm.search_tree import SearchTree
from siloweave.operators.running import add_sorted_row_numbers
from siloweave.schema import BIGINT, columns
from siloweave.session import create_local_df


class BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity (``room``)."""

    room: int
    first_bin: int
    bins: int


class Placement(NamedTuple):
    """Assignment of ``per_bin`` same-size items to each bin in a range, from ``first_offset``."""

    size: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    first_offset: int


class BinPlan:
    """A packing plan: equal-capacity bins, numbered from 0, and their item placements."""

    def __init__(self, capacity: int):
        if capacity < 1:
            raise ValueError("The capacity must be positive")
        self.capacity = capacity
        self.bins = 0
        self.placements: list[Placement] = []
        self.runs = SearchTree()
        self._placed = Counter()

    def open_bins(self, sizes: Iterable[int], num_bins: int) -> None:
        """Add ``num_bins`` bins, each holding one item per entry in ``sizes``."""
        bin_range = self._new_run(num_bins)
        for size in sizes:
            bin_range = self._put(bin_range, size, 1)
        self.runs.add(bin_range)

    def best_fit_decreasing(self, size_counts: Mapping[int, int]) -> None:
        """Place each item, largest first, in the fullest bin it fits, or in a new bin if none fits.

        Ties go to the lowest bin number. An item larger than the capacity gets its own bin.
        """
        for size, remaining in sorted(size_counts.items(), reverse=True):
            while remaining:
                bin_range = self.runs.take_at_least((size,))
                # A bin that receives an item remains the best fit until it cannot hold another.
                per_bin = min(
                    remaining,
                    max(1, (bin_range.room if bin_range else self.capacity) // size),
                )
                bin_range = bin_range or self._new_run(remaining // per_bin)
                used_bins = min(bin_range.bins, remaining // per_bin)
                if used_bins < bin_range.bins:
                    self.runs.add(
                        BinRange(
                            bin_range.room,
                            bin_range.first_bin + used_bins,
                            bin_range.bins - used_bins,
                        )
                    )
                self.runs.add(
                    self._put(bin_range._replace(bins=used_bins), size, per_bin)
                )
                remaining -= used_bins * per_bin

    def _new_run(self, num_bins: int) -> BinRange:
        self.bins += num_bins
        return BinRange(self.capacity, self.bins - num_bins, num_bins)

    def _put(self, bin_range: BinRange, size: int, per_bin: int) -> BinRange:
        offset = self.capacity - bin_range.room
        self.placements.append(
            Placement(
                size,
                self._placed[size],
                bin_range.first_bin,
                bin_range.bins,
                per_bin,
                offset,
            )
        )
        self._placed[size] += bin_range.bins * per_bin
        return bin_range._replace(room=bin_range.room - size * per_bin)


def compute_size_histogram(items_df: DataFrame) -> dict[int, int]:
    """Collect the item count per ``size``. The caller must bound the number of distinct sizes."""
    counts = items_df.groupBy("size").count().toArrow()
    return dict(zip(counts["size"].to_pylist(), counts["count"].to_pylist()))


def assign_bins(
    items_df: DataFrame, order_by: Sequence[str], placements: Sequence[Placement]
) -> DataFrame:
    """Add each item's ``bin`` and ``offset``. Items of equal ``size`` are ranked by ``order_by``."""
    schema = columns(**dict.fromkeys(Placement._fields, BIGINT))
    placements_df = create_local_df(items_df.sparkSession, placements, schema)
    return (
        add_sorted_row_numbers(items_df, ["size"], order_by, "rank")
        .join(broadcast(placements_df), "size")
        .filter("rank >= first_rank AND rank < first_rank + bins * per_bin")
        .select(
            *items_df.columns,
            expr("first_bin + (rank - first_rank) DIV per_bin AS bin"),
            expr("first_offset + (rank - first_rank) % per_bin * size AS offset"),
        )
    )
