"""The linear grouping scheme for bin packing (Fernandez de la Vega and Lueker, 1981).

It works on a histogram of lengths, so its cost does not depend on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from siloweave.llm.bins import BinPlan

GROUPS = 256
PIVOTS_PER_SIZE = 12
_TOLERANCE = 1e-7


def plan_by_linear_grouping(
    counts: Mapping[int, int], capacity: int, max_groups: int, small_share: float
) -> BinPlan:
    """Pack ``counts[length]`` items of each length, approximately minimizing the number of bins.

    No length may exceed ``capacity``.

    1. Sort items longer than ``small_share * capacity`` into at most ``max_groups`` groups of equal
       cardinality. Round each item up to its group's maximum to reduce the number of distinct sizes.
    2. Solve a linear program for the number of bins per *configuration*: a combination of rounded
       sizes that fits in one bin.
    3. Replace rounded sizes with the original items. Fill the last slot of each multi-item bin by
       best fit to reclaim space lost to rounding; any item planned for that slot is sure to fit.
    4. Pack the small items, and those left over from fractional bin counts, by best fit as well.
    """
    large_counts = {
        length: count
        for length, count in counts.items()
        if length > small_share * capacity
    }
    lengths_by_size = _round_up_sizes(large_counts, max_groups)
    demand = {size: lengths.total() for size, lengths in lengths_by_size.items()}
    plan = BinPlan(capacity)
    for configuration, n_bins in solve_configuration_lp(demand, capacity):
        leading_sizes = configuration[:-1] or configuration
        _pack_original_lengths(
            plan,
            [_pop_longest(lengths_by_size[size], n_bins) for size in leading_sizes],
        )
    plan.best_fit_decreasing(
        sum(lengths_by_size.values(), Counter(counts) - Counter(large_counts))
    )
    return plan


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return each configuration's sizes and bin count, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every iterate is
    feasible, so hitting the pivot limit gives a valid but possibly suboptimal packing.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    counts = np.array(list(demand.values()), float)
    basis = np.diag(capacity // sizes)
    inverse = np.linalg.inv(basis)
    # Perturb the demands: equal values would tie in nearly every ratio test and stall the solver.
    perturbed = (
        counts / counts.max() * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin((inverse @ perturbed)[candidates] / direction[candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    bin_counts = np.floor(inverse @ counts + _TOLERANCE).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, row).tolist(), n_bins)
        for row, n_bins in zip(basis, bin_counts)
        if n_bins > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the count per size that maximizes total price."""
    stride = int(sizes.min())
    best = np.full(
        2 * capacity + stride, -np.inf
    )  # Indexed by capacity + free space (may be < 0)
    best[capacity:] = 0
    windows = sliding_window_view(best, stride)
    for start in range(capacity + stride, 2 * capacity + 1, stride):
        best[start : start + stride] = (windows[start - sizes] + prices[:, None]).max(
            0, initial=0
        )
    item_counts = np.zeros(len(sizes), np.int64)
    position = 2 * capacity
    while best[position] > 0:
        size_idx = np.argmax(best[position - sizes] + prices)
        item_counts[size_idx] += 1
        position -= sizes[size_idx]
    return item_counts


def _round_up_sizes(counts: Mapping[int, int], max_groups: int) -> dict[int, Counter]:
    """Group items and map each rounded-up size to a histogram of its original lengths."""
    remaining = Counter(counts)
    cardinality = -(-remaining.total() // max_groups)
    lengths_by_size = {}
    while remaining:
        group = _pop_longest(remaining, cardinality)
        lengths_by_size.setdefault(max(group), Counter()).update(group)
    return lengths_by_size


def _pack_original_lengths(plan: BinPlan, slots: list[Counter]) -> None:
    """Open bins with one item from each of ``slots``, batching bins with identical item lengths."""
    while slots := [lengths for lengths in slots if lengths]:
        n_bins = min(lengths[max(lengths)] for lengths in slots)
        plan.open_bins(
            [max(_pop_longest(lengths, n_bins)) for lengths in slots], n_bins
        )


def _pop_longest(lengths: Counter, n_items: int) -> Counter:
    """Remove and return the ``n_items`` longest items, or all if there are fewer."""
    popped = Counter()
    while n_items and lengths:
        longest = max(lengths)
        popped[longest] = min(n_items, lengths[longest])
        n_items -= popped[longest]
        lengths[longest] -= popped[longest]
        if not lengths[longest]:
            del lengths[longest]
    return popped
