"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned from a length histogram.

Large items are split into groups of equal count and rounded up within each group, leaving few distinct sizes. A linear
program (LP) determines how many bins use each configuration of those sizes. Actual items are then assigned to the slots
of their rounded sizes, and small items are placed by best fit. Identical bins share one record, so time and memory
depend on the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

GROUPS = 256
# Small-item thresholds as fractions of capacity. Lower values give the LP more choice; higher ones round up fewer items.
SMALL_SHARES = (9 / 20, 2 / 5, 1 / 3, 1 / 4, 1 / 5)

# Relative optimality tolerance of the LP. Every iteration is a valid packing, so the step limit only affects density.
TOLERANCE = 1e-4
STEPS_PER_SIZE = 50

type Runs = deque[tuple[int, int]]


class Bins(NamedTuple):
    """A group of ``copies`` identical bins, each with items of the given ``lengths`` and ``free`` capacity left."""

    free: int
    lengths: tuple[int, ...]
    copies: int

    def adding(self, length: int, items_per_bin: int, copies: int) -> "Bins":
        return Bins(
            self.free - length * items_per_bin,
            self.lengths + (length,) * items_per_bin,
            copies,
        )


def plan_bins(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_shares: Sequence[float] = SMALL_SHARES,
) -> list[Bins]:
    """Pack ``counts[length]`` items of each length, returning the plan with the fewest bins across ``small_shares``."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plans = (
        _plan_grouped_bins(counts, capacity, groups, share) for share in small_shares
    )
    return min(plans, key=lambda plan: sum(bins.copies for bins in plan))


def _plan_grouped_bins(
    counts: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Bins]:
    large_counts = {
        length: count
        for length, count in counts.items()
        if capacity * small_share < length < capacity
    }
    runs_by_size = _group_by_rounded_size(large_counts, groups)
    demand = {
        size: sum(count for _, count in runs) for size, runs in runs_by_size.items()
    }
    bins = [
        filled_bins
        for sizes, copies in _solve_configuration_lp(demand, capacity)
        for filled_bins in _assign_items_to_slots(
            sizes, Bins(capacity, (), copies), runs_by_size
        )
    ]
    remaining_counts = Counter(
        {
            length: count
            for length, count in counts.items()
            if length not in large_counts
        }
    )
    for length, count in (run for runs in runs_by_size.values() for run in runs):
        remaining_counts[length] += count
    return best_fit_decreasing(bins, remaining_counts, capacity)


def _group_by_rounded_size(counts: Mapping[int, int], groups: int) -> dict[int, Runs]:
    """Map each rounded size (a group's maximum length) to its ``(length, count)`` runs in descending order."""
    pending_runs = deque(sorted(counts.items(), reverse=True))
    items_per_group = -(-sum(counts.values()) // groups)
    runs_by_size = defaultdict(deque)
    while pending_runs:
        runs_by_size[pending_runs[0][0]].extend(
            _take_items(pending_runs, items_per_group)
        )
    return runs_by_size


def _take_items(runs: Runs, num_items: int) -> Iterator[tuple[int, int]]:
    while runs and num_items:
        length, count = runs.popleft()
        if count > num_items:
            runs.appendleft((length, count - num_items))
        yield length, min(count, num_items)
        num_items -= min(count, num_items)


def _solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the configuration LP by the simplex method with column generation, and round the solution down.

    The initial basis has one configuration per size. The configuration with the highest value at the current dual
    prices enters the basis (Gilmore and Gomory, 1961), until no configuration's value exceeds the cost of one bin.
    """
    if not demand:
        return
    sizes = np.array(list(demand))
    demand_counts = np.array(list(demand.values()), float)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to break ties that could make the simplex method cycle.
    copies = inverse @ (demand_counts + np.sqrt(np.linspace(1e-8, 1e-6, len(sizes))))
    for _ in range(STEPS_PER_SIZE * len(sizes)):
        best_value, entering = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if best_value <= 1 + TOLERANCE:
            break
        direction = inverse @ entering
        ratios = np.divide(
            copies, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-9
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        copies -= ratios[leaving] * direction
        inverse -= np.outer(direction, pivot_row)
        copies[leaving], inverse[leaving], basis[leaving] = (
            ratios[leaving],
            pivot_row,
            entering,
        )
    for configuration, count in zip(
        basis, np.floor(inverse @ demand_counts + 1e-6), strict=True
    ):
        if count >= 1:
            yield np.repeat(sizes, configuration).tolist(), int(count)


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack problem for one bin. Return the maximum value and the item count per size."""
    # Negative capacities index into the second half, which marks them as infeasible.
    best_values = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    stride = sizes.min()
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        best_values[capacities] = (
            best_values[capacities[:, None] - sizes] + prices
        ).max(axis=1, initial=0)
    item_counts = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while best_values[remaining_capacity] > 0:
        best_index = (best_values[remaining_capacity - sizes] + prices).argmax()
        item_counts[best_index] += 1
        remaining_capacity -= sizes[best_index]
    return best_values[capacity], item_counts


def _assign_items_to_slots(
    sizes: list[int], empty_bins: Bins, runs_by_size: Mapping[int, Runs]
) -> list[Bins]:
    """Fill each configuration slot with an item of that rounded size, splitting bin groups where lengths differ."""
    bins = [empty_bins]
    for size in sizes:
        filled_bins = []
        for bin_group in bins:
            assigned_runs = list(_take_items(runs_by_size[size], bin_group.copies))
            filled_bins += [
                bin_group.adding(length, 1, count) for length, count in assigned_runs
            ]
            if num_unfilled := bin_group.copies - sum(
                count for _, count in assigned_runs
            ):
                filled_bins.append(bin_group._replace(copies=num_unfilled))
        bins = filled_bins
    return [bin_group for bin_group in bins if bin_group.lengths]


def best_fit_decreasing(
    bins: list[Bins], counts: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Place each item, longest first, in the fullest bin it fits in, opening a new bin if there is none."""
    bins = sorted(bins)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(bins, length, key=lambda bin_group: bin_group.free)
            best_fit = (
                bins.pop(index) if index < len(bins) else Bins(capacity, (), count)
            )
            items_per_bin = min(best_fit.free // length, count)
            bins_used = min(best_fit.copies, count // items_per_bin)
            insort(bins, best_fit.adding(length, items_per_bin, bins_used))
            if best_fit.lengths and bins_used < best_fit.copies:
                insort(bins, best_fit._replace(copies=best_fit.copies - bins_used))
            count -= bins_used * items_per_bin
    return bins
