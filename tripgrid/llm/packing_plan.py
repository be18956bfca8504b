"""Compute a sequence bin-packing plan from a histogram of piece lengths.

The configuration linear program (LP) chooses how often to use each packing pattern so that all
pieces are covered by as few sequences as possible (Gilmore and Gomory, 1961). It is solved by
multiplicative weights (Plotkin, Shmoys and Tardos, 1995), with a knapsack pricing step to select
the next configuration. The solution is rounded down and the remaining pieces are packed by best
fit. Runtime depends on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum fraction of a length class's demand covered in one step.
_STEP = 1 / 8
# Learning rate for each pass: controls how much covering a class's full demand lowers its price.
_RATES = (1.0, 0.3, 0.1, 0.03)


class Pattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences.

    ``content`` holds (length, count) pairs, and ``room`` is the unused capacity per sequence.
    """

    room: int
    n_sequences: int
    content: tuple[tuple[int, int], ...]


def plan_packing(histogram: np.ndarray, n_classes: int = 96) -> list[Pattern]:
    """Return patterns that hold exactly ``histogram[n]`` pieces of each length ``n``.

    The histogram's last index is the capacity. If there are more than ``n_classes`` distinct
    lengths, the LP buckets adjacent lengths into classes represented by their mean length.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    if not remaining.any():
        return []
    classes = _length_classes(remaining, n_classes)
    demands = np.array([remaining[lengths].sum() for lengths in classes])
    sizes = np.array(
        [round(np.average(lengths, weights=remaining[lengths])) for lengths in classes]
    )
    solution = solve_program(sizes, demands, capacity)

    patterns = []
    for counts in sorted(solution, key=lambda counts: counts[::-1], reverse=True):
        configuration = [(classes[i], counts[i]) for i in np.flatnonzero(counts)[::-1]]
        patterns.extend(
            _round_down(configuration, int(solution[counts] + 1e-6), remaining)
        )
    # Rounding to actual lengths leaves gaps, so also try best fit on the underfilled sequences.
    candidate_plans = (
        _pack_remaining(patterns, histogram, max_free_space)
        for max_free_space in (0, capacity // 256, capacity)
    )
    return min(
        candidate_plans, key=lambda plan: sum(pattern.n_sequences for pattern in plan)
    )


def solve_program(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Approximately solve the LP and return the fractional sequence count per configuration.

    A configuration is a tuple of piece counts in ascending size order. Each pass repeatedly adds
    the highest-priced configuration and scales down the prices of the classes it covers. The next
    pass starts from those prices with a lower learning rate.
    """
    prices, solutions = sizes / capacity, []
    for rate in _RATES:
        solution: dict[tuple[int, ...], float] = defaultdict(float)
        unmet_demand = demands.astype(float)
        last_covered_at = np.zeros(len(sizes))
        while (is_unmet := unmet_demand > 1e-9 * demands).any():
            counts = _solve_knapsack(sizes, prices * is_unmet, capacity)
            used_classes = np.flatnonzero(counts)
            step_size = (
                np.minimum(unmet_demand, _STEP * demands)[used_classes]
                / counts[used_classes]
            ).min()
            solution[tuple(counts.tolist())] += step_size
            unmet_demand -= step_size * counts
            prices = prices * np.exp(-rate * step_size * counts / demands)
            last_covered_at[used_classes] = sum(solution.values())
        # Classes covered last are harder to pack, so raise their prices more for the next pass.
        prices = prices * np.exp(rate * last_covered_at / last_covered_at.max())
        solutions.append(solution)
    return min(solutions, key=lambda solution: sum(solution.values()))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the piece counts, by ascending size, that maximize total price within ``capacity``."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item_idx, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        # Binary splitting: groups of 1, 2, 4, ... pieces form any count. Stop at a dominated group.
        while size <= capacity and price > best_values[size]:
            candidate_values = best_values[:-size] + price
            last_item[size:][candidate_values > best_values[size:]] = item_idx
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            size, price = 2 * size, 2 * price
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return counts


def _length_classes(histogram: np.ndarray, n_classes: int) -> list[np.ndarray]:
    lengths = np.flatnonzero(histogram)
    capacity = len(histogram) - 1
    if len(lengths) <= n_classes:
        return list(lengths[:, None])
    class_ids = np.where(
        lengths == capacity, n_classes, (lengths - 1) * n_classes // capacity
    )
    return np.split(lengths, np.flatnonzero(np.diff(class_ids)) + 1)


def _round_down(
    configuration: list[tuple[np.ndarray, int]], n_sequences: int, remaining: np.ndarray
) -> Iterator[Pattern]:
    """Yield patterns for a (class, count) configuration, decrementing ``remaining`` in place.

    Each class contributes its longest piece that leaves space for the others. The last slot takes
    the longest piece of any class that still fits.
    """
    *leading, (last_class, n_last) = configuration
    slots = [*leading, (last_class, n_last - 1)] if n_last > 1 else leading
    while n_sequences:
        free_space, content = len(remaining) - 1, {}
        reserved = sum(int(lengths[0]) * count for lengths, count in configuration)
        for lengths, count in slots:
            reserved -= int(lengths[0]) * count
            feasible_lengths = lengths[
                (remaining[lengths] >= count)
                & (lengths * count <= free_space - reserved)
            ]
            if not len(feasible_lengths):
                return
            content[int(feasible_lengths[-1])] = count
            free_space -= int(feasible_lengths[-1]) * count
        available = remaining.copy()
        available[list(content)] -= np.array(list(content.values()), np.int64)
        feasible_lengths = np.flatnonzero(available[: free_space + 1])
        if not len(feasible_lengths) or feasible_lengths[-1] < last_class[0]:
            return
        last_length = int(feasible_lengths[-1])
        content[last_length] = content.get(last_length, 0) + 1
        n_filled = min(
            n_sequences, *(int(remaining[n]) // count for n, count in content.items())
        )
        remaining[list(content)] -= n_filled * np.array(list(content.values()))
        n_sequences -= n_filled
        yield Pattern(free_space - last_length, n_filled, tuple(content.items()))


def _pack_remaining(
    patterns: list[Pattern], histogram: np.ndarray, max_free_space: int
) -> list[Pattern]:
    """Keep patterns with at most ``max_free_space`` unused; pack all other pieces by best fit."""
    retained = sorted(p for p in patterns if p.room <= max_free_space)
    remaining = histogram.astype(np.int64)
    for pattern in retained:
        for length, count in pattern.content:
            remaining[length] -= count * pattern.n_sequences
    return best_fit(retained, remaining)


def best_fit(patterns: list[Pattern], remaining: np.ndarray) -> list[Pattern]:
    """Pack the remaining pieces by best-fit decreasing. ``patterns`` must be sorted by ``room``."""
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pieces = int(remaining[length])
        while n_pieces:
            idx = bisect_left(patterns, (length,))
            is_new = idx == len(patterns)
            target = (
                Pattern(len(remaining) - 1, n_pieces, ())
                if is_new
                else patterns.pop(idx)
            )
            count = min(target.room // length, n_pieces)
            n_filled = min(target.n_sequences, n_pieces // count)
            content = (*target.content, (length, count))
            insort(patterns, Pattern(target.room - length * count, n_filled, content))
            if n_filled < target.n_sequences and not is_new:
                insort(
                    patterns, target._replace(n_sequences=target.n_sequences - n_filled)
                )
            n_pieces -= n_filled * count
    return patterns
