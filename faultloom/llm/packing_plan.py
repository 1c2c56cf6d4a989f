"""Plan sequence packing: choose length patterns and repeat counts that fit a histogram of pieces into few windows.

The cost depends on the number of distinct lengths, not the number of pieces (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021).
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

type Pattern = tuple[int, ...]


def plan_windows(
    histogram: Mapping[int, int], capacity: int, depth: int
) -> Counter[Pattern]:
    """Return patterns and repeat counts that exactly cover the pieces in ``histogram``.

    ``histogram`` maps lengths (1 to ``capacity``) to counts. Repeat counts for the patterns that fill a window with at
    most ``depth`` pieces are fitted by least squares, rounded, and capped by the pieces available. The remaining pieces
    are packed greedily.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    patterns = list(enumerate_patterns(capacity, depth, capacity))
    pattern_table = np.array(
        [pattern + (0,) * (depth - len(pattern)) for pattern in patterns]
    )

    plan = Counter()
    for index, fitted in sorted(
        fit_repeats(pattern_table, remaining).items(), key=lambda entry: -entry[1]
    ):
        counts = Counter(patterns[index])
        plan[patterns[index]] = repeats = min(
            round(fitted), *(int(remaining[size]) // n for size, n in counts.items())
        )
        remaining[list(counts)] -= repeats * np.array(list(counts.values()))
    return plan + best_fit_decreasing(remaining, capacity)


def is_within_padding_limit(
    plan: Counter[Pattern], capacity: int, max_padding: float
) -> bool:
    """Return whether the plan's padding fraction is at most ``max_padding``, allowing for rounding to whole windows."""
    total_length = sum(sum(pattern) * repeats for pattern, repeats in plan.items())
    return plan.total() <= math.ceil(total_length / capacity / (1 - max_padding))


def choose_split_length(
    histogram: Mapping[int, int], capacity: int, depth: int, max_padding: float
) -> int:
    """Return the largest split length (half a window, a quarter and so on) whose plan meets the padding limit.

    Pieces that fill a window are not split.
    """
    split_length = capacity
    while (split_length := split_length // 2) > 1:
        split_histogram = Counter()
        for length, count in histogram.items():
            step = capacity if length == capacity else split_length
            for start in range(0, length, step):
                split_histogram[min(step, length - start)] += count
        if is_within_padding_limit(
            plan_windows(split_histogram, capacity, depth), capacity, max_padding
        ):
            return split_length
    return 1


def enumerate_patterns(capacity: int, depth: int, max_length: int) -> Iterator[Pattern]:
    """Yield, in descending order, all patterns of at most ``depth`` lengths that sum to ``capacity``.

    No length exceeds ``max_length``.
    """
    for length in range(min(capacity, max_length), (capacity - 1) // depth, -1):
        suffixes = (
            [()]
            if length == capacity
            else enumerate_patterns(capacity - length, depth - 1, length)
        )
        yield from ((length, *suffix) for suffix in suffixes)


def fit_repeats(pattern_table: np.ndarray, histogram: np.ndarray) -> dict[int, float]:
    """Fit repeat counts for the patterns (zero-padded rows of lengths) to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method, whose solution has no more patterns than there are lengths.
    """
    target = histogram[1:].astype(float)
    tolerance = 1e-7 * max(target.max(), 1)
    selected = np.empty(0, int)
    repeats = np.empty(0)
    columns = np.empty((0, len(target)))
    for _ in range(10 * len(target)):
        residual = np.append(0, target - repeats @ columns)
        gains = sum(residual.take(lengths) for lengths in pattern_table.T)
        best_index = gains.argmax()
        if gains[best_index] <= tolerance or best_index in selected:
            break
        selected = np.append(selected, best_index)
        repeats = np.append(repeats, 0)
        columns = np.vstack(
            [
                columns,
                np.bincount(pattern_table[best_index], minlength=len(histogram))[1:],
            ]
        )
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ target))
            < 0
        ).any():
            is_negative = unconstrained < 0
            repeats += (unconstrained - repeats) * np.min(
                repeats[is_negative] / (repeats - unconstrained)[is_negative]
            )
            keep_mask = ~is_negative | (repeats > tolerance / 1000)
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
        repeats = unconstrained
    return dict(zip(selected.tolist(), repeats.tolist(), strict=True))


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Pack pieces longest first, each into the fullest window it fits. Identical windows are filled in bulk."""
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    by_free_space[capacity].append(((), int(histogram.sum())))
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, n_windows = by_free_space[free_space].pop()
            per_window = min(free_space // length, remaining)
            n_filled = min(n_windows, remaining // per_window)
            if n_filled < n_windows:
                by_free_space[free_space].append((pattern, n_windows - n_filled))
            by_free_space[free_space - per_window * length].append(
                (pattern + (length,) * per_window, n_filled)
            )
            remaining -= per_window * n_filled
    plan = Counter()
    for pattern, n_windows in (
        entry for entries in by_free_space.values() for entry in entries if entry[0]
    ):
        plan[pattern] += n_windows
    return plan
