"""Plan which chunk lengths to pack into each sequence, using only the length histogram.

Uses non-negative least-squares histogram packing (Krell et al., 2021). The cost depends on the
window size, not on the number of chunks.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` sequences, with ``pieces[length]`` chunks of each length."""

    pieces: dict[int, int]
    repeats: int


def plan_sequences(
    histogram: dict[int, int], window: int, depth: int, bins: int
) -> list[PackingPattern]:
    """Return patterns of at most ``window`` tokens that cover exactly the chunks in ``histogram``.

    Lengths are rounded up to one of ``bins`` sizes, and all combinations of up to ``depth`` sizes
    that fill the window are enumerated. Their repeat counts are fitted to the histogram and
    rounded. Any remaining chunks are packed greedily by exact length.
    """
    remaining = +Counter(histogram)
    patterns = (
        [PackingPattern({window: 1}, remaining.pop(window))]
        if window in remaining
        else []
    )
    bins = min(bins, window)
    lengths_by_bin: dict[int, list[int]] = {size: [] for size in range(1, bins + 1)}
    for length in sorted(remaining):
        lengths_by_bin[-(-length * bins // window)].append(length)

    combinations = list(_combinations(bins, depth, bins))
    packing_matrix = np.zeros((bins, len(combinations)))
    for column, sizes in enumerate(combinations):
        np.add.at(packing_matrix[:, column], np.array(sizes) - 1, 1)
    counts = np.array(
        [sum(remaining[n] for n in lengths) for lengths in lengths_by_bin.values()],
        float,
    )
    # Penalize each missing or leftover chunk in proportion to its size.
    weights = np.sqrt(np.arange(1, bins + 1) / bins)
    repeats = np.rint(
        solve_nonnegative(packing_matrix * weights[:, None], counts * weights)
    ).astype(np.int64)

    for column in sorted(np.flatnonzero(repeats), key=lambda column: -repeats[column]):
        length_bins = [lengths_by_bin[size] for size in combinations[column]]
        patterns += _assign_exact_lengths(length_bins, int(repeats[column]), remaining)
    return patterns + list(_pack_first_fit_decreasing(+remaining, window))


def solve_nonnegative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||`` (Lawson and Hanson, 1974).

    The solution has no more positive entries than the matrix has rows, so rounding error is small.
    """
    free, values = np.zeros(0, np.int64), np.zeros(0)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, free] @ values) @ matrix
        gradient[free] = 0
        if gradient.max() <= tolerance:
            break
        free = np.append(free, gradient.argmax())
        values = np.append(values, 0.0)
        while len(free):
            columns = matrix[:, free]
            gram = columns.T @ columns + 1e-12 * np.eye(len(free))
            candidate = np.linalg.solve(gram, target @ columns)
            negative = candidate < 0
            if not negative.any():
                values = candidate
                break
            values += (candidate - values) * (
                values[negative] / (values - candidate)[negative]
            ).min()
            free = free[values > tolerance]
            values = values[values > tolerance]
    solution = np.zeros(matrix.shape[1])
    solution[free] = values
    return solution


def _combinations(total: int, depth: int, max_size: int) -> Iterator[tuple[int, ...]]:
    """Yield all integer partitions of ``total`` into at most ``depth`` non-increasing sizes."""
    if total == 0:
        yield ()
        return
    for size in range(min(total, max_size), (total - 1) // depth, -1):
        for rest in _combinations(total - size, depth - 1, size):
            yield size, *rest


def _assign_exact_lengths(
    length_bins: list[list[int]], max_repeats: int, remaining: Counter
) -> Iterator[PackingPattern]:
    """Allocate one chunk per length bin from ``remaining``, up to ``max_repeats`` times."""
    while max_repeats:
        chunk_counts: Counter = Counter()
        for lengths in length_bins:
            length = next(
                (n for n in reversed(lengths) if remaining[n] > chunk_counts[n]), None
            )
            if length is None:
                return
            chunk_counts[length] += 1
        pattern = _allocate_pattern(chunk_counts, max_repeats, remaining)
        max_repeats -= pattern.repeats
        yield pattern


def _pack_first_fit_decreasing(
    remaining: Counter, window: int
) -> Iterator[PackingPattern]:
    """Yield patterns filled with the longest chunks that fit, each repeated as often as possible."""
    lengths = sorted(remaining)
    while lengths:
        chunk_counts = {}
        capacity = window
        end = len(lengths)
        while end := bisect_right(lengths, capacity, hi=end):
            end -= 1
            length = lengths[end]
            chunk_counts[length] = min(remaining[length], capacity // length)
            capacity -= chunk_counts[length] * length
        yield _allocate_pattern(chunk_counts, remaining[lengths[-1]], remaining)
        for length in chunk_counts:
            if not remaining[length]:
                lengths.remove(length)


def _allocate_pattern(
    chunk_counts: dict[int, int], max_repeats: int, remaining: Counter
) -> PackingPattern:
    repeats = min(
        max_repeats,
        *(remaining[length] // count for length, count in chunk_counts.items()),
    )
    remaining.subtract(
        {length: count * repeats for length, count in chunk_counts.items()}
    )
    return PackingPattern(dict(chunk_counts), repeats)
