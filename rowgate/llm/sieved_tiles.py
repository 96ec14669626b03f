"""Vectorized spanning forests over batches of tiles, optimized for sparse similarity graphs."""

from collections.abc import Callable, Iterable, Iterator
from itertools import starmap
from typing import Protocol

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import (
    owners,
    split_by_weight,
    concat_ranges,
    run_bounds,
    segment_sums,
)

_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 1 << 14
_PAIR_BATCH_SIZE = 1 << 16
# At or above this pair count, screening a whole tile is cheaper than enumerating its pairs.
_SCREEN_PAIR_THRESHOLD = 1 << 12

Pairs = tuple[np.ndarray, np.ndarray]


class PairMatcher(Protocol):
    """Identifies pairs of similar rows in a batch.

    Implementations may also define ``screen(rows, starts)`` to avoid enumerating all pairs in large
    tiles. It checks each ``rows[i]`` against ``rows[starts[i]:]`` and yields the candidate pairs.
    """

    def sieve(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter row pairs, returning those that may be similar."""

    def confirm(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the prefiltered pairs that are similar. This may be expensive."""


def sieved_forests(
    judge_of: Callable[[pa.RecordBatch], PairMatcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(node, component)`` edges that connect the similar items in each tile.

    Input rows must be sorted by tile. Pairs that are already connected are skipped, so n duplicates
    need about n confirmations. If the optional ``side`` column varies within a tile, rows on the
    same side do not need to be compared.
    """
    for batch in _batch_by_tile(batches):
        items, nodes = np.unique(batch["item"].to_numpy(), return_inverse=True)
        tile_bounds = run_bounds(batch["tile"].to_numpy())
        has_sides = "side" in batch.column_names
        sides = batch["side"].to_numpy() if has_sides else np.zeros_like(nodes)
        roots = items[_find_component_roots(nodes, tile_bounds, sides, judge_of(batch))]
        yield pa.record_batch(
            {"node": items[items != roots], "component": roots[items != roots]}
        )


def _batch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    buffer, fill_ratio, last_tile = [], 0.0, None
    for batch in batches:
        fill_per_row = max(
            batch.nbytes / max(len(batch), 1) / _BATCH_BYTES, 1 / _BATCH_ROWS
        )
        chunk_rows = int(0.25 / fill_per_row) + 1
        for start in range(0, len(batch), chunk_rows):
            chunk = batch[start : start + chunk_rows]
            tile_ids = chunk["tile"].to_numpy()
            if fill_ratio >= 1 and tile_ids[-1] != last_tile:
                split_index = np.count_nonzero(tile_ids == last_tile)
                yield pa.concat_batches([*buffer, chunk[:split_index]])
                buffer = []
                fill_ratio = 0.0
                chunk = chunk[split_index:]
            buffer.append(chunk)
            fill_ratio = fill_ratio + fill_per_row * len(chunk)
            last_tile = tile_ids[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _batch_pairs(chunks: Iterable[Pairs]) -> Iterator[np.ndarray]:
    """Coalesce chunks of pairs into larger batches for vectorized matching."""
    buffer, pair_count = [], 0
    for pairs in chunks:
        buffer.append(np.stack(pairs))
        pair_count += buffer[-1].shape[1]
        if pair_count >= _PAIR_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, pair_count = [], 0
    if pair_count:
        yield np.hstack(buffer)


def _generate_candidate_pairs(
    components: np.ndarray,
    tile_bounds: np.ndarray,
    sides: np.ndarray,
    matcher: PairMatcher,
) -> Iterator[Pairs]:
    """Yield each tile's row pairs in chunks: across sides, or across components if single-sided."""
    tile_indices = owners(tile_bounds)
    sides = sides - np.minimum.reduceat(sides, tile_bounds[:-1])[tile_indices]
    has_sides = np.logical_or.reduceat(sides, tile_bounds[:-1])[tile_indices]
    sort_keys = tile_indices << 32 | np.where(has_sides, sides, components)
    order = np.argsort(sort_keys, kind="stable")
    bounds = run_bounds(sort_keys[order])
    starts = bounds[1:].repeat(np.diff(bounds))
    counts = tile_bounds[tile_indices + 1] - starts
    if hasattr(matcher, "screen"):
        for tile in np.flatnonzero(
            segment_sums(counts, tile_bounds) >= _SCREEN_PAIR_THRESHOLD
        ).tolist():
            rows = slice(tile_bounds[tile], tile_bounds[tile + 1])
            yield from matcher.screen(order[rows], starts[rows] - rows.start)
            counts[rows] = 0
    for start, end in split_by_weight(counts, _PAIR_BATCH_SIZE):
        rows = slice(start, end)
        yield order[rows].repeat(counts[rows]), order.take(
            concat_ranges(starts[rows], counts[rows])
        )


def _find_component_roots(
    nodes: np.ndarray, tile_bounds: np.ndarray, sides: np.ndarray, matcher: PairMatcher
) -> np.ndarray:
    """Return the smallest node in each node's component. ``nodes`` maps each row to its node."""
    roots = np.arange(nodes.max() + 1)
    components = nodes.copy()

    def drop_connected(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_disconnected = components.take(left) != components.take(right)
        return left[is_disconnected], right[is_disconnected]

    def union(left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            pair_roots = components[left], components[right]
            np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]
            components[:] = roots[nodes]
            left, right = drop_connected(left, right)

    def confirm_and_merge(left: np.ndarray, right: np.ndarray) -> None:
        """Merge confirmed pairs, checking one per component first and 4x as many each round."""
        pair_limit = 1
        while len(left):
            pair_components = np.maximum(components[left], components[right])
            order = np.argsort(pair_components, kind="stable")
            is_selected = (
                concat_ranges(0, np.diff(run_bounds(pair_components[order])))
                < pair_limit
            )
            selected = order[is_selected]
            deferred = order[~is_selected]
            selected = selected[matcher.confirm(left[selected], right[selected])]
            union(left[selected], right[selected])
            (left, right), pair_limit = (
                drop_connected(left[deferred], right[deferred]),
                4 * pair_limit,
            )

    # Compare each row with the tile's first row and the previous row to merge large clusters of
    # duplicates in linear time.
    tile_indices = owners(tile_bounds)
    first_rows = tile_bounds[tile_indices]
    rows = np.flatnonzero(
        (np.arange(len(nodes)) > first_rows + 1)
        & (np.diff(tile_bounds) > 16)[tile_indices]
    )
    confirm_and_merge(
        *matcher.sieve(
            *drop_connected(
                np.append(first_rows[rows], rows - 1), np.append(rows, rows)
            )
        )
    )
    candidates = starmap(
        drop_connected,
        _batch_pairs(
            _generate_candidate_pairs(components, tile_bounds, sides, matcher)
        ),
    )
    for pairs in _batch_pairs(starmap(matcher.sieve, candidates)):
        confirm_and_merge(*pairs)
    return roots
