"""MinHash LSH keys for near-duplicate lines, independent of edit position.

A line's character q-grams are assigned to bins by hash, so by content rather than position, and its
*sketch* stores the minimum hash of each bin. The probability that two lines match in a bin is
roughly the Jaccard similarity of their q-grams. Each key combines only a few bins, so lines can
share a key even if most bins differ. Matching is probabilistic, and recall is lowest when
single-character edits are spread across the line.
"""

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    mix64,
    owners,
    split_by_weight,
    concat_ranges,
    to_binary,
)
from rowgate.llm.texts import to_code_points, ngram_hashes

_SECTION_BITS = 5
_SECTIONS = 1 << _SECTION_BITS
_GRAMS_PER_BATCH = 1 << 16
_EMPTY = np.uint32(0xFFFFFFFF)
_HASH_MULTIPLIERS = mix64(np.arange(_SECTIONS, dtype=np.uint64)).astype(np.uint32) | 1
# Eight permutations of the bins, each split into groups of four.
_KEY_SECTIONS = np.argsort(
    mix64(np.arange(8 * _SECTIONS, dtype=np.uint64)).reshape(8, -1)
).reshape(-1, 4)
# A pair's tier depends on its longer line's length. Short lines need shorter q-grams and keys.
_TIER_MIN_LENGTHS = np.array([1, 13, 65])
_GRAM_SIZES = [2, 5, 8]
_KEY_MASKS = np.array([(1 << 16 * num_bins) - 1 for num_bins in (3, 3, 4)], np.uint64)
_SALTS = mix64(
    np.arange(len(_TIER_MIN_LENGTHS) * len(_KEY_SECTIONS), dtype=np.uint64)
).reshape(len(_TIER_MIN_LENGTHS), -1)

KEYS_PER_SKETCH = len(_KEY_SECTIONS)
NUM_TIERS = len(_TIER_MIN_LENGTHS)


def sketches(lines: list[str], max_change: float) -> pa.Array:
    """Return each line's serialized sketches for its tier and those of longer potential matches."""
    lengths = np.array(list(map(len, lines)), np.int64)[:, None]
    meets_min_length = lengths >= np.floor(_TIER_MIN_LENGTHS * (1 - max_change))
    rows, tiers = np.nonzero(
        meets_min_length & (lengths < np.append(_TIER_MIN_LENGTHS[1:], np.inf))
    )
    table = np.empty((len(rows), _SECTIONS + 1), "<u2")
    table[:, -1] = tiers
    for tier in np.unique(tiers).tolist():
        tier_lines = [lines[row] for row in rows[tiers == tier].tolist()]
        table[tiers == tier, :-1] = _compute_minhashes(tier_lines, _GRAM_SIZES[tier])
    bounds = np.searchsorted(rows, np.arange(len(lines) + 1))
    return to_binary(table.reshape(-1), bounds * (_SECTIONS + 1))


def sketch_keys(
    column: pa.Array, key_slice: slice = slice(None)
) -> tuple[np.ndarray, ...]:
    """Return the keys in ``key_slice``, row index and tier of each sketch from :func:`sketches`."""
    values, bounds = from_binary(column, "<u2")
    table = values.reshape(-1, _SECTIONS + 1)
    tiers = table[:, -1]
    bands = table.take(_KEY_SECTIONS[key_slice].reshape(-1), axis=1).view("<u8")
    keys = bands & _KEY_MASKS[tiers, None] ^ _SALTS[:, key_slice][tiers]
    return keys, owners(bounds // (_SECTIONS + 1)), tiers


def _compute_minhashes(lines: list[str], q: int) -> np.ndarray:
    """Return the minimum q-gram hash for each line and bin, reduced to 16 bits."""
    # Pad each line so its first and last characters appear in as many q-grams as the others.
    padding = "\n" * (q - 1)
    counts = np.array([len(line) + q - 1 for line in lines], np.int64)
    bounds = lengths_to_bounds(counts)
    hashes = ngram_hashes(to_code_points(padding.join(["", *lines, ""])), q)[
        : bounds[-1]
    ]
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x2C1B3C6D)
    minhashes = np.full((len(lines), _SECTIONS), _EMPTY)
    flat_indices = np.repeat(np.arange(len(lines)) * _SECTIONS, counts) + (
        hashes >> 32 - _SECTION_BITS
    )
    np.minimum.at(minhashes.reshape(-1), flat_indices, hashes)
    # Fill each empty bin with the minimum over the whole line, using a bin-specific hash function.
    empty_rows, empty_bins = np.divmod(np.flatnonzero(minhashes == _EMPTY), _SECTIONS)
    for start, end in split_by_weight(counts[empty_rows], _GRAMS_PER_BATCH):
        rows = empty_rows[start:end]
        bins = empty_bins[start:end]
        rehashed = hashes.take(
            concat_ranges(bounds[rows], counts[rows])
        ) * _HASH_MULTIPLIERS[bins].repeat(counts[rows])
        minhashes[rows, bins] = np.minimum.reduceat(
            rehashed, lengths_to_bounds(counts[rows])[:-1]
        )
    return (minhashes ^ minhashes >> 16).astype("<u2")
