"""SimHash fingerprints and blocking keys for finding near-duplicate lines.

Each line has two 64-bit fingerprints, both split into blocks. By the pigeonhole principle, a few
differences leave most blocks unchanged, so each combination of that many blocks is a blocking key.

- ``whole``: each bit is a majority vote over all distinct words. Any three of six blocks form a
  key, which finds all fingerprints within Hamming distance 3 (Manku, Jain and Das Sarma, 2007) and
  many beyond it.
- ``sections``: each of eight blocks is computed from one eighth of the line. Any seven form a key.
  One word can flip many bits of a short line's ``whole``, but here a typo affects only one block.
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import (
    lengths_to_bounds,
    distinct_per_segment,
    mix64,
    concat_ranges,
    segment_sums,
)
from rowgate.llm.texts import Words

FINGERPRINT_COLUMNS = ["whole", "sections", "dispensable"]

# With fewer words, too many sections are empty for the rest to form a selective key.
_MIN_WORDS = 6
_BLOCKS = [
    (1 << end) - (1 << start) for start, end in pairwise(64 * n // 6 for n in range(7))
]
_WHOLE_MASKS = np.array([sum(blocks) for blocks in combinations(_BLOCKS, 3)], np.uint64)
_SECTION_MASKS = ~np.array([0xFF << 8 * block for block in range(8)], np.uint64)

KEYS_PER_LINE = len(_WHOLE_MASKS) + len(_SECTION_MASKS)


def compute_fingerprints(lines: list[str], max_change: float) -> dict[str, np.ndarray]:
    """Compute :data:`FINGERPRINT_COLUMNS` as signed 64-bit integers. Each line must contain a word.

    ``dispensable`` is a bitmask of the sections that cover at most ``max_change`` of the line. Only
    these may be omitted from a key, so that lines sharing only a template do not collide.
    """
    words = Words.of(pa.array(lines, pa.string()))
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    section_bounds = words.bounds[:-1, None] + word_counts[:, None] * np.arange(8) // 8
    section_bounds = np.append(section_bounds, words.bounds[-1])
    section_sizes = segment_sums(words.ends - words.starts, section_bounds).reshape(
        -1, 8
    )
    line_sizes = section_sizes.sum(axis=1) + word_counts - 1
    size_limits = np.where(word_counts >= _MIN_WORDS, max_change * line_sizes, -1)
    section_hashes = _majority_bits(hashes, section_bounds, width=1)
    return {
        "whole": _majority_bits(
            *distinct_per_segment(hashes, words.bounds), width=8
        ).view("<i8"),
        "sections": section_hashes.view("<i8"),
        "dispensable": (section_sizes <= size_limits[:, None]) @ (1 << np.arange(8)),
    }


def compute_blocking_keys(
    batch: pa.RecordBatch, key_slice: slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of fingerprinted rows and a mask of the valid keys.

    Both have one column per block combination. ``key_slice`` selects a subset of each fingerprint's
    combinations.
    """
    whole, sections, dispensable = (
        batch[name].to_numpy().view(np.uint64)[:, None] for name in FINGERPRINT_COLUMNS
    )
    # Fill the unselected bits with a hash of the mask to distinguish the block combinations.
    keys = [
        bits & masks | mix64(masks) & ~masks
        for bits, masks in (
            (sections, _SECTION_MASKS[key_slice]),
            (whole, _WHOLE_MASKS[key_slice]),
        )
    ]
    omitted_sections = np.arange(8, dtype=np.uint64)[key_slice]
    is_valid = [dispensable >> omitted_sections & 1 == 1, np.ones(keys[1].shape, bool)]
    return np.hstack(keys), np.hstack(is_valid)


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the bitwise majority of the first ``width`` bytes of each segment's hashes.

    Ties are broken by a hash of the segment length to avoid bias towards 0 or 1.
    """
    counts = np.diff(bounds)
    # Each bit gets its own byte lane, so one addition counts eight bits, for up to 255 hashes.
    lane_table = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)
    chunk_counts = -(-counts // 255)
    starts = np.repeat(bounds[:-1], chunk_counts) + 255 * concat_ranges(0, chunk_counts)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    lanes = np.stack(
        [
            np.add.reduceat(lane_table.take(hash_bytes[:, n]), starts)
            for n in range(width)
        ],
        1,
    )
    votes = np.zeros((len(counts), 8 * width), np.int32)
    votes[chunk_counts == 1] = lanes[np.repeat(chunk_counts == 1, chunk_counts)].view(
        np.uint8
    )
    partial_votes = lanes[np.repeat(chunk_counts > 1, chunk_counts)].view(np.uint8)
    votes[chunk_counts > 1] = segment_sums(
        partial_votes, lengths_to_bounds(chunk_counts[chunk_counts > 1]), np.int32
    )
    tiebreakers = np.unpackbits(
        mix64(counts.view(np.uint64)).view(np.uint8).reshape(-1, 8)[:, :width]
    )
    return np.packbits(2 * votes + tiebreakers.reshape(votes.shape) > counts[:, None])
