"""Levenshtein distance for pairs of strings and for banded substring matching.

The bit-parallel routines use the usual notation for Myers' algorithm: ``vp`` and ``vn`` mark
positive and negative vertical deltas, ``hp`` positive horizontal deltas, and ``d0`` zero diagonal
deltas.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import (
    lengths_to_bounds,
    mix64,
    split_by_weight,
    concat_ranges,
    run_bounds,
)
from rowgate.llm.texts import to_code_points

_ANCHOR_CHARS = 12
_HEAD_CHARS = 64
_NUM_CHAR_CLASSES = 32
_CHARS_PER_BATCH = 1 << 16
_CELLS_PER_BATCH = 1 << 15
_NUM_BIGRAM_BUCKETS = 512
_BIGRAM_FILTER_CHARS = 255
_BUCKET_BY_BIGRAM = np.argsort(
    mix64(np.arange(_NUM_CHAR_CLASSES**2, dtype=np.uint64))
).astype(np.int32)
# Up to this length, the batched banded check costs less per pair than a greedy alignment.
_SHORT_CHARS = 768
# One vectorized NumPy step costs about as much as this many single-pair steps.
_STEP_COST = 24
_LANES_PER_BATCH = 1 << 14
_BANDED_CHARS = 1 << 20
# A band advances by half of a 64-bit lane at a time.
_STRIDE = 32
_LOW_BIT_MASKS = np.array(
    [(1 << count) - 1 for count in range(_HEAD_CHARS + 1)], np.uint64
)


class EditDistancePrefilter:
    """Vectorized prefilter that prunes pairs whose distance exceeds the longer text's edit limit.

    It has no false negatives: every check uses a lower bound, and comparing characters by class can
    only reduce the distance.
    """

    def __init__(self, texts: list[str], max_edits: np.ndarray) -> None:
        self._lengths = np.array(list(map(len, texts)), np.int32)
        self._budgets = max_edits.astype(np.int32)
        bounds = lengths_to_bounds(self._lengths)
        row_offsets = np.arange(len(texts)) * _NUM_CHAR_CLASSES
        classes = np.zeros(bounds[-1] + 1, np.uint8)
        self._bounds, self._classes = bounds, classes
        self._counts = np.empty((len(texts), _NUM_CHAR_CLASSES), np.int32)
        for start, end in split_by_weight(self._lengths, _CHARS_PER_BATCH):
            batch_classes = classes[bounds[start] : bounds[end]]
            batch_classes[:] = (
                to_code_points("".join(texts[start:end])) & _NUM_CHAR_CLASSES - 1
            )
            bins = (
                row_offsets[: end - start].repeat(self._lengths[start:end])
                + batch_classes
            )
            counts = np.bincount(bins, minlength=(end - start) * _NUM_CHAR_CLASSES)
            self._counts[start:end] = counts.reshape(-1, _NUM_CHAR_CLASSES)
        # Encode each class count in unary, capped at eight bits, and track the overflow separately.
        unary_counts = (
            _LOW_BIT_MASKS[:9].astype(np.uint8).take(self._counts, mode="clip")
        )
        self._tallies = unary_counts.view(np.uint64).T.copy()
        self._untallied = self._lengths - np.bitwise_count(self._tallies).sum(
            0, np.int32
        )

        # Pad all prefixes with the same class; a common suffix does not change the distance.
        self._heads = np.empty((_HEAD_CHARS, len(texts)), np.uint8)
        self._places = np.zeros(len(texts) * _NUM_CHAR_CLASSES, np.uint64)
        for position, prefix_classes in enumerate(self._heads):
            prefix_classes[:] = classes.take(bounds[:-1] + position, mode="clip") * (
                position < self._lengths
            )
            self._places[row_offsets + prefix_classes] |= np.uint64(1 << position)

    def __call__(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index pairs that pass the filter, each with the longer text first."""
        # Each character with no counterpart in the other text requires an edit.
        common = np.minimum(self._untallied.take(left), self._untallied.take(right))
        for count_bits in self._tallies:
            common += np.bitwise_count(count_bits.take(left) & count_bits.take(right))
        min_common = self._lengths - self._budgets
        longer = np.where(
            self._lengths.take(left) >= self._lengths.take(right), left, right
        )
        candidates = np.flatnonzero(common >= min_common.take(longer))
        longer, shorter = (
            longer[candidates],
            left[candidates] + right[candidates] - longer[candidates],
        )
        common = np.minimum(self._counts.take(longer, 0), self._counts.take(shorter, 0))
        is_candidate = np.einsum("ij->i", common) >= min_common[longer]
        return self._by_heads(longer[is_candidate], shorter[is_candidate])

    def among(
        self, rows: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Compare each ``rows[i]`` with ``rows[starts[i]:]`` and yield pairs sharing enough bigrams.

        ``starts`` must be non-decreasing. Texts are compared in blocks, so rejected pairs are never
        materialized.
        """
        bitmaps = np.empty((_NUM_BIGRAM_BUCKETS // 64, len(rows)), np.uint64)
        lengths = self._lengths[rows]
        for start, end in split_by_weight(
            np.minimum(lengths, _BIGRAM_FILTER_CHARS), _CHARS_PER_BATCH
        ):
            bitmaps[:, start:end] = self._bigram_marks(rows[start:end]).T
        # An edit changes at most two bigrams of the longer text. Packing the length into the high
        # byte makes the maximum below select that text's threshold.
        thresholds = (
            np.bitwise_count(bitmaps).sum(0, np.int32) - 2 * self._budgets[rows]
        )
        thresholds = np.where(
            lengths < _BIGRAM_FILTER_CHARS,
            lengths << 8 | thresholds.clip(0, 255),
            0xFF00,
        )
        thresholds = thresholds.astype(np.uint16)
        left_start = 0
        while left_start < len(rows) and starts[left_start] < len(rows):
            right_start = starts[left_start]
            block = slice(
                left_start,
                left_start + _CELLS_PER_BATCH // (len(rows) - right_start) + 1,
            )
            min_common = np.maximum(
                thresholds[block, None], thresholds[right_start:]
            ).astype(np.uint8)
            common = np.zeros_like(min_common)
            for word in bitmaps:
                common += np.bitwise_count(word[block, None] & word[right_start:])
            left, right = np.divmod(
                np.flatnonzero(common >= min_common), len(rows) - right_start
            )
            left = left + left_start
            right = right + right_start
            left_start = block.stop
            in_range = right >= starts[left]
            yield rows[left[in_range]], rows[right[in_range]]

    def _bigram_marks(self, rows: np.ndarray) -> np.ndarray:
        """Hash each text's bigrams, including repeats, into a bitmap. Long texts set every bit."""
        is_long = self._lengths[rows] >= _BIGRAM_FILTER_CHARS
        counts = np.where(is_long, 0, self._lengths[rows] - 1).clip(0)
        positions = concat_ranges(self._bounds[rows], counts)
        bigrams = (np.arange(len(rows), dtype=np.int32) * _NUM_CHAR_CLASSES).repeat(
            counts
        )
        bigrams = (
            bigrams + self._classes.take(positions)
        ) * _NUM_CHAR_CLASSES + self._classes[1:].take(positions)
        bigrams.sort()
        repeat_indices = concat_ranges(0, np.diff(run_bounds(bigrams))).astype(np.int32)
        buckets = (
            _BUCKET_BY_BIGRAM.take(bigrams & _NUM_CHAR_CLASSES**2 - 1)
            + 181 * repeat_indices
            & _NUM_BIGRAM_BUCKETS - 1
        )
        is_set = np.zeros((len(rows), _NUM_BIGRAM_BUCKETS), bool)
        is_set.reshape(-1)[
            bigrams // _NUM_CHAR_CLASSES**2 * _NUM_BIGRAM_BUCKETS + buckets
        ] = True
        is_set[is_long] = True
        return np.packbits(is_set, axis=1).view(np.uint64)

    def _by_heads(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter pairs by running Myers' algorithm on their prefixes.

        Distances never decrease along the diagonal to the final cell, so this gives a lower bound.
        """
        vp = np.full(len(longer), _LOW_BIT_MASKS[-1])
        vn = np.zeros(len(longer), np.uint64)
        for prefix_length in range(8, _HEAD_CHARS + 1, 8):
            if not len(longer):
                break
            row_offsets = longer * _NUM_CHAR_CLASSES
            for prefix_classes in self._heads[prefix_length - 8 : prefix_length]:
                eq = self._places.take(row_offsets + prefix_classes.take(shorter)) | vn
                d0 = ((eq & vp) + vp) ^ vp | eq
                hp = (vn | ~(d0 | vp)) << 1 | 1
                vp = (vp & d0) << 1 | ~(d0 | hp)
                vn = hp & d0
            row = prefix_length + self._lengths[longer] - self._lengths[shorter]
            row_mask = _LOW_BIT_MASKS.take(row, mode="clip")
            lower_bound = prefix_length - np.maximum(row - _HEAD_CHARS, 0)
            lower_bound = (
                lower_bound
                + np.bitwise_count(vp & row_mask)
                - np.bitwise_count(vn & row_mask)
            )
            candidates = np.flatnonzero(lower_bound <= self._budgets[longer])
            longer = longer[candidates]
            shorter = shorter[candidates]
            vp = vp[candidates]
            vn = vn[candidates]
        return longer, shorter


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Lower and upper bounds resolve most pairs in linear time; only the rest need an exact distance.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    if _count_greedy_edits(left, right) <= max_edits:
        return True
    # Trimming equal-length suffixes cannot increase the distance, so reject unrelated texts early.
    trim_length = max(len(left), len(right)) - 7 * max_edits // 4
    if (
        trim_length > _SHORT_CHARS
        and edit_distance(left[:-trim_length], right[:-trim_length]) > max_edits
    ):
        return False
    return edit_distance(left, right) <= max_edits


def pairs_within_edit_distance(
    texts: list[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate :func:`is_within_edit_distance` for text index pairs, vectorizing where faster."""
    lengths = np.array(list(map(len, texts)), np.int64)
    longer = np.where(lengths[left] >= lengths[right], left, right)
    shorter = left + right - longer
    steps = lengths[shorter]
    is_within = np.zeros(len(left), bool)
    is_candidate = lengths[longer] - steps <= max_edits
    for pair in np.flatnonzero(is_candidate & (steps > _SHORT_CHARS)).tolist():
        is_within[pair] = (
            _count_greedy_edits(texts[left[pair]], texts[right[pair]])
            <= max_edits[pair]
        )

    pending = np.flatnonzero(is_candidate & ~is_within)
    pending = pending[np.argsort(-steps[pending], kind="stable")]
    widths = _compute_band_layout(
        lengths[longer[pending]] - steps[pending], max_edits[pending]
    )[1]
    num_unbatched = np.argmin(
        lengths_to_bounds(steps[pending]) + _STEP_COST * np.append(steps[pending], 0)
    )
    for pair in pending[:num_unbatched].tolist():
        is_within[pair] = is_within_edit_distance(
            texts[left[pair]], texts[right[pair]], max_edits[pair]
        )
    by_width = num_unbatched + np.argsort(-widths[num_unbatched:], kind="stable")
    pending = pending[by_width]
    widths = widths[by_width]
    while len(pending):
        # Batch narrower bands with wider ones only while few lanes are wasted on padding.
        idle_lanes = np.cumsum(widths[0] - widths[: _LANES_PER_BATCH // widths[0] + 1])
        batch = pending[: np.count_nonzero(idle_lanes < _LANES_PER_BATCH // 8)]
        batch_size = _count_pairs_in_batch(lengths, longer[batch], shorter[batch])
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        widths = widths[batch_size:]
        rows, inverse = np.unique([longer[batch], shorter[batch]], return_inverse=True)
        batch_texts = [texts[row] for row in rows.tolist()]
        is_within[batch] = _check_banded_distance(
            batch_texts, *inverse.reshape(2, -1), max_edits[batch]
        )
    return is_within


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    The common prefix and suffix are stripped first.
    """
    prefix_length = _common_prefix_length(left, right, 0, 0)
    left = left[prefix_length:][::-1]
    right = right[prefix_length:][::-1]
    suffix_length = _common_prefix_length(left, right, 0, 0)
    shorter, longer = sorted((left[suffix_length:], right[suffix_length:]), key=len)
    char_masks: dict[str, int] = {}
    for position, character in enumerate(longer):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(longer)) - 1
    vp, vn = full_mask, 0
    for character in shorter:
        eq = char_masks.get(character, 0) | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp = (vn | full_mask ^ (d0 | vp)) << 1 | 1
        vp = ((vp & d0) << 1 | full_mask ^ (d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(shorter) + vp.bit_count() - vn.bit_count()


def banded_distances(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance from each pattern to a substring of its window.

    Each column holds one pattern in its first ``lengths`` rows. ``windows`` has ``width - 1`` more
    rows than ``patterns``, and alignments are restricted to the resulting ``width`` diagonals.
    """
    width = len(windows) - len(patterns) + 1
    costs = np.zeros((width, len(lengths)), np.min_scalar_type(len(windows) + 1))
    min_costs = np.zeros((len(patterns) + 1, len(lengths)), np.int32)
    for row, characters in enumerate(patterns):
        previous_costs = costs
        costs = costs + (windows[row : row + width] != characters)
        np.minimum(costs[:-1], previous_costs[1:] + 1, out=costs[:-1])
        # Power-of-two steps combine to cover a run of insertions of any length.
        for run_length in (1 << bit for bit in range((width - 1).bit_length())):
            np.minimum(
                costs[run_length:],
                costs[:-run_length] + run_length,
                out=costs[run_length:],
            )
        min_costs[row + 1] = costs.min(axis=0)
    return min_costs[lengths, np.arange(len(lengths))]


def _count_pairs_in_batch(
    lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> int:
    """Count the leading pairs whose distinct texts fit within the batch character limit."""
    rows, first_indices = np.unique(np.column_stack([left, right]), return_index=True)
    added_chars = np.bincount(first_indices // 2, lengths[rows], len(left)).astype(
        np.int64
    )
    return split_by_weight(added_chars, _BANDED_CHARS)[0][1]


def _compute_band_layout(
    length_diffs: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's start, in rows above a stride's first column, and its width in lanes."""
    slack = (max_edits - length_diffs) // 2
    rows_above = -(-slack // _STRIDE) * _STRIDE
    return rows_above, (rows_above + length_diffs + slack + _STRIDE + 63) // 64


def _check_banded_distance(
    texts: list[str], longer: np.ndarray, shorter: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Check which pairs are within ``max_edits`` using a banded version of Myers' algorithm.

    A band covers only the rows reachable within the edit limit (Ukkonen, 1985). It stores one bit
    per row in 64-bit lanes and shifts down after each stride of columns. Distances never decrease
    along the diagonal to the final cell, so a pair is pruned as soon as it exceeds its limit there.
    """
    lengths = np.array(list(map(len, texts)), np.int64)
    length_diffs = lengths[longer] - lengths[shorter]
    rows_above, widths = _compute_band_layout(length_diffs, max_edits)
    lane_offsets = 64 * np.arange(widths.max())[:, None]
    # Padding is safe: neither a common suffix nor reads outside a text affect the distance.
    padded_lengths = (lengths // _STRIDE + 2) * _STRIDE
    margin = 64 * len(lane_offsets)
    digit_tables = _build_digit_bitmaps(
        "".join(map(str.ljust, texts, padded_lengths.tolist())), margin
    )
    starts = (margin + lengths_to_bounds(padded_lengths)) // _STRIDE
    windows, columns = (
        starts[longer] + (lane_offsets - rows_above) // _STRIDE,
        starts[shorter],
    )

    vn, row_mask = (
        _LOW_BIT_MASKS.take(rows - lane_offsets, mode="clip")
        for rows in (rows_above, rows_above + length_diffs)
    )
    vp = ~vn
    top_costs = rows_above
    remaining = lengths[shorter]
    active = np.arange(len(longer))
    is_within = np.zeros(len(longer), bool)
    while len(active):
        lookups = [
            (offsets[columns].T.astype(np.int64, "C"), bitmaps)
            for offsets, bitmaps in digit_tables
        ]
        for step in range(_STRIDE):
            matches = (
                bitmaps.take(windows + stride_offsets[step], mode="wrap")
                for stride_offsets, bitmaps in lookups
            )
            _advance(reduce(np.bitwise_and, matches), vp, vn)
        top_costs = (
            top_costs
            + _STRIDE
            + _sum_vertical_deltas(vp[:1], vn[:1], _LOW_BIT_MASKS[_STRIDE])
        )
        for bits in (vp, vn):
            carry_in = bits[1:] << _STRIDE
            bits >>= _STRIDE
            bits[:-1] |= carry_in
        vp[-1] |= ~_LOW_BIT_MASKS[_STRIDE]
        is_within[active] = (
            top_costs + _sum_vertical_deltas(vp, vn, row_mask) <= max_edits[active]
        )
        unresolved = np.flatnonzero(is_within[active] & (remaining > _STRIDE))
        state = (
            active,
            windows + 1,
            columns + 1,
            remaining - _STRIDE,
            top_costs,
            vp,
            vn,
            row_mask,
        )
        active, windows, columns, remaining, top_costs, vp, vn, row_mask = (
            array.take(unresolved, -1) for array in state
        )
    return is_within


def _advance(eq: np.ndarray, vp: np.ndarray, vn: np.ndarray) -> None:
    """Advance Myers' algorithm by one column, in place. Each array has one row per lane."""
    d0 = eq & vp
    d0 += vp
    carries = d0[:-1] < vp[:-1]
    propagate = d0[1:-1] == _LOW_BIT_MASKS[-1]
    span = 1
    while len(propagate):
        carries[span:] |= carries[:-span] & propagate
        propagate = propagate[span:] & propagate[:-span]
        span = 2 * span
    d0[1:] += carries
    d0 ^= vp
    d0 |= eq
    d0 |= vn
    # Mark rows whose horizontal delta is not positive. The row above the band always has delta +1.
    not_hp = np.bitwise_or(d0, vp, out=eq)
    not_hp ^= vn
    vp &= d0
    for bits in (not_hp, vp):
        carry_out = np.right_shift(bits[:-1], 63, out=vn[:-1])
        bits += bits
        bits[1:] |= carry_out
    np.bitwise_and(not_hp, d0, out=vn)
    not_hp ^= vn
    vn ^= d0
    vp |= not_hp


def _sum_vertical_deltas(
    vp: np.ndarray, vn: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Return each pair's net change in distance over the rows selected by ``row_mask``."""
    positive, negative = (
        np.bitwise_count(bits & row_mask).sum(0, np.int64) for bits in (vp, vn)
    )
    return positive - negative


def _build_digit_bitmaps(text: str, margin: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Dictionary-encode the characters and build match bitmaps for each base-128 digit.

    Splitting codes into digits keeps the tables small for any alphabet. Each digit value has a
    bitmap with one bit per position in the text, padded by ``margin`` on both sides. For each digit,
    return every position's bitmap offset (one row per stride) and the 64-bit bitmap windows that
    start at each stride.
    """
    encoded = pa.array(to_code_points(text)).dictionary_encode()
    char_ids = np.pad(encoded.indices.to_numpy(), margin)
    digit_tables = []
    for shift in range(0, len(encoded.dictionary).bit_length(), 7):
        digit = (char_ids >> shift & 127).astype(np.uint8)
        bitmaps = np.zeros((int(digit.max()) + 1, len(digit) // _STRIDE, 2), "<u4")
        for value, bitmap in enumerate(bitmaps):
            half_lanes = np.packbits(digit == value, bitorder="little").view("<u4")
            bitmap[:, 0], bitmap[:-1, 1] = half_lanes, half_lanes[1:]
        offsets = digit.astype(np.min_scalar_type(-bitmaps.size - 1)) * bitmaps.shape[1]
        digit_tables.append(
            (offsets.reshape(-1, _STRIDE), bitmaps.reshape(-1).view("<u8"))
        )
    return digit_tables


def _count_greedy_edits(left: str, right: str) -> int:
    """Return an upper bound on the edit distance using a greedy alignment.

    At each mismatch, everything up to the next common substring counts as edited.
    """
    left_pos = right_pos = edits = 0
    while True:
        prefix_length = _common_prefix_length(left, right, left_pos, right_pos)
        left_pos = left_pos + prefix_length
        right_pos = right_pos + prefix_length
        skipped = 0
        match_pos = -1
        while match_pos < 0:
            skipped += 1 + skipped // 2
            anchor = left[left_pos + skipped : left_pos + skipped + _ANCHOR_CHARS]
            if not anchor:
                return edits + max(len(left) - left_pos, len(right) - right_pos)
            match_pos = right.find(
                anchor, right_pos, right_pos + 2 * skipped + 3 * _ANCHOR_CHARS
            )
        edits += max(skipped, match_pos - right_pos)
        left_pos = left_pos + skipped
        right_pos = match_pos


def _common_prefix_length(
    left: str, right: str, left_start: int, right_start: int
) -> int:
    """Return the common prefix length from the given offsets, using galloping search."""
    max_length = min(len(left) - left_start, len(right) - right_start)
    matched, stride = 0, 1
    while stride and matched < max_length:
        end = min(matched + stride, max_length)
        if (
            left[left_start + matched : left_start + end]
            == right[right_start + matched : right_start + end]
        ):
            matched, stride = end, stride * 2
        else:
            stride //= 2
    return matched
