"""Canonical length-limited Huffman codes over token ids."""

import numpy as np

from rowgate.llm.arrays import (
    sliding_int_view,
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
)

# A code and the padding to the next byte must fit into 32 bits.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_length`` bits, with zero for unused ids.

    Uses package-merge (Larmore and Hirschberg, 1990). At each level, items adjacent by weight are
    paired into packages and merged with the original ids. An id's code length is the number of
    levels at which it is selected.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"cannot code {len(used_ids)} ids within a limit of {max_length} bits"
        )
    weights = counts[used_ids].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max_length):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then by id.

    Bits are written most significant first, and each document is byte-aligned. Documents are split
    into blocks of ``block_ids`` ids. A block's *checkpoint* is its starting bit offset within the
    document, which allows the block to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths, self.block_ids = lengths, block_ids
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        spans = 1 << (self._width - lengths[used_ids].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[used_ids] = lengths_to_bounds(spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        # Decoding table: maps each lookahead bit pattern to the id and length of its leading code.
        self._table = np.repeat(
            (used_ids << 5 | lengths[used_ids]).astype(np.uint32), spans
        )

    def block_counts(self, id_counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each document, given its id count."""
        return -(-id_counts // self.block_ids)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode non-empty documents and return their bytes, byte bounds and block checkpoints."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        bits_per_doc = np.add.reduceat(lengths, bounds[:-1], dtype=np.int64)
        lengths[bounds[1:] - 1] += (-bits_per_doc % 8).astype(np.uint8)
        bit_offsets = lengths_to_bounds(lengths)

        # Each code is shifted into the 32-bit word where it starts and the following word.
        shifted = self._codes.take(ids) >> (bit_offsets[:-1] & 31).view(np.uint64)
        word_pairs = np.add.reduceat(shifted, run_bounds(bit_offsets[:-1] >> 5)[:-1])
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)

        num_blocks = self.block_counts(np.diff(bounds))
        doc_starts = np.repeat(bounds[:-1], num_blocks)
        checkpoints = (
            bit_offsets[doc_starts + concat_ranges(0, num_blocks) * self.block_ids]
            - bit_offsets[doc_starts]
        )
        data = words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8]
        return data, bit_offsets[bounds] // 8, checkpoints

    def decode(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        checkpoints: np.ndarray,
        id_counts: np.ndarray,
    ) -> np.ndarray:
        """Decode whole documents from the output of :meth:`encode` into token ids."""
        num_blocks = self.block_counts(id_counts)
        doc_indices = owners(lengths_to_bounds(num_blocks))
        sizes = np.minimum(
            id_counts[doc_indices] - concat_ranges(0, num_blocks) * self.block_ids,
            self.block_ids,
        )
        return self.decode_blocks(data, 8 * bounds[doc_indices] + checkpoints, sizes)

    def decode_blocks(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode ``sizes[i]`` ids starting at bit offset ``offsets[i]`` for each block.

        Decoding is vectorized across blocks, with one table lookup per id.
        """
        windows = sliding_int_view(data, ">u4").astype(np.uint32)
        bit_offsets = offsets.astype(np.int64)
        decoded = np.empty((sizes.max(initial=0), len(bit_offsets)), np.uint32)
        for entries in decoded:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(lookahead >> (32 - self._width), mode="clip", out=entries)
            bit_offsets += entries & 31
        return decoded.T[np.arange(len(decoded)) < sizes[:, None]] >> 5
