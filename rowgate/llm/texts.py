"""Vectorized word and character operations on NumPy arrays with one segment per text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from rowgate.llm.arrays import (
    sliding_int_view,
    lengths_to_bounds,
    from_binary,
    mix64,
    to_binary,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 0x40000
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. Word ``i`` is ``data[starts[i]:ends[i]]``, in UTF-8."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Lowercase A-Z and split on the ASCII ``separators``, which must include the space."""
        data, bounds = from_binary(texts)
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(
            np.insert(data, bounds, SPACE).tobytes().translate(table), np.uint8
        )
        in_word = data != SPACE
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
        )

    def strings(self) -> pa.Array:
        """Return all words as a single binary array."""
        return to_binary(
            self.data[self.data != SPACE], lengths_to_bounds(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_int_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = uint64_view[
                self.starts[pending] + offset
            ] & _PREFIX_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ mix64(chunk))
            pending = pending[remaining_bytes > 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of Unicode code points to a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


class TextNormalizer:
    """Normalizes texts to lowercase words separated and surrounded by single spaces.

    ``keep`` and ``as_zero`` are regex character classes. Characters in ``keep`` are retained, those
    in ``as_zero`` are replaced with ``0``, and all others are treated as spaces.
    """

    def __init__(self, keep: str, as_zero: str = "") -> None:
        code_points = np.arange(_CODE_POINTS, dtype=np.uint32)
        code_points[0xD800:0xE000] = SPACE
        all_chars = from_code_points(code_points)
        # Unlike str.lower, utf8_lower maps each character to exactly one character.
        lowercase = to_code_points(pc.utf8_lower(all_chars).as_py())
        self._table = np.full(_CODE_POINTS, SPACE, np.uint32)
        for match in regex.finditer(f"[{keep}]+", all_chars):
            self._table[match.start() : match.end()] = lowercase[
                match.start() : match.end()
            ]
        if as_zero:
            for match in regex.finditer(f"[{as_zero}]+", all_chars):
                self._table[match.start() : match.end()] = ord("0")

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized code points and text bounds. A text with no words becomes one space."""
        bounds = lengths_to_bounds([len(text) + 2 for text in texts])
        code_points = self._table.take(
            to_code_points(f" {'  '.join(texts)} "), mode="clip"
        )
        is_space = code_points == SPACE
        is_extra_space = np.zeros(len(code_points), bool)
        np.logical_and(is_space[1:], is_space[:-1], out=is_extra_space[1:])
        is_extra_space[bounds[:-1]] = False
        return code_points[~is_extra_space], bounds - np.searchsorted(
            np.flatnonzero(is_extra_space), bounds
        )


def ngram_hashes(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram starting at each position.

    N-grams are truncated at the end of the input. Only the high bits of the hash are well mixed.
    """
    hashes = code_points * np.uint32(0x9E3779B1)
    for shift in range(1, ngram_size):
        hashes[:-shift] ^= code_points[shift:]
        hashes *= np.uint32(0x9E3779B1)
    return hashes
