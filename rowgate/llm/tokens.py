"""Tokenize texts with the ``tokenizers`` library and a per-worker cache.

Words repeat often. If the tokenizer never merges across word boundaries, texts are split into
chunks at those boundaries, and only chunks missing from the Python worker's cache are tokenized.
This produces the same ids as tokenizing the whole text, at a fraction of the cost.
"""

import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from rowgate.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    split_by_weight,
    concat_ranges,
    to_binary,
)
from rowgate.llm.documents import make_vectorized_udf

# A pre-tokenizer pattern that drops whitespace and separates letters, digits and other characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SLICE_BYTES = 4 * 1024 * 1024
_CACHE_BYTES = 32 * 1024 * 1024
_CALL_BYTES = 4096
_END_OF_CYRILLIC = 0x530


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenIds:
    """A column function that tokenizes text into a binary value of little-endian token ids.

    Only the driver reads ``path``. Special token strings are treated as ordinary text, truncation
    and padding are disabled, and ``end_id`` is appended to every text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.id_count = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @property
    def narrowest(self) -> str:
        """The smallest integer dtype that fits every token id."""
        return "<u2" if self.id_count <= 1 << 16 else "<u4"

    def __call__(self, text: Column, dtype: str = "<u4") -> Column:
        """Return the token ids of ``text``, which must not be null."""
        broadcast, end_id = self._shared, self._end_id

        def encode(texts: pa.Array) -> pa.Array:
            # Cache the encoder in the broadcast value, which each worker reuses across tasks.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = CachingEncoder(
                    broadcast.value["definition"]
                )
            ids, bounds = broadcast.value["encoder"].encode(texts)
            terminated_ids = np.insert(
                ids.astype(dtype, copy=False), bounds[1:], end_id
            )
            return to_binary(terminated_ids, bounds + np.arange(len(bounds)))

        return make_vectorized_udf(lambda: encode, "binary", _SLICE_BYTES)(text)


class CachingEncoder:
    """A tokenizer that caches up to about ``memory_bytes`` of encoded chunks."""

    def __init__(self, definition: str, memory_bytes: int = _CACHE_BYTES) -> None:
        self._definition = definition
        self._memory_bytes = memory_bytes
        self._cut = (
            _make_word_splitter()
            if _supports_word_splitting(json.loads(definition))
            else None
        )
        self._tokenizer: Tokenizer | None = None
        self._chunks = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text's ids."""
        data, text_bounds = from_binary(texts)
        chunk_bounds = (
            self._cut(data, text_bounds) if self._cut else np.unique(text_bounds)
        )
        chunks = to_binary(data, chunk_bounds).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)
        starts = self._bounds[cache_indices]
        dict_indices = chunks.indices.to_numpy()
        lengths = (self._bounds[cache_indices + 1] - starts).take(dict_indices)
        id_batches = [
            self._ids[
                concat_ranges(starts.take(dict_indices[start:end]), lengths[start:end])
            ]
            for start, end in pairwise(
                [*range(0, len(dict_indices) + 1, 32768), len(dict_indices)]
            )
        ]
        self._forget_rare_chunks()
        return (
            np.concatenate(id_batches),
            lengths_to_bounds(lengths)[np.searchsorted(chunk_bounds, text_bounds)],
        )

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``chunks``, tokenizing and caching any misses."""
        input_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(chunks.take(misses))
        return cache_indices

    def _learn(self, chunks: pa.Array) -> None:
        if self._tokenizer is None:
            self._tokenizer = _load_tokenizer(self._definition)
        texts = chunks.cast(pa.string()).to_pylist()
        ids, bounds = [self._ids], [self._bounds]
        for start, end in split_by_weight(
            pc.binary_length(chunks).to_numpy(), _CALL_BYTES
        ):
            encoded = self._tokenizer.encode(
                texts[start:end], is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=end - start
            )
            ids.append(np.array(encoded.ids, np.uint32))
            bounds.append(bounds[-1][-1] + np.cumsum(lengths))
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(bounds)

    def _forget_rare_chunks(self) -> None:
        """Evict the newer half of the cache until it fits, as frequent chunks are cached first."""
        while self._chunks.nbytes + self._ids.nbytes > self._memory_bytes:
            self._chunks = self._chunks[: len(self._chunks) // 2]
            self._bounds = self._bounds[: len(self._chunks) + 1]
            self._ids = self._ids[: self._bounds[-1]]


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting text at word boundaries is known to preserve the token ids."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    if any(
        step not in _LOCAL_NORMALIZERS
        for step in get_steps(definition["normalizer"], "normalizers")
    ):
        return False
    if any(not token["special"] for token in definition["added_tokens"]):
        return False
    match get_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel"},
        ]:
            return pattern == _WORD_PATTERN
    return False


def _make_word_splitter() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that computes chunk bounds from UTF-8 data and its text bounds.

    It splits before a space or line feed that does not follow whitespace, and before ASCII
    punctuation that follows a letter. The two bytes before a position determine which of these
    splits are safe there.
    """
    before_space, before_punctuation = 1, 2
    split_type_table = np.zeros(256, np.uint8)
    split_type_table[list(b" \n")] = before_space
    split_type_table[
        [code for code in range(0x21, 0x7F) if not chr(code).isalnum()]
    ] = before_punctuation
    safe_splits = np.full((256, 256), before_space, np.uint8)
    for character in map(chr, range(0x3001)):
        suffix_index = (slice(None), *character.encode())[-2:]
        if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
            safe_splits[suffix_index] = 0
        elif ord(character) < _END_OF_CYRILLIC and character.lower().isalpha():
            safe_splits[suffix_index] = before_space | before_punctuation

    def find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        split_types = np.frombuffer(
            data.tobytes().translate(split_type_table.tobytes()), np.uint8
        )
        positions = np.flatnonzero(split_types[2:] != 0)
        preceding_bytes = data[positions].astype(np.uint16) << 8 | data[1:][positions]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:][positions] = (
            safe_splits.take(preceding_bytes) & split_types[2:][positions]
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    return find_chunk_bounds
