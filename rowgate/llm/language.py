"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored by slot, one bit per language, so ANDing an n-gram's slots gives a bitmask of the
languages that contain it. A text is assigned to the language that matches the largest fraction of
its n-grams, after correcting for that language's expected false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    greatest,
    lit,
    shiftright,
)

from rowgate.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    segment_sums,
    to_structs,
)
from rowgate.llm.documents import (
    iter_batch_slices,
    iter_slices,
    make_vectorized_udf,
    sanitize_text,
)
from rowgate.llm.texts import TextNormalizer, ngram_hashes
from rowgate.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Odd multipliers, one per hash function. Their product with a 32-bit value fits in a signed long.
_HASH_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39)
_COUNT_BATCH_BYTES = 1024 * 1024
_MAX_BUFFERED_NGRAMS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``masks[i // 8, slot]`` stores that slot of the filter for ``languages[i]``.
    """

    languages: list[str]
    gram_sizes: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return n-gram hit rates per normalized text and language, corrected for false positives."""
        shift = 32 - (self.masks.shape[1] - 1).bit_length()
        hits = np.zeros((len(bounds) - 1, len(self.languages)))
        num_ngrams = 0
        for size in self.gram_sizes:
            hashes = ngram_hashes(code_points, size)
            slots = [
                hashes * np.uint32(multiplier) >> shift
                for multiplier in _HASH_MULTIPLIERS
            ]
            starts = bounds[:-1]
            ends = np.maximum(bounds[1:] - size + 1, bounds[:-1])
            num_ngrams += ends - starts
            for lang_index in range(len(self.languages)):
                if lang_index % 8 == 0:
                    plane = self.masks[lang_index // 8]
                    masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                hits[:, lang_index] += _popcounts(
                    masks & 1 << lang_index % 8, starts, ends
                )
        hit_rates = hits / np.maximum(num_ngrams, 1)[:, None]
        corrected = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        return corrected.clip(0, 1)


def train_language_model(
    labelled_docs: DataFrame,
    gram_sizes: Sequence[int] = (1, 3, 5),
    slot_bits: int = 22,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.2,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    An n-gram is added to a language's filter if its frequency in that language is at least
    ``min_frequency``, which bounds the filter's fill ratio, and at least ``min_ratio`` times its
    highest frequency in any language, which excludes foreign quotations. The model uses
    ``2 ** slot_bits`` bits per language, regardless of corpus size.
    """
    texts = labelled_docs.select("lang", sanitize_text().alias("text")).where(
        col("lang").isNotNull()
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, gram_sizes), "lang string, gram long, times long"
    )
    with scratch_scope():
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
        )
        totals = dict(
            sorted(counts.groupBy("lang").sum("times").take(MAX_LANGUAGES + 1))
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        lang_index = array_position(lit([*totals, ""]), col("lang")).cast("int") - 1
        frequency = col("times") / lit([*totals.values(), 1])[lang_index]
        max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
        is_typical = frequency >= greatest(
            max_frequency * min_ratio, lit(min_frequency)
        )
        flagged_ngrams = counts.select(
            lang_index.alias("language"), "gram", is_typical.alias("is_typical")
        )
        slots = [
            shiftright(col("gram") * m % 2**32, 32 - slot_bits)
            for m in _HASH_MULTIPLIERS
        ]
        set_bits = flagged_ngrams.where("is_typical").select(
            "language", explode(array(*slots)).alias("slot")
        )
        bits_by_word = set_bits.groupBy("language", shiftright("slot", 6).alias("word"))
        packed = bits_by_word.agg(
            expr("bit_or(shiftleft(1L, slot % 64)) AS bits")
        ).toArrow()

    filters = np.zeros((len(totals), 1 << slot_bits - 6), "<i8")
    filters[packed["language"].to_numpy(), packed["word"].to_numpy()] = packed[
        "bits"
    ].to_numpy()
    masks = np.zeros((-(-len(totals) // 8), 1 << slot_bits), np.uint8)
    for i, bloom_filter in enumerate(filters.view(np.uint8)):
        masks[i // 8] |= np.unpackbits(bloom_filter, bitorder="little") << i % 8
    fill_ratios = np.bitwise_count(filters.view(np.uint8)).sum(axis=1) / (
        masks.shape[1] + 1
    )
    return LanguageModel(
        list(totals), tuple(gram_sizes), masks, fill_ratios ** len(_HASH_MULTIPLIERS)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add ``output_col``, a struct of ``lang`` and ``score`` predicted from ``text`` alone.

    The score is the corrected n-gram hit rate, from 0 to 1. Ties go to the language that sorts
    first. A text that is null or has no letters gets ``und`` with score 0, as does every text if
    the model is empty.
    """
    predict = make_vectorized_udf(
        lambda: partial(_predict, model, _letter_normalizer()),
        "lang string, score double",
    )
    return docs.withColumn(output_col, predict(sanitize_text()))


def _letter_normalizer() -> TextNormalizer:
    return TextNormalizer(keep=r"\p{L}\p{M}")


def _predict(model: LanguageModel, fold: TextNormalizer, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        hit_rates = model.shares(*fold(texts.to_pylist()))[has_letter]
        labels[has_letter] = np.array(model.languages, object)[hit_rates.argmax(axis=1)]
        scores[has_letter] = hit_rates.max(axis=1)
    return to_structs(lang=pa.array(labels, pa.string()), score=scores)


def _popcounts(bits: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the non-zero entries of ``bits`` in each range."""
    packed = np.packbits(np.append(bits, np.uint8(0)), bitorder="little")
    prefix_sums = lengths_to_bounds(np.bitwise_count(packed))
    offsets = np.stack([starts, ends])
    ranks = prefix_sums[offsets >> 3] + np.bitwise_count(
        packed[offsets >> 3] & (1 << (offsets & 7)) - 1
    )
    return ranks[1] - ranks[0]


def _count_ngrams(
    gram_sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, aggregating in memory until the buffer is full."""
    normalize = _letter_normalizer()
    empty = np.zeros(0, np.int64)
    buffer: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            lang, (ngrams, counts) = buffer.popitem()
            yield pa.record_batch(
                dict(lang=pa.repeat(lang, len(ngrams)), gram=ngrams, times=counts)
            )

    for batch in iter_batch_slices(batches, "text", _COUNT_BATCH_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            hashes = [
                _extract_ngram_hashes(*normalize(chunk.to_pylist()), gram_sizes)
                for chunk in iter_slices(texts)
            ]
            batch_counts = np.unique(np.concatenate(hashes), return_counts=True)
            ngrams, counts = map(
                np.append, buffer.get(lang, (empty, empty)), batch_counts
            )
            order = np.argsort(ngrams, kind="stable")
            runs = run_bounds(ngrams[order])
            buffer[lang] = ngrams[order[runs[:-1]]], segment_sums(counts[order], runs)
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _MAX_BUFFERED_NGRAMS:
            yield from flush()
    yield from flush()


def _extract_ngram_hashes(
    code_points: np.ndarray, bounds: np.ndarray, gram_sizes: Sequence[int]
) -> np.ndarray:
    """Return the hashes of n-grams that do not cross a text boundary, skipping texts with no words."""
    lengths, hashes = np.diff(bounds), []
    for size in gram_sizes:
        num_invalid = np.where(lengths > 1, np.minimum(lengths, size - 1), 1)
        hashes.append(
            np.delete(
                ngram_hashes(code_points, size),
                concat_ranges(bounds[1:] - num_invalid, num_invalid),
            )
        )
    return np.concatenate(hashes)
