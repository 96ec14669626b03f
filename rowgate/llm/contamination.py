"""Detect benchmark contamination in a corpus using approximate string matching.

Texts are normalized to lowercase alphanumeric words separated by single spaces. A *passage* is any
fixed-length substring of a benchmark item, at any offset. A document is contaminated if it contains
a match for a passage within the maximum edit distance.

By the q-gram lemma, a passage of ``m`` characters that occurs with ``k`` edits shares at least
``m - q + 1 - k * q`` q-grams with the text, all within ``k + 1`` adjacent diagonals. The q-grams of
whole items are indexed once. Shared q-grams are counted in a sliding window over overlapping bands
of diagonals (Rasmussen, Stoye and Myers, 2006), and only windows that reach this threshold are
aligned. The filter therefore has no false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from rowgate.functions.columns import alias_columns
from rowgate.llm.arrays import (
    lengths_to_bounds,
    owners,
    split_by_weight,
    concat_ranges,
    run_bounds,
    to_lists,
    to_structs,
)
from rowgate.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    make_vectorized_udf,
    sanitize_text,
    join_document_results,
)
from rowgate.llm.edit_distance import banded_distances
from rowgate.llm.texts import TextNormalizer, ngram_hashes
from rowgate.sources.scratch import materialize

SHARD_CHARS = 1_000_000

_HITS_PER_BATCH = 1 << 20
_BANDS_PER_BATCH = 2048
_SENTINEL_CHAR = 0xFFFFFFFF
_MATCHES_SCHEMA = (
    "array<struct<item long, passage_start long, passage_chars long, edits long>>"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds for benchmark leak detection.

    Passages have ``passage_chars`` characters and start at any offset; a shorter item is a single
    passage. Items shorter than ``min_chars`` are skipped because they would match by chance. The
    edit limit is ``edit_rate`` times the passage length, capped so that one q-gram stays intact.
    """

    passage_chars: int = 100
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or self.edit_rate < 0
        ):
            raise ValueError(
                "need 1 <= q <= min_chars <= passage_chars, and edit_rate >= 0"
            )

    def passages(self, item_length: int) -> list[tuple[int, int]]:
        """Return the start offset and length of each passage in an item."""
        length = min(item_length, self.passage_chars)
        return [
            (start, length)
            for start in range(item_length - length + 1)
            if item_length >= self.min_chars
        ]

    def budget(self, length: int) -> int:
        """Return the maximum number of edits allowed for a passage of this length."""
        return min(int(round(length * self.edit_rate, 6)), length // self.q - 1)


class PassageIndex:
    """A q-gram hash index. Passages are identified by their offset in the concatenated items."""

    def __init__(self, items: list[str], config: LeakSearchConfig) -> None:
        self._q = config.q
        self._codes, bounds = _build_normalizer()(items)
        self._item_at = owners(bounds).astype(np.int32)
        item_lengths = np.maximum(np.diff(bounds) - 2, 0)
        self._lengths = np.minimum(item_lengths, config.passage_chars)
        self._firsts = bounds[:-1] + 1
        self._lasts = self._firsts + item_lengths - self._lengths
        self._budgets = np.array(
            list(map(config.budget, self._lengths.tolist())), np.int64
        )
        self._bounds = self._lengths - config.q + 1 - self._budgets * config.q
        self._longest = config.passage_chars
        is_searchable = item_lengths >= config.min_chars
        self._lowest_bound = int(self._bounds[is_searchable].min(initial=self._longest))
        # A band spans two adjacent bins of diagonals, so every alignment fits within some band.
        self._cell_bits = config.budget(config.passage_chars).bit_length()

        qgram_offsets = concat_ranges(
            self._firsts, np.where(is_searchable, item_lengths - config.q + 1, 0)
        )
        self._shift = 32 - min(max(len(qgram_offsets).bit_length() + 3, 16), 23)
        slots = ngram_hashes(self._codes, config.q)[qgram_offsets] >> self._shift
        self._slot_bounds = lengths_to_bounds(
            np.bincount(slots, minlength=1 << 32 - self._shift)
        )
        self._slot_bounds = self._slot_bounds.astype(np.int32)
        self._is_filled = np.diff(self._slot_bounds) > 0
        self._entries = qgram_offsets[np.argsort(slots)]

    def find(self, normalizer: TextNormalizer, texts: pa.Array) -> pa.Array:
        """Return the matching passages for each text, with their minimum edit distances."""
        codes, bounds = normalizer(texts.to_pylist())
        alignments = [np.zeros((3, 0), np.int64)]
        for passages, diagonals in self._bands(codes):
            for start in range(0, len(passages), _BANDS_PER_BATCH):
                batch = slice(start, start + _BANDS_PER_BATCH)
                alignments.append(
                    self._aligned(codes, bounds, passages[batch], diagonals[batch])
                )
        rows, passages, edits = np.unique(np.concatenate(alignments, axis=1), axis=1)
        best = run_bounds(rows << 32 | passages)[:-1]
        items = self._item_at[passages[best]].astype(np.int64)
        matches = to_structs(
            item=items,
            passage_start=passages[best] - self._firsts[items],
            passage_chars=self._lengths[items],
            edits=edits[best],
        )
        return to_lists(matches, np.searchsorted(rows[best], np.arange(len(bounds))))

    def _bands(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and first diagonal of each band that meets the q-gram threshold."""
        slots = ngram_hashes(codes, self._q) >> self._shift
        positions = np.flatnonzero(self._is_filled.take(slots))
        slots = slots[positions]
        slot_starts = self._slot_bounds.take(slots)
        counts = self._slot_bounds[1:].take(slots) - slot_starts
        for start, end in split_by_weight(counts, _HITS_PER_BATCH):
            # Overlap batches by the maximum match length so every match fits within some batch.
            batch = slice(
                start,
                np.searchsorted(positions, positions[end - 1] + 2 * self._longest),
            )
            qgram_offsets = self._entries[
                concat_ranges(slot_starts[batch], counts[batch])
            ]
            diagonal_bins = (
                np.repeat(positions[batch], counts[batch]) - qgram_offsets
                >> self._cell_bits
            )
            # Pack each hit as (band, offset in the items). Every hit belongs to two bands.
            hits = diagonal_bins << 32 | qgram_offsets
            hits = np.concatenate([hits, hits - (1 << 32)])
            hits.sort()
            # Deduplicate so an item's q-gram counts once per band, even if the text repeats it.
            yield self._dense_windows(hits[run_bounds(hits)[:-1]])

    def _dense_windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given sorted hits, return the passage and first diagonal of windows with enough hits."""
        # Most hits are too far from the following ones to meet even the lowest threshold.
        lookahead = self._lowest_bound - 1
        first_hit = np.flatnonzero(
            hits[lookahead:] - hits[: max(len(hits) - lookahead, 0)] < self._longest
        )
        bands, qgram_offsets = np.divmod(hits[first_hit], 1 << 32)
        items = self._item_at[qgram_offsets]
        band_offsets = bands << 32
        last_hit = first_hit + self._bounds[items] - 1
        # A window with this first hit starts after the previous hit and covers the last required one.
        after_previous = np.where(
            first_hit > 0, hits[first_hit - 1] - band_offsets + 1, 0
        )
        covering_starts = (
            hits.take(last_hit, mode="clip")
            - band_offsets
            + self._q
            - self._lengths[items]
        )
        min_starts = np.maximum.reduce(
            [after_previous, covering_starts, self._firsts[items]]
        )
        counts = (np.minimum(qgram_offsets, self._lasts[items]) - min_starts + 1).clip(
            0
        ) * (last_hit < len(hits))
        return concat_ranges(min_starts, counts), np.repeat(
            bands << self._cell_bits, counts
        )

    def _aligned(
        self,
        codes: np.ndarray,
        bounds: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return the text index, passage and distance of each alignment within the edit limit."""
        span = self._longest + (2 << self._cell_bits) - 1
        starts = passages + diagonals
        first_rows, last_rows = np.searchsorted(
            bounds[1:-1], [starts, starts + span], "right"
        )
        row_counts = last_rows - first_rows + 1
        rows = concat_ranges(first_rows, row_counts)
        passages = np.repeat(passages, row_counts)

        positions = np.repeat(starts, row_counts) + np.arange(span)[:, None]
        in_bounds = (positions > bounds[rows]) & (positions < bounds[rows + 1] - 1)
        windows = np.where(
            in_bounds, codes.take(positions, mode="clip"), _SENTINEL_CHAR
        )
        patterns = self._codes.take(
            passages + np.arange(self._longest)[:, None], mode="clip"
        )
        items = self._item_at[passages]
        edits = banded_distances(patterns, self._lengths[items], windows)
        return np.stack([rows, passages, edits])[:, edits <= self._budgets[items]]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return one row for each benchmark passage matched in each row of ``docs``.

    The output has the document key, ``doc_id``, ``item_id``, ``passage_start`` and
    ``passage_chars`` (relative to the normalized item), and ``edits``, the minimum edit distance.
    Null texts never match. The benchmark is broadcast in shards of about ``shard_chars``
    characters, and the corpus is scanned once per shard but never shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    num_shards = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_chars + 1
    leaks = []
    for shard in range(num_shards):
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = PassageIndex(shard_items["text"].to_pylist(), config)
        match_udf = make_vectorized_udf(
            partial(_build_passage_matcher, index), _MATCHES_SCHEMA
        )
        scanned = docs.select(
            *document_key(), "doc_id", match_udf(sanitize_text()).alias("matches")
        )
        matches = scanned.select(*DOCUMENT_KEY, "doc_id", inline("matches"))
        item_ids = spark.createDataFrame(
            pa.table(
                {"item": np.arange(len(shard_items)), "item_id": shard_items["item_id"]}
            )
        )
        leaks.append(
            materialize(matches.join(broadcast(item_ids), "item").drop("item"))
        )
    return reduce(DataFrame.union, leaks)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``similarity`` for each input row.

    ``n_items`` counts the matched benchmark items. ``similarity`` is one minus the edit rate of the
    closest passage, or 0 for an uncontaminated document.
    """
    return join_document_results(
        docs, _summarize_leaks(docs, benchmark, config)
    ).select(
        "doc.doc_id",
        *alias_columns(
            contaminated=col("n_items").isNotNull(),
            n_items=zeroifnull("n_items"),
            similarity=zeroifnull("similarity"),
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark passage, preserving all input columns."""
    joined = join_document_results(docs, _summarize_leaks(docs, benchmark, config))
    return joined.where(col("n_items").isNull()).select("doc.*")


def _summarize_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    aggregations = alias_columns(
        n_items=count_distinct(struct("item_id")),
        similarity=F.max(1 - col("edits") / col("passage_chars")),
    )
    return materialize(
        find_leaks(docs, benchmark, config).groupBy(*DOCUMENT_KEY).agg(*aggregations)
    )


def _build_normalizer() -> TextNormalizer:
    return TextNormalizer(keep=r"\p{L}\p{M}\p{N}")


def _build_passage_matcher(index: PassageIndex) -> Callable[[pa.Array], pa.Array]:
    return partial(index.find, _build_normalizer())
