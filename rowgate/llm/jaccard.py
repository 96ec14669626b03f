"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, 2006). Sets are grouped into
size bands, and two similar sets differ in at most ``k`` shingles, where ``k`` depends on the band
of the smaller set. Within each band, shingles are hashed into more than ``k / 2`` partitions, so in
some partition the two sets differ by at most one shingle. Each partition is split into three parts,
and each pair of parts yields a signature: a hash of the set's shingles in those parts. The pair
that excludes the differing shingle yields the same signature for both sets.

With ``p`` partitions, at least ``2 * p - k`` signatures match. A few extra partitions therefore
make it possible to omit empty signatures, which unrelated sets share, and to prune sets that have
only a passage in common with others. Neither optimization causes false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, octet_length, struct, zeroifnull

from rowgate.llm.arrays import (
    lengths_to_bounds,
    distinct_per_segment,
    mix64,
    owners,
    concat_ranges,
    segment_sums,
)
from rowgate.llm.documents import (
    iter_batch_slices,
    join_stored,
    stored_alone,
    make_vectorized_udf,
    sanitize_text,
)
from rowgate.llm.similarity import (
    TILE_BYTES,
    SignatureBatch,
    build_candidate_buckets,
    find_similar_components,
)
from rowgate.llm.texts import Words

_NUM_PARTS = 3
_EXTRA_PARTITION_RATIO = Fraction(1, 4)
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for two texts to count as near-duplicates.

    Texts are tokenized on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text bounds."""
        words = Words.of(texts)
        word_counts = np.diff(words.bounds)
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short text still yields one complete shingle.
        starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
        padded = np.zeros(words.bounds[-1] + padding * len(word_counts), np.uint64)
        padded[concat_ranges(starts, word_counts)] = words.hashes()
        rolling_hashes = padded[: len(padded) - padding].copy()
        for shift in range(1, self.shingle_words):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        hashes = mix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
        return distinct_per_segment(hashes, lengths_to_bounds(shingle_counts))

    def signatures(self, texts: pa.Array) -> Iterator[SignatureBatch]:
        """Yield signatures for each text's size band, and the band below if it could hold a match.

        Items are identified by their row index in ``texts``.
        """
        numerator, denominator = self._ratio
        band_limits = [1]
        while band_limits[-1] < _MAX_SET_SIZE:
            band_limits.append(
                max(
                    (band_limits[-1] + 1) * denominator**2 // numerator**2,
                    band_limits[-1] * 9 // 8,
                )
            )
        band_limits = np.array(band_limits)
        shingles, bounds = self.shingles(texts)
        sizes = np.diff(bounds)
        primary_band = band_limits[np.searchsorted(band_limits, sizes)]
        lowest_band = band_limits[
            np.searchsorted(band_limits, -(-sizes * numerator // denominator))
        ]
        for band, in_band in (
            (primary_band, sizes > 0),
            (lowest_band, lowest_band < primary_band),
        ):
            rows = np.flatnonzero(in_band)
            band_shingles = shingles[np.repeat(in_band, sizes)]
            signatures, set_indices, min_matches = self._sign(
                band_shingles, sizes[rows], band[rows]
            )
            yield signatures, rows[set_indices], min_matches

    def expected_signatures(self, num_texts: int, text_bytes: int) -> int:
        """Estimate the number of signatures, assuming every word is a single letter."""
        return 2 * _NUM_PARTS * num_texts + int(
            text_bytes * (1 - self.threshold) / self.threshold**3
        )

    def _sign(
        self, shingles: np.ndarray, sizes: np.ndarray, band_limits: np.ndarray
    ) -> SignatureBatch:
        """Compute each shingle set's signatures, given its size and its band's upper limit."""
        numerator, denominator = self._ratio
        band_max_distances = band_limits * (denominator - numerator) // numerator
        max_distances = (
            np.minimum(sizes, band_limits) * (denominator - numerator) // numerator
        )
        slack = (
            band_max_distances
            * _EXTRA_PARTITION_RATIO.numerator
            // _EXTRA_PARTITION_RATIO.denominator
        )
        num_partitions = (band_max_distances + slack) // 2 + 1
        part_bounds = lengths_to_bounds(num_partitions * _NUM_PARTS)
        set_indices = owners(part_bounds)

        part_indices = (shingles >> 33).view(np.int64) * np.repeat(
            np.diff(part_bounds), sizes
        ) >> 31
        part_sums = np.zeros(part_bounds[-1], np.uint64)
        np.add.at(
            part_sums, part_indices + np.repeat(part_bounds[:-1], sizes), shingles
        )
        partition_sums = np.repeat(
            part_sums.reshape(-1, _NUM_PARTS).sum(axis=1), _NUM_PARTS
        )
        # If the band requires an exact match, no part needs to be excluded.
        content_hashes = np.where(
            band_max_distances[set_indices] == 0,
            partition_sums,
            partition_sums - part_sums,
        )
        salts = (
            band_limits[set_indices] << 32 | concat_ranges(0, np.diff(part_bounds))
        ).view(np.uint64)

        guaranteed_matches = 2 * num_partitions - max_distances
        num_empty = segment_sums(content_hashes == 0, part_bounds, np.int64)
        should_emit = (content_hashes != 0) | (num_empty >= guaranteed_matches)[
            set_indices
        ]
        min_matches = np.maximum(guaranteed_matches - num_empty, 1)
        set_indices = set_indices[should_emit]
        return (
            mix64(content_hashes + mix64(salts))[should_emit],
            set_indices,
            min_matches[set_indices],
        )

    def compare(self, tile: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters a row's candidates in the tile by exact similarity.

        Each set is stored as its symmetric difference from the shingles found in a majority of the
        tile's rows. This preserves all distances and makes the sets of near-duplicates very small.
        """
        numerator, denominator = self._ratio
        shingles, bounds = self.shingles(tile["text"])
        sizes, rows = np.diff(bounds), owners(bounds)
        features = pa.array(shingles).dictionary_encode().indices.to_numpy()
        is_majority = np.bincount(features) * 2 > len(sizes)
        majority_features = np.flatnonzero(is_majority)
        in_majority = is_majority[features]
        is_missing = np.ones((len(sizes), len(majority_features)), bool)
        is_missing[
            rows[in_majority], (np.cumsum(is_majority) - 1)[features[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        rows = np.concatenate([rows[~in_majority], missing_rows])
        features = np.concatenate(
            [features[~in_majority], majority_features[missing_cols]]
        )

        diff_sizes = np.bincount(rows, minlength=len(sizes))
        features_by_row = features[np.argsort(rows)]
        row_bounds = lengths_to_bounds(diff_sizes)
        feature_counts = np.bincount(features)
        rows_by_feature = rows[np.argsort(features)]
        feature_bounds = lengths_to_bounds(feature_counts)

        def filter_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            row_features = features_by_row[row_bounds[row] : row_bounds[row + 1]]
            matching_rows = rows_by_feature[
                concat_ranges(
                    feature_bounds[row_features], feature_counts[row_features]
                )
            ]
            overlap = np.bincount(matching_rows, minlength=len(sizes))[candidates]
            distance = diff_sizes[row] + diff_sizes[candidates] - 2 * overlap
            total_size = sizes[row] + sizes[candidates]
            return candidates[
                (total_size - distance) * denominator
                >= (total_size + distance) * numerator
            ]

        return filter_similar


@stored_alone
def near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each document transitively linked to a smaller id.

    ``component_id`` is the smallest ``doc_id`` in the connected component. A null text is treated
    as empty. Rows with the same ``doc_id`` form one node, which can match on any of their texts.
    Rows with a null ``doc_id`` are ignored. The result is materialized.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("item"), sanitize_text().alias("text")
    )
    texts = texts.where(col("item").isNotNull())

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[SignatureBatch]:
        for batch in iter_batch_slices(batches, "text"):
            for signatures, rows, min_matches in similarity.signatures(batch["text"]):
                yield signatures, batch["item"].to_numpy()[rows], min_matches

    corpus_stats = texts.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    buckets = build_candidate_buckets(
        texts, generate_signatures, similarity.expected_signatures(*corpus_stats)
    )
    candidates = join_stored(texts, buckets, ["item"])
    return find_similar_components(candidates, similarity.compare, tile_bytes).toDF(
        "doc_id", "component_id"
    )


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    See :func:`near_copies` for nulls and duplicate ids; a null ``doc_id`` has a null component.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(similarity.shingles(texts)[1]))

    n_shingles = make_vectorized_udf(lambda: count_shingles, "long")(sanitize_text())
    shingle_counts = docs.select("doc_id", n_shingles.alias("n_shingles"))
    joined = join_stored(
        shingle_counts, near_copies(docs, similarity, tile_bytes), ["doc_id"], "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose ``doc_id`` is null or the smallest in its component, with all columns."""
    keyed = docs.select(struct("*").alias("doc"), "doc_id")
    return join_stored(keyed, near_copies(docs, similarity), ["doc_id"], "anti").select(
        "doc.*"
    )
