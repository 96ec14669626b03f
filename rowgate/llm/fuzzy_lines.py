"""Remove exact and near-duplicate lines across a corpus.

Lines are normalized to lowercase words, with punctuation removed and every digit replaced by ``0``.
Two normalized lines match if they share a blocking key and are within a small edit distance. The
keys are blocks of SimHash fingerprints (:mod:`rowgate.llm.simhash`) and of q-gram sketches
(:mod:`rowgate.llm.gram_sketch`); the sketches handle scattered edits and inserted or deleted words.
Only the first occurrence in each connected component is kept.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from rowgate.functions.columns import let, alias_columns
from rowgate.llm.arrays import split_by_weight, to_lists, to_structs
from rowgate.llm.buckets import find_candidate_groups_by_item
from rowgate.llm.documents import (
    DOCUMENT_KEY,
    SLICE_BYTES,
    document_key,
    join_stored,
    short_lived_shuffles,
    stored_alone,
    make_vectorized_udf,
    sanitize_text,
    join_document_results,
)
from rowgate.llm.edit_distance import EditDistancePrefilter, pairs_within_edit_distance
from rowgate.llm.gram_sketch import KEYS_PER_SKETCH, NUM_TIERS, sketch_keys, sketches
from rowgate.llm.sieved_tiles import Pairs, sieved_forests
from rowgate.llm.simhash import (
    FINGERPRINT_COLUMNS,
    KEYS_PER_LINE,
    compute_blocking_keys,
    compute_fingerprints,
)
from rowgate.llm.similarity import TILE_BYTES, find_components_with
from rowgate.llm.texts import TextNormalizer, from_code_points
from rowgate.sources.scratch import LoopState, materialize, scratch_scope

_NORMALIZED_LINE_COLUMNS = ["digest", *FINGERPRINT_COLUMNS]
_BLOCKING_COLUMNS = [*FINGERPRINT_COLUMNS, "sketch"]
_LINES_SCHEMA = """array<struct<
    line int, digest long, whole long, sections long, dispensable long, sketch binary
>>"""
_LINE_KEY = [*DOCUMENT_KEY, "line"]
# A line's blocking keys are larger than its text, so process them in passes to limit disk usage.
_KEY_PASSES = 2
_KEYED_PAIRS_PER_BATCH = 128


@stored_alone
def repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return a materialized table of the document key and ``lines``, the zero-based lines to drop.

    Similarity is one minus the edit distance of two normalized lines divided by the longer length.
    The first occurrence is chosen by smallest ``doc_id`` (nulls last), then by line number. Lines
    without letters are always kept. Rows with the same ``doc_id`` and ``text`` count as one document.
    """
    with short_lived_shuffles(docs.sparkSession):
        exact_duplicates, candidates, candidate_groups = (
            _find_duplicates_and_candidates(docs, min_similarity)
        )
        members = join_stored(
            _get_candidate_texts(docs, candidates), candidate_groups, ["item"]
        )
        build_forests = partial(
            sieved_forests, partial(_LinePairVerifier, min_similarity)
        )
        components = find_components_with(members, build_forests, tile_bytes)
        duplicates = exact_duplicates.union(
            _locate_near_duplicates(candidates, components)
        )
    return duplicates.groupBy(*DOCUMENT_KEY).agg(collect_set("line").alias("lines"))


def _find_duplicates_and_candidates(
    docs: DataFrame, min_similarity: float
) -> tuple[DataFrame, ...]:
    """Return exact duplicate locations, near-duplicate candidates and their candidate groups.

    Candidates are the ``(item, first)`` rows of normalized lines that share a blocking key. Tables
    containing sketches are large, so each is deleted as soon as it is no longer needed.
    """
    scan_udf = make_vectorized_udf(
        partial(_build_line_scanner, min_similarity), _LINES_SCHEMA
    )
    scanned = docs.select(*document_key(), scan_udf(sanitize_text()).alias("lines"))
    duplicates_state = LoopState()
    candidates_state = LoopState()
    groups_state = LoopState()
    with scratch_scope():
        distinct_lines_state = LoopState()
        with scratch_scope():
            occurrences = materialize(scanned.select(*DOCUMENT_KEY, inline("lines")))
            distinct_lines = occurrences.groupBy(
                *_NORMALIZED_LINE_COLUMNS, "sketch"
            ).agg(
                F.min(struct(*_LINE_KEY)).alias("first"),
                (count("*") > 1).alias("is_repeated"),
            )
            distinct_lines = distinct_lines_state.save(
                distinct_lines.withColumn("item", monotonically_increasing_id())
            )
            repeated = materialize(
                distinct_lines.where("is_repeated").select(
                    *_NORMALIZED_LINE_COLUMNS, "first"
                )
            )
            repeated_occurrences = join_stored(
                occurrences, repeated, _NORMALIZED_LINE_COLUMNS
            )
            is_duplicate = struct(*_LINE_KEY) != col("first")
            exact_duplicates = duplicates_state.save(
                repeated_occurrences.where(is_duplicate).select(*_LINE_KEY)
            )

        passes = [
            partial(_keys, slice(pass_index, None, _KEY_PASSES))
            for pass_index in range(_KEY_PASSES)
        ]
        key_count = distinct_lines.count() * (KEYS_PER_LINE + KEYS_PER_SKETCH)
        signatures = distinct_lines.select("item", *_BLOCKING_COLUMNS)
        candidate_groups = groups_state.save(
            find_candidate_groups_by_item(signatures, passes, key_count)
        )
        candidates = join_stored(
            distinct_lines.select("item", "first"), candidate_groups, ["item"], "semi"
        )
        return exact_duplicates, candidates_state.save(candidates), candidate_groups


def _locate_near_duplicates(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the first location of each matched line, excluding the earliest in each component."""
    memberships = components.select(
        explode(array("node", "component")).alias("item"), "component"
    )
    matched = materialize(
        join_stored(candidates, materialize(memberships.distinct()), ["item"])
    )
    representatives = materialize(
        matched.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    return (
        join_stored(matched, representatives, ["component"])
        .where("first != keeper")
        .select("first.*")
    )


def line_report(
    docs: DataFrame, min_similarity: float = 0.8, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_removed`` for each input row.

    Duplicates are identified by :func:`repeated_lines`. Null text stays null and has zero lines.
    """
    joined = join_document_results(
        docs, repeated_lines(docs, min_similarity, tile_bytes)
    )
    return joined.select(
        "doc.doc_id",
        *alias_columns(
            text=_deduplicated_text(),
            n_lines=zeroifnull(array_size(split("doc.text", "\n"))).cast("long"),
            n_removed=zeroifnull(array_size("lines")).cast("long"),
        ),
    )


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove :func:`repeated_lines` from ``text``, preserving all other columns.

    A document is dropped if removing its duplicate lines leaves it empty or whitespace-only.
    """
    joined = join_document_results(docs, repeated_lines(docs, min_similarity))
    deduplicated = joined.select(
        "lines", col("doc").withField("text", _deduplicated_text()).alias("doc")
    )
    return deduplicated.where(
        col("lines").isNull() | col("doc.text").rlike(r"\S")
    ).select("doc.*")


@cache
def _build_line_normalizer() -> TextNormalizer:
    return TextNormalizer(keep=r"\p{L}\p{M}\n", as_zero=r"\p{N}")


def _normalize_lines(normalizer: TextNormalizer, texts: pa.Array) -> list[list[str]]:
    """Return the normalized lines of each text."""
    codes, bounds = normalizer(texts.to_pylist())
    normalized = from_code_points(codes)
    return [
        [line.strip(" ") for line in normalized[start:end].split("\n")]
        for start, end in pairwise(bounds.tolist())
    ]


def _build_line_scanner(min_similarity: float) -> Callable[[pa.Array], pa.Array]:
    normalizer = _build_line_normalizer()

    def scan(texts: pa.Array) -> pa.Array:
        line_numbers = []
        normalized_lines = []
        bounds = [0]
        for lines in _normalize_lines(normalizer, texts):
            for line_number, line in enumerate(lines):
                if line.strip("0 "):
                    line_numbers.append(line_number)
                    normalized_lines.append(line)
            bounds.append(len(normalized_lines))
        digests = np.array(
            [xxhash.xxh3_64_intdigest(line.encode()) for line in normalized_lines],
            np.uint64,
        )
        line_structs = to_structs(
            line=np.array(line_numbers, np.int32),
            digest=digests.view(np.int64),
            **compute_fingerprints(normalized_lines, max_change=1 - min_similarity),
            sketch=sketches(normalized_lines, max_change=1 - min_similarity),
        )
        return to_lists(line_structs, np.array(bounds))

    return scan


def _keys(share: slice, lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the SimHash and sketch blocking keys selected by ``share``, and their row indices."""
    simhash_keys, in_use = compute_blocking_keys(lines, share)
    qgram_keys, rows, _ = sketch_keys(lines["sketch"], share)
    simhash_rows = np.arange(len(lines)).repeat(in_use.sum(axis=1))
    return np.append(simhash_keys[in_use], qgram_keys), np.append(
        simhash_rows, rows.repeat(qgram_keys.shape[1])
    )


def _get_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's ``item`` and normalized ``text``, renormalizing only those lines."""

    def build_transform() -> Callable[[pa.Array], pa.Array]:
        normalizer = _build_line_normalizer()
        return lambda lines: pa.array(
            [line for (line,) in _normalize_lines(normalizer, lines)], pa.string()
        )

    line_ref = struct("first.line", "item")
    refs_by_doc = candidates.groupBy(*(f"first.{name}" for name in DOCUMENT_KEY)).agg(
        collect_list(line_ref).alias("wishes")
    )
    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    refs_with_text = let(
        split("text", "\n"),
        lambda lines: transform(
            "wishes", lambda line_ref: line_ref.withField("text", lines[line_ref.line])
        ),
    )
    lines = join_stored(texts, materialize(refs_by_doc), DOCUMENT_KEY).select(
        inline(refs_with_text)
    )
    return lines.withColumn(
        "text", make_vectorized_udf(build_transform, "string")("text")
    ).drop("line")


class _LinePairVerifier:
    """Checks which normalized lines in ``text`` share a blocking key and meet ``min_similarity``."""

    def __init__(self, min_similarity: float, rows: pa.RecordBatch) -> None:
        self._forms = rows["text"].to_numpy(zero_copy_only=False).tolist()
        self._max_change = 1 - min_similarity
        self._lengths = np.array(list(map(len, self._forms)))
        self._budgets = (self._max_change * self._lengths).round(6).astype(int)
        self._by_edits = EditDistancePrefilter(self._forms, self._budgets)
        # Compute keys lazily, only for lines that pass the prefilter. Zero marks an unused key.
        self._slots = np.full(len(rows), -1)
        self._filled = 0
        self._keys = np.empty(
            (len(rows), KEYS_PER_LINE + NUM_TIERS * KEYS_PER_SKETCH), np.uint64
        )

    def screen(self, rows: np.ndarray, starts: np.ndarray) -> Iterator[Pairs]:
        return self._by_edits.among(rows, starts)

    def sieve(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = self._by_edits(left, right)
        rows = np.append(left, right)
        rows = np.unique(rows[self._slots[rows] < 0])
        for start, end in split_by_weight(self._lengths[rows], SLICE_BYTES):
            self._add_keys(rows[start:end])
        has_shared_key = np.zeros(len(left), bool)
        for start in range(0, len(left), _KEYED_PAIRS_PER_BATCH):
            batch = slice(start, start + _KEYED_PAIRS_PER_BATCH)
            left_keys, right_keys = (
                self._keys[self._slots[side[batch]]] for side in (left, right)
            )
            has_shared_key[batch] = ((left_keys == right_keys) & (left_keys != 0)).any(
                axis=1
            )
        return left[has_shared_key], right[has_shared_key]

    def confirm(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_edits = np.maximum(self._budgets[left], self._budgets[right])
        return pairs_within_edit_distance(self._forms, left, right, max_edits)

    def _add_keys(self, rows: np.ndarray) -> None:
        normalized_lines = [self._forms[row] for row in rows.tolist()]
        simhash_keys, in_use = compute_blocking_keys(
            pa.record_batch(compute_fingerprints(normalized_lines, self._max_change))
        )
        qgram_keys, sketch_rows, tiers = sketch_keys(
            sketches(normalized_lines, self._max_change)
        )
        keys_by_tier = np.zeros((len(rows), NUM_TIERS, KEYS_PER_SKETCH), np.uint64)
        keys_by_tier[sketch_rows, tiers] = qgram_keys
        self._slots[rows] = slots = self._filled + np.arange(len(rows))
        self._keys[slots] = np.hstack(
            [simhash_keys * in_use, keys_by_tier.reshape(len(rows), -1)]
        )
        self._filled += len(rows)


def _deduplicated_text() -> Column:
    def remove_duplicate_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "lines")
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = col("doc.text")
    return when(col("lines").isNull(), text).otherwise(
        let(split(text, "\n"), remove_duplicate_lines)
    )
