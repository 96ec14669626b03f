"""Evaluate document quality using repetition counts and distance from a language profile.

Each document has two histograms, one over character classes and one over a language's most common
words. Each is compared with that language's reference profile by Jensen-Shannon distance. Only
column expressions and aggregates are used, so no Python runs on the executors.

A *word* is a case-sensitive run of characters other than ASCII whitespace.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    array_remove,
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    map_keys,
    map_values,
    median,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rowgate.functions.columns import (
    let,
    alias_columns,
    with_optimizer_barrier,
    struct_of,
)
from rowgate.llm.documents import sanitize_text
from rowgate.operators.groups import top_n_per_key
from rowgate.sources.scratch import materialize, scratch_scope

#: Lowercase letters, whitespace, uncased letters, uppercase letters, digits, and common sentence
#: punctuation. All other characters fall into a final catch-all class.
CHARACTER_CLASSES = [
    r"\p{Ll}",
    r"\s\p{Z}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
]
REPEAT_WINDOW = 8

CommonWords = dict[str, dict[str, float]]

_PROFILES_SCHEMA = (
    "array<struct<lang string, classes array<double>, words map<string, double>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes and common words for a language."""

    lang: str
    classes: list[float]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Sampling noise makes a histogram of ``n`` observations in ``b`` bins diverge from its source
    distribution by about ``(b - 1) / (8 n ln 2)`` bits. Each distance threshold is therefore
    relaxed by ``noise_margin`` times that amount. A distance check is skipped if the histogram is
    below its minimum sample size (``class_guard`` or ``word_guard``).
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.21
    max_word_distance: float = 0.25
    class_guard: int = 100
    word_guard: int = 50
    noise_margin: float = 2.0


def evaluate_corpus(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Run :func:`evaluate_quality` on every row, using profiles built from the same corpus.

    The texts are scanned twice: once to find common words and once to compute metrics.
    """
    common_words = find_common_words(docs)
    metrics = materialize(measure(docs, common_words))
    return evaluate_quality(
        metrics, build_language_profiles(metrics, common_words), thresholds
    )


def find_common_words(
    docs: DataFrame, top_n: int = 32, max_languages: int = 256
) -> CommonWords:
    """Return the relative frequencies of the ``top_n`` most common words per ``lang``.

    Ties are broken lexicographically. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, since each text is compared with all of them.
    """
    labelled = docs.where(col("lang").isNotNull())
    words = labelled.select("lang", explode(_words(sanitize_text())).alias("word"))
    with scratch_scope():
        counts = materialize(words.groupBy("lang", "word").count())
        totals_df = counts.groupBy("lang").agg(F.sum("count").alias("size"))
        totals = dict(totals_df.take(max_languages + 1))
        if len(totals) > max_languages:
            raise ValueError(f"lang has more than {max_languages} distinct values")
        filtered = counts.where(col("lang").isin(list(totals)))
        top_words = top_n_per_key(
            filtered, ["lang"], [desc("count"), asc("word")], top_n, "place"
        )
        common_words: CommonWords = {}
        for lang, word, count, _ in sorted(top_words.collect()):
            common_words.setdefault(lang, {})[word] = count / totals[lang]
    return common_words


def measure(docs: DataFrame, common_words: CommonWords) -> DataFrame:
    """Compute quality metrics for each row without a shuffle.

    Returns ``doc_id``, ``lang``, both histograms, and the following counts:

    - ``n_chars``, ``n_words``, ``word_chars``, and ``n_symbols`` (characters in ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated 8-gram, compared by 64-bit hash

    A null text is treated as empty.
    """
    text, words, joined, remaining = map(col, ["text", "words", "joined", "rest"])
    vocabulary = sorted(
        {word for frequencies in common_words.values() for word in frequencies}
    )
    tokenized = (
        docs.select("doc_id", "lang", sanitize_text().alias("text"))
        .withColumn("words", _words(text))
        .withColumns(
            {"joined": concat_ws("", words), "halves": _half_window_hashes(words)}
        )
        # Concatenating the words lets the regex strip most of the text in a few long matches.
        .withColumn("rest", regexp_replace(joined, f"[{CHARACTER_CLASSES[0]}]+", ""))
        .withColumns(
            {"n_chars": F.length(text), "word_chars": F.length(joined).cast("long")}
        )
    )
    n_chars = col("n_chars")
    word_chars = col("word_chars")
    removed_counts = array(word_chars - F.length(remaining), n_chars - word_chars)
    class_counts = zip_with(
        _class_counts(remaining), removed_counts, lambda x, y: x + zeroifnull(y)
    )
    return tokenized.select(
        *("doc_id", "lang", "n_chars", "word_chars"),
        *alias_columns(
            n_words=size(words).cast("long"),
            n_symbols=regexp_count(remaining, lit("[#*$%&|<>]")).cast("long"),
            n_dup_lines=let(_lines(text), _count_duplicates).cast("long"),
            n_repeat_words=_count_repeated_words(col("halves")).cast("long"),
            classes=_normalize_counts(class_counts),
            common=let(F.filter(words, lambda word: word.isin(vocabulary)), _counts),
        ),
    )


def build_language_profiles(
    metrics: DataFrame,
    common_words: CommonWords,
    min_documents: int = 10,
    min_chars: int = 200,
) -> list[LanguageProfile]:
    """Build a reference profile for each language with enough data.

    A language needs at least ``min_documents`` texts of at least ``min_chars`` characters. Class
    frequencies are exact medians over those texts, which makes them robust to outliers.
    """
    eligible = metrics.where(
        col("lang").isin(list(common_words)) & (col("n_chars") >= min_chars)
    )
    # Rounding limits each median's aggregation state to 1,001 distinct values.
    medians = [
        median(F.round(col("classes")[i], 3)) for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    language_stats = eligible.groupBy("lang").agg(array(*medians), F.count("*"))
    return [
        LanguageProfile(lang, classes, common_words[lang])
        for lang, classes, doc_count in sorted(language_stats.collect())
        if doc_count >= min_documents
    ]


def evaluate_quality(
    metrics: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Apply quality thresholds to the output of :func:`measure`.

    Thresholds can be changed without rereading the text. Returns each row's counts along with:

    - ``base_failed``: the document has too few words or too many repeated words
    - ``kept``: the base rules pass and no evaluated distance exceeds its threshold
    - ``reference_lang``: the language of the nearest profile, with ties broken by name
    - ``class_distance``, ``word_distance``: from 0 to 1, or null below the minimum sample size

    If a document's ``lang`` is set but has no profile, only the base rules apply.
    """
    profiles_col = from_json(
        lit(json.dumps([asdict(p) for p in profiles])), _PROFILES_SCHEMA
    )
    should_compare = col("lang").isNull() | col("lang").isin([p.lang for p in profiles])
    nearest = when(should_compare, array_min(transform(profiles_col, _distances)))
    scored = metrics.withColumn("nearest", with_optimizer_barrier(nearest))

    n_words = col("n_words")
    n_chars = col("n_chars")
    class_distance = when(n_chars >= thresholds.class_guard, col("nearest.classes"))
    word_distance = when(n_words >= thresholds.word_guard, col("nearest.words"))

    def is_within_threshold(
        distance: Column,
        threshold: float,
        degrees_of_freedom: Column,
        sample_size: Column,
    ) -> Column:
        noise = try_divide(
            degrees_of_freedom * thresholds.noise_margin,
            sample_size * (8 * math.log(2)),
        )
        return coalesce(distance <= sqrt(threshold**2 + noise), lit(True))

    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    matches_profile = is_within_threshold(
        class_distance,
        thresholds.max_class_distance,
        lit(len(CHARACTER_CLASSES)),
        n_chars,
    ) & is_within_threshold(
        word_distance, thresholds.max_word_distance, col("nearest.word_count"), n_words
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *alias_columns(
            base_failed=base_failed,
            kept=~base_failed & matches_profile,
            reference_lang=col("nearest.lang"),
            class_distance=class_distance,
            word_distance=word_distance,
        ),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays."""

    def divergence_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q)) / 2).otherwise(0.0)

    divergence = _sum(
        zip_with(
            left, right, lambda p, q: divergence_term(p, q) + divergence_term(q, p)
        )
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _distances(reference: Column) -> Column:
    """Return the row's distances to a reference profile as a struct that sorts nearest first."""

    def append_other_bin(frequencies: Column) -> Column:
        return let(
            frequencies,
            lambda freqs: array_append(freqs, greatest(1 - _sum(freqs), lit(0))),
        )

    observed = transform(
        map_keys(reference.words),
        lambda word: zeroifnull(try_element_at("common", word) / col("n_words")),
    )
    distance_pair = array(
        jensen_shannon_distance(col("classes"), _normalize_counts(reference.classes)),
        jensen_shannon_distance(
            append_other_bin(observed), append_other_bin(map_values(reference.words))
        ),
    )
    return let(
        distance_pair,
        lambda distances: struct_of(
            total=distances[0] + distances[1],
            lang=reference.lang,
            classes=distances[0],
            words=distances[1],
            word_count=size(reference.words),
        ),
    )


def _words(text: Column) -> Column:
    return array_remove(split(text, r"\s"), "")


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _counts(values: Column) -> Column:
    """Map each distinct value to its count by run-length encoding the sorted array."""

    def run_length_encode(sorted_values: Column) -> Column:
        def get_run_end(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_values, index + 1)), index + 1)

        def build_entries(ends: Column) -> Column:
            def build_entry(end: Column, index: Column) -> Column:
                return struct(
                    sorted_values[end - 1], end - zeroifnull(get(ends, index - 1))
                )

            return transform(ends, build_entry)

        return let(array_compact(transform(sorted_values, get_run_end)), build_entries)

    return map_from_entries(let(sort_array(values), run_length_encode))


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(values: Column, total: Column) -> Column:
        return transform(values, lambda count: zeroifnull(try_divide(count, total)))

    return let(
        counts, lambda values: let(_sum(values), partial(divide_by_total, values))
    )


def _class_counts(
    text: Column, classes: Sequence[str] = tuple(CHARACTER_CLASSES)
) -> Column:
    """Count the characters in each class by stripping one class at a time."""
    if not classes:
        return array(F.length(text))

    def build_counts(remaining: Column) -> Column:
        return array_prepend(
            _class_counts(remaining, classes[1:]), F.length(text) - F.length(remaining)
        )

    return let(regexp_replace(text, f"[{classes[0]}]+", ""), build_counts)


def _half_window_hashes(words: Column) -> Column:
    """Hash every n-gram of ``REPEAT_WINDOW // 2`` words."""
    ngrams = words
    for step in range(REPEAT_WINDOW.bit_length() - 2):
        ngrams = let(ngrams, partial(_double_ngram_hashes, 1 << step))
    return ngrams


def _double_ngram_hashes(length: int, runs: Column) -> Column:
    """Combine words, or hashes of ``length``-word n-grams, into hashes of n-grams twice as long."""

    def combine(first: Column, second: Column) -> Column:
        if length == 1:
            return xxhash64(first, second)
        # Each bigram hash is shifted by its position in the n-gram, so the hash is order-sensitive.
        return first.bitwiseXOR(shiftleft(second, length // 2))

    count = greatest(size(runs) - length, lit(0))
    return zip_with(F.slice(runs, 1, count), F.slice(runs, length + 1, count), combine)


def _count_repeated_words(half_hashes: Column) -> Column:
    """Count the words covered by any window whose hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        """Return the start offsets of windows whose hash equals an adjacent one in sorted order."""

        def is_duplicate(window: Column, index: Column) -> Column:
            return window.hash.isin(
                get(sorted_windows, index - 1).hash, get(sorted_windows, index + 1).hash
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return _sum(transform(starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda value, start: struct_of(hash=value, start=start)
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words),
        )

    # Most texts have no duplicate half-windows, so they skip hashing and sorting the full windows.
    repeat_count = when(
        _count_duplicates(half_hashes) > 0,
        let(_double_ngram_hashes(REPEAT_WINDOW // 2, half_hashes), count_from_hashes),
    )
    return coalesce(repeat_count, lit(0))
