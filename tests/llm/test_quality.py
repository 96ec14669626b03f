"""Test quality metrics against plain Python implementations, and filter results against labels."""

import math
import re
from collections import Counter
from string import ascii_uppercase

import pytest
import regex

from rowgate.llm.quality import (
    CHARACTER_CLASSES,
    find_common_words,
    evaluate_corpus,
    evaluate_quality,
    build_language_profiles,
    measure,
)
from rowgate.llm.queries import document_quality, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_folder,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def distance(counts, weights):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    left, right = (
        [value / sum(values) for value in values] for values in (counts, weights)
    )
    mixture = [(p + q) / 2 for p, q in zip(left, right, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(left) + entropy(right)) / 2)


@pytest.fixture(scope="module")
def references(spark):
    langs = ["aa", "bb"] * 15
    texts = [generate_text(n, 300, lang) for n, lang in enumerate(langs)]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS, langs=langs + ["aa", None] * 5)
    common_words = find_common_words(with_clashing_columns(docs_df))
    return build_language_profiles(measure(docs_df, common_words), common_words)


def collect_quality_results(spark, profiles, texts, langs=None):
    docs_df = with_clashing_columns(documents(spark, texts, langs=langs))
    metrics_df = measure(docs_df, {profile.lang: profile.words for profile in profiles})
    return evaluate_quality(metrics_df, profiles).orderBy("doc_id").collect()


def test_counts_match_reference_for_edge_case_texts(spark, references):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram} i\n<#>\n \n \n<#>\n<#> \n{ngram} i",
    ]
    rows = collect_quality_results(spark, references, texts)
    assert [row[1:7] for row in rows] == list(map(base_counts, texts))
    assert not any(row.kept for row in rows)


def test_distances_use_nearest_language_profile(spark, references):
    text = generate_text(-1, 120, "bb") + " Éclair, 42 % 日本!"
    (row,), profile = (
        collect_quality_results(spark, references, [text], [None]),
        references[1],
    )
    class_counts = [
        len(regex.findall(f"[{char_class}]", text)) for char_class in CHARACTER_CLASSES
    ]
    word_counts = [split_words(text).count(word) for word in profile.words]
    word_probs = list(profile.words.values())
    assert (row.reference_lang, row.kept) == ("bb", True)
    assert row.class_distance == pytest.approx(
        distance([*class_counts, 2], profile.classes)
    )
    assert row.word_distance == pytest.approx(
        distance(
            [*word_counts, row.n_words - sum(word_counts)],
            [*word_probs, 1 - sum(word_probs)],
        )
    )


def test_rejects_divergent_texts_unless_distance_check_is_skipped(spark, references):
    rare_words = [word for word in generate_text(-2, 600).split() if len(word) > 4]
    texts = [
        generate_text(-1, 200).upper(),
        *map(" ".join, [rare_words, rare_words[:30], ascii_uppercase]),
    ]
    rows = collect_quality_results(
        spark, references, [*texts, generate_text(1, 200, "cc")], ["aa"] * 4 + ["cc"]
    )
    assert [row.kept for row in rows] == [False, False, True, True, True]
    assert (
        rows[2].word_distance
        is rows[3].class_distance
        is rows[4].reference_lang
        is None
    )


def test_too_many_languages_raises_error(spark):
    docs_df = documents(spark, ["ba", "ki", "жа"], langs=["aa", "bb", "cc"])
    assert list(find_common_words(docs_df, max_languages=3)) == ["aa", "bb", "cc"]
    with pytest.raises(ValueError, match="more than 2 distinct"):
        find_common_words(docs_df, max_languages=2)


def test_falls_back_to_base_rules_without_language_profiles(spark):
    assert evaluate_corpus(documents(spark, [])).count() == 0
    assert [
        row.kept
        for row in collect_quality_results(
            spark, [], [generate_text(1, 50), "few"], [None] * 2
        )
    ] == [True, False]


def test_sample_corpus_results_match_labels_without_python_udfs(spark):
    quality_df = document_quality(spark, get_sample_folder())
    assert not re.search(
        "Python|Arrow|Pandas", quality_df._jdf.queryExecution().toString()
    )
    rows = {row.doc_id: row for row in quality_df.collect()}
    for doc in read_corpus(spark, get_sample_folder()).collect():
        assert rows[doc.doc_id][1:7] == base_counts(doc.text)
    labels = read_corpus(spark, get_sample_folder(), "labels").collect()
    confusion_matrix = Counter(
        (label.quality, rows[label.doc_id].kept)
        for label in labels
        if not rows[label.doc_id].base_failed
    )
    num_clean, num_low_quality = (
        confusion_matrix[quality, True] + confusion_matrix[quality, False]
        for quality in (1, 0)
    )
    assert (
        confusion_matrix[1, False] < 0.01 * num_clean
        and confusion_matrix[0, True] < 0.15 * num_low_quality
    )
