"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from rowgate.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from rowgate.llm.queries import read_corpus, similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    components,
    documents,
    generate_text,
    get_sample_folder,
    with_clashing_columns,
)


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size, 0) + 1)
        if words
    }


def find_similar_pairs(shingle_sets, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if left and denominator * min(len(left), len(right)) >= numerator * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if denominator * overlap >= numerator * (len(left) + len(right) - overlap):
                yield left_id, right_id


def brute_force(rows, config):
    shingle_sets = [
        (doc_id, shingle_set(text, config.shingle_words)) for doc_id, text in rows
    ]
    sets_with_id = [pair for pair in shingle_sets if pair[0] is not None]
    component_by_id = components(
        dict(sets_with_id), find_similar_pairs(sets_with_id, config.threshold)
    )
    return to_multiset(
        (doc_id, len(shingles), component_by_id.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def generate_variants(seed, num_words, num_variants):
    """Yield variants of a generated text with a few words replaced, inserted or truncated."""
    rng = random.Random(seed)
    for _ in range(num_variants):
        words = generate_text(seed, num_words).split()[
            : num_words - rng.randint(0, num_words // 5)
        ]
        for _ in range(rng.randint(0, 1 + num_words // 40)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                generate_text(rng.random(), 1).upper()
            ]
        yield " ".join(words)


@pytest.mark.parametrize(
    "size, threshold", [(3, 0.9), (5, 0.8), (1, 0.5), (1, 0.2), (2, 1)]
)
def test_similar_sets_share_required_number_of_signatures(size, threshold):
    lengths = [*range(1, 40), 90, 250, 1500]
    texts = [
        text
        for num_words in lengths
        for text in generate_variants(num_words, num_words, 10)
    ]
    signatures_by_row = defaultdict(lambda: defaultdict(set))
    for batch in SimilarityConfig(size, threshold).signatures(pa.array(texts)):
        for signature, row, min_matches in zip(*(column.tolist() for column in batch)):
            signatures_by_row[row][min_matches].add(signature)
    pairs = list(
        find_similar_pairs(
            [(n, shingle_set(text, size)) for n, text in enumerate(texts)], threshold
        )
    )
    assert len(pairs) > 50
    for left, right in [*pairs, *map(reversed, pairs)]:
        right_sigs = set().union(*signatures_by_row[right].values())
        assert any(
            len(left_sigs & right_sigs) >= min_matches
            for min_matches, left_sigs in signatures_by_row[left].items()
        )


@pytest.mark.parametrize("tile_bytes", [3000, 2**21])
def test_components_match_brute_force_for_any_tile_size(spark, tile_bytes):
    passage = generate_text("shared", 60)
    texts = [
        *generate_variants(1, 70, 120),
        *generate_variants(2, 12, 20),
        *[generate_text(3, 30)] * 100,
        *(f"{passage} {generate_text(n, n % 12)}" for n in range(40)),
        *EDGE_CASE_TEXTS * 2,
        *["a b", "A\tb", "b a", "É", "é"],
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    rows = [*zip(ids, texts), (None, texts[0]), (ids[0], texts[0]), (ids[1], "a b")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    components_df = jaccard_components(
        with_clashing_columns(docs_df), SimilarityConfig(3, 0.9), tile_bytes
    )
    assert to_multiset(components_df) == brute_force(rows, SimilarityConfig(3, 0.9))


def test_sample_corpus_matches_brute_force(spark):
    rows = read_corpus(spark, get_sample_folder()).select("doc_id", "text").collect()
    assert to_multiset(similar_documents(spark, get_sample_folder())) == brute_force(
        rows, SimilarityConfig(3, 0.9)
    )


def test_threshold_is_inclusive_and_first_document_is_kept(spark):
    words = [f"w{n}" for n in range(14)]
    texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:]), None, None]
    docs_df = with_clashing_columns(documents(spark, texts))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3, 4]


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
