"""Test that sequence packing uses every chunk and token exactly once."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from rowgate.llm.packing_plan import plan_sequences, solve_nonnegative
from rowgate.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_tokens import read_tokenizer_definition, make_reference_encoder

TOKENIZER = "word_bpe_49k.json"


@pytest.mark.parametrize("seed", range(10))
def test_solver_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(12, 5 + 3 * seed))
    target = rng.normal(size=12)
    solution = solve_nonnegative(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-6
    assert np.abs(gradient[solution > 0]).max(initial=0) < 1e-6


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 50), st.integers(0, 20) | st.integers(0, 10**10)))
def test_plan_uses_every_chunk_once(histogram):
    planned_counts = Counter()
    for pattern in plan_sequences(histogram, window=50, depth=3, bins=16):
        assert pattern.repeats > 0 and sum(Counter(pattern.pieces).elements()) <= 50
        planned_counts.update(
            {length: n * pattern.repeats for length, n in pattern.pieces.items()}
        )
    assert planned_counts == +Counter(histogram)


def test_least_squares_finds_optimal_packing_missed_by_greedy():
    plan = plan_sequences({4: 1000, 3: 2000}, window=10, depth=3, bins=10)
    assert [(pattern.pieces, pattern.repeats) for pattern in plan] == [
        ({4: 1, 3: 2}, 1000)
    ]


@pytest.mark.parametrize("mean", [3, 200, 1200])
def test_padding_is_below_one_percent(mean):
    rng = random.Random(mean)
    histogram = Counter(
        int(rng.expovariate(1 / mean)) % 4096 + 1 for _ in range(200_000)
    )
    num_sequences = sum(
        pattern.repeats for pattern in plan_sequences(histogram, 4096, 3, 256)
    )
    assert sum(histogram.elements()) > 0.99 * 4096 * num_sequences


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["twin"] * 30,
        *(generate_text(n, n) for n in range(60)),
    ]
    doc_ids = [None, *range(1, 10), *[10] * 30, *range(11, 71)]
    docs_df = with_clashing_columns(documents(spark, texts, doc_ids))
    chunks_df = split_into_chunks(
        docs_df, resolve_tokenizer_path(TOKENIZER), end_id=2, window=64
    )
    assigned_df = assign_chunks_to_sequences(
        chunks_df.selectExpr("*", "7 AS number", "'old' AS offset"), window=64
    )

    reference_encode = make_reference_encoder(read_tokenizer_definition(TOKENIZER))
    expected = []
    for doc_id, text in zip(doc_ids, texts):
        tokens = np.array([*reference_encode(text), 2], "<u4")
        for start in range(0, len(tokens), 64):
            chunk = tokens[start : start + 64]
            expected.append(
                (doc_id, start, len(chunk), chunk.tobytes(), len(tokens), 7)
            )
    assert to_multiset(assigned_df.drop("sequence_id", "offset")) == to_multiset(
        expected
    )

    sequences = defaultdict(bytes)
    for chunk in assigned_df.orderBy("offset").collect():
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert sorted(sequences) == list(range(len(sequences)))
    for row in assemble_sequences(assigned_df, 64, pad_id=1).collect():
        assert sum(row.lengths) <= 64
        assert row.ids == sequences[row.sequence_id] + b"\1\0\0\0" * (
            64 - sum(row.lengths)
        )


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    empty_df = split_into_chunks(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER), end_id=2, window=8
    )
    assert assign_chunks_to_sequences(empty_df, window=8).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(spark.range(10).toDF("length"), window=8)
