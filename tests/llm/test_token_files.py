"""Tests for Huffman coding and compressed token files."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rowgate.llm.arrays import lengths_to_bounds
from rowgate.llm.huffman import HuffmanCode, compute_code_lengths
from rowgate.llm.token_files import read_token_files, write_token_files
from rowgate.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_tokens import read_tokenizer_definition, make_reference_encoder

TOKENIZER = "byte_bpe_50k.json"


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert np.dot(counts, lengths[1:]) == min_cost


def test_rejects_too_many_token_ids_for_length_limit():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_ids=2)
    data, _, checkpoints = code.encode(np.array([0, 1, 2, 3]), np.array([0, 4]))
    assert (
        "".join(map(str, np.unpackbits(data))) == "10" + "0" + "110" + "111" + "0" * 7
    )
    assert checkpoints.tolist() == [0, 3]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=50), min_size=1, max_size=5
    )
)
def test_documents_and_single_blocks_round_trip(docs):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 16), block_ids=7)
    token_ids = np.concatenate(docs)
    counts = np.array([len(doc) for doc in docs])
    data, bounds, checkpoints = code.encode(token_ids, lengths_to_bounds(counts))
    assert code.decode(data, bounds, checkpoints, counts).tolist() == token_ids.tolist()
    last_block = docs[-1][(len(docs[-1]) - 1) // 7 * 7 :]
    decoded_block = code.decode_blocks(
        data[bounds[-2] :], checkpoints[-1:], np.array([len(last_block)])
    )
    assert decoded_block.tolist() == last_block


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "twin",
        "twin",
        "other",
        "no id",
        *(generate_text(n, n * 9) for n in range(40)),
    ]
    doc_ids = [*range(900, 890, -1), 5, 5, 5, None, *range(-20, 20)]
    folder = str(tmp_path / "with space")
    docs_df = with_clashing_columns(documents(spark, texts, doc_ids))
    write_token_files(
        docs_df, folder, resolve_tokenizer_path(TOKENIZER), end_id=0, block_ids=16
    )

    rows = read_token_files(spark, folder).orderBy("start").collect()
    reference_encode = make_reference_encoder(read_tokenizer_definition(TOKENIZER))
    expected = [
        (doc_id, np.array([*reference_encode(text), 0], "<u4").tobytes())
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in rows) == to_multiset(
        expected
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
        None,
    ]
    assert [row.start for row in rows] == lengths_to_bounds(
        [row.n_tokens for row in rows]
    )[:-1].tolist()
    assert len(list(tmp_path.glob("*/part-*.huff"))) > 1


def test_detects_corruption_and_refuses_to_overwrite(spark, tmp_path):
    docs_df = documents(spark, [None])
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    write_token_files(docs_df, str(tmp_path), tokenizer_path, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == [(0, 0, 1, bytes(4))]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, end_id=0)
    (part_file,) = tmp_path.glob("*.huff")
    part_file.write_bytes(part_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
