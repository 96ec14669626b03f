"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate.llm.components import connected_components
from rowgate.llm.edit_distance import edit_distance, is_within_edit_distance
from rowgate.llm.fuzzy_lines import drop_repeated_lines, line_report
from rowgate.llm.simhash import compute_blocking_keys, compute_fingerprints
from rowgate.llm.texts import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    components,
    documents,
    levenshtein,
    generate_text,
    with_clashing_columns,
)


def normalize_line(line):
    return " ".join(
        regex.findall(r"[\p{L}\p{M}0]+", regex.sub(r"\p{N}", "0", line.lower()))
    )


def compute_simhashes(lines):
    return compute_fingerprints(lines, 0.2)["whole"]


def keys_of(lines):
    keys, valid_mask = compute_blocking_keys(
        pa.record_batch(compute_fingerprints(lines, 1 - 0.8))
    )
    return [
        set(row_keys[row_mask].tolist()) for row_keys, row_mask in zip(keys, valid_mask)
    ]


def brute_force(texts):
    first_seen = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            if normalize_line(line).strip("0 "):
                first_seen.setdefault(normalize_line(line), (doc_id, line_no))
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in combinations(first_seen, 2)
        if 5 * abs(len(left) - len(right)) <= max(len(left), len(right))
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    assert len(edges) > 20
    canonical = components(first_seen.values(), edges)
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        deduped_lines = [
            line
            for line_no, line in enumerate(lines)
            if normalize_line(line) not in first_seen
            or canonical[first_seen[normalize_line(line)]] == (doc_id, line_no)
        ]
        yield doc_id, text and "\n".join(deduped_lines), len(lines), len(lines) - len(
            deduped_lines
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.text("abé", max_size=9),
    st.text("abé", max_size=9),
    st.integers(0, 6),
    st.booleans(),
)
def test_edit_distance_matches_reference_levenshtein(left, right, max_edits, is_long):
    middle = "ab" * 70 * is_long
    left = left[:4] + middle + left[4:]
    right = right[:3] + middle + right[3:]
    distance = levenshtein(left, right)
    assert edit_distance(left, right) == distance
    assert is_within_edit_distance(left, right, max_edits) == (distance <= max_edits)


@pytest.mark.parametrize("count", [1, 9, 255, 1001])
def test_simhash_is_bitwise_majority_of_distinct_word_hashes(count):
    words = [f"w{n}" for n in range(count)]
    bit_counts = (
        np.unpackbits(compute_simhashes(words).view(np.uint8))
        .reshape(count, 64)
        .sum(axis=0)
    )
    line = " ".join([*words, *[words[0]] * 50])
    assert (
        np.unpackbits(compute_simhashes([line]).view(np.uint8))
        == (2 * bit_counts > count)
    ).all()


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * prefix_len + suffix
        for prefix_len in range(45)
        for suffix in ("a", "b", "\0", "ba")
    }
    assert len(set(Words.of(pa.array([" ".join(words)])).hashes().tolist())) == len(
        words
    )


def test_fingerprints_at_hamming_distance_three_share_blocking_key():
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)], "u8"
    )
    fingerprints = np.append(np.uint64(0), flip_masks)
    keys, valid_mask = compute_blocking_keys(
        pa.record_batch(
            dict(
                whole=fingerprints, sections=fingerprints, dispensable=0 * fingerprints
            )
        )
    )
    assert ((keys == keys[0]) & valid_mask).any(axis=1).all()


def test_blocking_keys_match_typos_in_short_lines_but_not_shared_templates():
    lines = [generate_text(n, 10 + n % 20) for n in range(500)]
    typos = [
        regex.sub(rf"(?<=^.{{{n % 30}}} ?)\w", "x", line, 1)
        for n, line in enumerate(lines)
    ]
    assert sum(
        bool(a & b) for a, b in zip(keys_of(lines), keys_of(typos))
    ) > 0.85 * len(lines)
    template_keys = keys_of(
        [f"by {generate_text(n, 9).replace(' ', '')}" for n in range(100)]
    )
    assert sum(bool(a & b) for a, b in combinations(template_keys, 2)) < 50
    assert not any(
        a & b for a, b in combinations(keys_of([f"word{n}" for n in range(300)]), 2)
    )


@pytest.mark.parametrize("tile_bytes", [3000, 2**21])
def test_deduplication_matches_brute_force_for_any_tile_size(spark, tile_bytes):
    rng = random.Random(0)

    def generate_line():
        words = generate_text(rng.randrange(4), 50).split()
        words[rng.randrange(50)] = generate_text(rng.random(), rng.choice([1, 1, 3]))
        if rng.random() < 0.1:
            rng.shuffle(words)
        other_lines = [
            generate_text(rng.random(), 9),
            f"Page {rng.randrange(10, 99)}!",
            "---",
            "",
            "7 8",
        ]
        return rng.choice([" ".join(words)] * 3 + other_lines)

    texts = [
        "\n".join(generate_line() for _ in range(5)) for _ in range(70)
    ] + EDGE_CASE_TEXTS * 2
    report_df = line_report(
        with_clashing_columns(documents(spark, texts)), tile_bytes=tile_bytes
    )
    assert to_multiset(report_df) == to_multiset(brute_force(texts))


def test_detects_multiple_word_insertions_deletions_and_substitutions(spark):
    rng = random.Random(1)
    texts = ["house", "mouse", "read more", "read on more"]
    for seed in range(120):
        words = generate_text(seed, [6, 12, 25, 50, 120][seed % 5]).split()
        texts.append(" ".join(words))
        # Apply synthetic word-level edits.
        for _ in range(1 + len(words) // 12):
            pos = rng.randrange(len(words))
            num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
            words[pos : pos + num_deleted] = generate_text(
                rng.random(), num_inserted
            ).split()
        texts.append(" ".join(words))
    assert to_multiset(line_report(documents(spark, texts))) == to_multiset(
        brute_force(texts)
    )


def test_handles_null_and_duplicate_ids_and_drops_emptied_documents(spark):
    ids = [None, 1, 1, 2, 3, 4]
    texts = [
        "Hello there\nmine",
        "hello, there",
        "hello, there",
        "HELLO THERE\n ",
        "",
        None,
    ]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(None, "mine"), (1, "hello, there"), (1, "hello, there"), (3, ""), (4, None)]
    )


def test_sketch_checkpoints_are_deleted_before_line_comparison(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    stored_columns = set()

    def connected_components_spy(edges_df):
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files:
            stored_columns.update(pq.read_schema(file).names)
        return connected_components(edges_df)

    monkeypatch.setattr(
        "rowgate.llm.similarity.connected_components", connected_components_spy
    )
    line = generate_text(0, 40)
    report_df = line_report(documents(spark, [line, f"{line} more", line]))
    assert to_multiset(report_df.select("doc_id", "n_removed")) == to_multiset(
        [(0, 0), (1, 1), (2, 1)]
    )
    assert "text" in stored_columns and "sketch" not in stored_columns


def test_empty_input_returns_no_rows(spark):
    assert line_report(documents(spark, [])).count() == 0
