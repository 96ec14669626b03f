"""Tests for the suffix automaton against substring search, and for detecting known licenses."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate.llm.license_texts import BASE_NAMES, NOTICES
from rowgate.llm.licenses import LicenseScanner, scan_licenses
from rowgate.llm.queries import document_licenses
from rowgate.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    with_clashing_columns,
)

SCANNER = LicenseScanner()


def find_notices(*texts):
    spans = [
        span
        for row in SCANNER.scan(pa.array(texts)).to_pylist()
        for span in row["spans"]
    ]
    return [
        (span["label"], span["first_word"], span["coverage"])
        for span in spans
        if not span["name"]
    ]


def build_base_report(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for name, label in BASE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(name.split())] == name.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_agree_with_substring_search(sequences, text):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        suffixes = (text[start:end] for start in range(end))
        longest_match = next(
            (suffix for suffix in suffixes if any(suffix in s for s in sequences)), ""
        )
        assert length == len(longest_match)
        assert automaton.ends[state] == {
            (sequence_id, stop)
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(len(sequence) + 1)
            if longest_match and sequence[:stop].endswith(longest_match)
        }


@pytest.mark.parametrize("label", NOTICES)
def test_distinguishes_commented_notice_from_similar_licenses(label):
    commented = NOTICES[label].upper().replace("\n", "\n // ")
    assert find_notices(
        f"{generate_text(1, 25)} {commented} {generate_text(2, 25)}"
    ) == [(label, 25, 1.0)]


def test_matches_chain_across_edits_but_not_large_gaps_reordering_or_documents():
    words = NOTICES["mit"].split()
    edited = " ".join(
        "ACME tool" if pos % 12 == 11 else word for pos, word in enumerate(words)
    )
    ((label, _, coverage),) = find_notices(edited)
    assert label == "mit" and 0.85 < coverage < 0.95
    chunks = [" ".join(words[pos : pos + 32]) for pos in (0, 32, 64)]
    assert find_notices(f" {generate_text(1, 40)} ".join(chunks)) == []
    assert find_notices(" ".join(reversed(chunks))) == find_notices(*chunks) == []
    adjacent_notices = find_notices(NOTICES["isc"] + NOTICES["mit"] + NOTICES["mit"])
    assert [label for label, *_ in adjacent_notices] == ["isc", "mit", "mit"]


def test_counts_every_base_name_occurrence(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES.values(),
        "CC-BY cc_by, cc cc by-NC; MIT\nLicense. submit license, mit licenses, apache\xa0license",
        "ends with the apache",
        "license starts this, but \u212a is no K: gnu general public gnu general public license",
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_licenses(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (doc_id, *build_base_report(text)) for doc_id, text in zip(ids, texts)
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.labels)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
