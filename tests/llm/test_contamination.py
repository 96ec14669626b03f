"""Tests for the q-gram contamination filter against brute-force passage alignment."""

import random

import pytest

from rowgate.llm.contamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from rowgate.llm.queries import benchmark_leaks, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    levenshtein,
    generate_text,
    get_sample_folder,
    with_clashing_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return " ".join(text.split())


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(40, 0.1, 8, 16), LeakSearchConfig(30, 0.25, 3, 10)]
)
def test_filter_finds_all_passages_within_edit_budget(spark, search):
    rng = random.Random(0)
    items = [generate_text(n, 2 + 2 * n) for n in range(6)] + ["a" * 45]
    texts = [
        apply_random_edits(
            rng,
            f"{generate_text(-n, n % 3)} {items[n % 7]} {generate_text(n / 2, n % 2)}",
            n % 8,
        )
        for n in range(140)
    ]
    expected = []
    for item_id, item in enumerate(items):
        for start, length in search.passages(len(item)):
            for doc_id, text in enumerate(texts):
                edits = levenshtein(item[start : start + length], text, anywhere=True)
                if edits <= search.budget(length):
                    expected.append((doc_id, item_id, start, edits))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, items), search, shard_chars=150
    )
    assert to_multiset(
        leaks_df.select("doc_id", "item_id", "passage_start", "edits")
    ) == to_multiset(expected)
    assert len(expected) > 80


def test_detects_excerpt_at_any_offset(spark):
    item = generate_text(7, 90).replace(" ", "")[:260]
    starts = range(len(item) - 99)
    excerpts = [item[start : start + 100] for start in starts]
    # Synthetic corruption: ten edits exactly meet the edit budget, and eleven exceed it.
    corrupted = [
        "".join(f"{excerpt[pos : pos + 9]}x" for pos in range(0, 100, 10))
        for excerpt in excerpts
    ]
    variants = [*excerpts, *corrupted, *(f"x{excerpt[1:]}" for excerpt in corrupted)]
    texts = [
        f"{generate_text(n, n % 9, 'cc')} {variant} {generate_text(n, 3, 'cc')}"
        for n, variant in enumerate(variants)
    ]
    report_df = contamination_report(documents(spark, texts), benchmark(spark, [item]))
    assert [row.similarity for row in report_df.orderBy("doc_id").collect()] == [
        similarity for similarity in (1.0, 0.9, 0.0) for _ in starts
    ]


def test_drops_only_contaminated_documents(spark):
    item = generate_text(1, 18)
    long_item = generate_text(2, 400)
    clean = [*EDGE_CASE_TEXTS, item[:45], item[45:], generate_text(3, 500), "too short"]
    contaminated = [
        item.upper().replace(" ", ",\n"),
        f"{generate_text(4, 60_000, 'bb')} {item}",
        f"{generate_text(5, 30)} {long_item[700:860]} {generate_text(6, 30)}",
    ]
    ids = [*range(len(clean)), None, 0, 99]
    docs_df = with_clashing_columns(
        documents(spark, clean + contaminated, ids).coalesce(1)
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [item, item, long_item, None, "", "too short"])
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        enumerate(clean)
    )


def test_processes_many_qgram_hits_in_batches(spark):
    report_df = contamination_report(
        documents(spark, ["y" * 30_000]), benchmark(spark, ["y" * 80])
    )
    assert report_df.collect() == [(0, True, 1, 1.0)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination_report(
            documents(spark, []), benchmark(spark, [generate_text(1, 30)])
        ).count()
        == 0
    )
    report_df = contamination_report(
        documents(spark, ["some text"]), benchmark(spark, [])
    )
    assert report_df.collect() == [(0, False, 0, 0.0)]


def test_flags_sample_documents_containing_benchmark_items(spark):
    items = [
        row.text.lower()
        for row in read_corpus(spark, get_sample_folder(), "benchmark").collect()
    ]
    docs = read_corpus(spark, get_sample_folder()).collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text.lower() for item in items)
    }
    flagged_ids = {
        row[0]
        for row in benchmark_leaks(spark, get_sample_folder()).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= len(docs) // 200
    )
