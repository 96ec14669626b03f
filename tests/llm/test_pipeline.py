"""End-to-end pipeline tests on a corpus seeded with a test case for each stage."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from rowgate.llm.queries import read_corpus
from rowgate.sources.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    get_sample_folder,
    with_clashing_columns,
)

ITEM = generate_text("item", 40, "bb")


def write_tables(spark, folder, docs_df):
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        str(folder / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    footer = generate_text("footer", 8)
    texts = {
        n: f"{generate_text(n, 200, 'bb' if n % 2 else 'aa')}\n{footer}"
        for n in range(20)
    }
    texts |= {
        20: None,
        21: "1234 !!!",
        22: "γειά σου κόσμε",
        23: texts[0],
        24: "\n".join(
            " ".join(generate_text(2, 200).split()[start : start + 40])
            for start in range(0, 200, 40)
        ),
        25: f"{generate_text(25, 100, 'bb')} {ITEM}",
        None: generate_text("no id", 3000),
    }
    langs = ["aa", "bb"] * 10 + [None] * 7
    docs_df = with_clashing_columns(
        documents(spark, list(texts.values()), list(texts), langs)
    )
    folder = write_tables(spark, tmp_path, docs_df)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    schema, remaining_ids = docs_df.schema, set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {23}, {24}, {25}]
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        remaining_ids -= removed_ids
        assert docs_df.schema == schema and to_multiset(
            docs_df.select("doc_id")
        ) == to_multiset(zip(remaining_ids))
    assert [row.doc_id for row in docs_df.collect() if footer in row.text] == [0]
    assert docs_df.where(col("n_chars") != length("text")).isEmpty()

    chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    token_counts = chunks_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert {row[0] for row in token_counts} == remaining_ids and all(
        row[1] == row[2] for row in token_counts
    )


def test_removes_unknown_languages_written_in_known_script(spark):
    # Synthetic Finnish, Indonesian and Italian sentences.
    texts = [
        "Eilen illalla menimme ystävien kanssa rantaan ja istuimme siellä pitkään.",
        "Kemarin sore kami pergi ke pantai bersama teman-teman dan duduk di sana.",
        "Ieri sera siamo andati al mare, mentre il sole tramontava dietro le colline.",
    ]
    known_df = read_corpus(spark, get_sample_folder()).select("doc_id", "text", "lang")
    docs_df = known_df.union(documents(spark, texts, [-1, -2, -3], [None] * 3))
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df, get_sample_folder()
    )
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        known_df.select("doc_id")
    )


@pytest.mark.parametrize("texts, pieces", [([], 0), ([None, "", "twin", "twin"], 2)])
def test_pipeline_handles_empty_input_and_unlabeled_duplicates(
    spark, tmp_path, texts, pieces
):
    docs_df = documents(spark, texts, [1] * len(texts), [None] * len(texts))
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs_df)).count()
        == pieces
    )
