"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``pages.parquet``
(``page_id``, ``url``, ``html``) and ``benchmark.parquet`` (``item_id``, ``text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    size,
    sort_array,
    zeroifnull,
)

from rowgate.functions.columns import alias_columns
from rowgate.llm.contamination import contamination_report
from rowgate.llm.documents import limit_arrow_batch_size
from rowgate.llm.fuzzy_lines import line_report
from rowgate.llm.jaccard import SimilarityConfig, jaccard_components
from rowgate.llm.language import identify_language, train_language_model
from rowgate.llm.license_texts import BASE_NAMES
from rowgate.llm.licenses import scan_licenses
from rowgate.llm.main_text import extract_main_text
from rowgate.llm.packing import split_into_chunks, assign_chunks_to_sequences
from rowgate.llm.quality import evaluate_corpus
from rowgate.llm.token_files import read_token_files, write_token_files
from rowgate.llm.tokens import resolve_tokenizer_path
from rowgate.sources.scratch import new_scratch_path
from rowgate.sources.tables import repartition_if_small

SEQUENCE_TOKENS = 4096


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Limit the Arrow batch size and read a text table, repartitioning it across cores if small."""
    limit_arrow_batch_size(spark)
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its container path, and whether host consensus selected it."""
    return extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    ).select(
        "page_id",
        "url",
        "main.text",
        length("main.text").cast("long").alias("n_chars"),
        "main.path",
        "main.by_consensus",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality flags, using profiles built from the corpus."""
    return evaluate_corpus(read_corpus(spark, data_dir))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's location, length and checksum."""
    output_path = output_dir or new_scratch_path(spark)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_corpus(spark, data_dir), output_path, tokenizer_path, end_id=0
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base license name positions, all labels and max template coverage."""
    scanned = scan_licenses(read_corpus(spark, data_dir).select("doc_id", "text"))
    spans = col("licenses.spans")
    base_spans = F.filter(spans, lambda span: span["name"].isin(*BASE_NAMES))

    def format_labels(matched_spans: Column) -> Column:
        return array_join(sort_array(array_distinct(matched_spans.label)), ",")

    return scanned.select(
        "doc_id",
        "licenses.n_words",
        *alias_columns(
            n_base=size(base_spans).cast("long"),
            first_word=array_min(base_spans.first_word),
            last_word=array_max(base_spans.first_word),
            base_labels=format_labels(base_spans),
            labels=format_labels(spans),
            score=zeroifnull(array_max(spans.coverage)),
        ),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    return jaccard_components(read_corpus(spark, data_dir), SimilarityConfig(3, 0.9))


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit in one sequence, with token ``ids`` and a checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = split_into_chunks(docs, tokenizer_path, end_id=2, window=SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each document chunk."""
    chunks = build_training_chunks(read_corpus(spark, data_dir), tokenizer_dir)
    return assign_chunks_to_sequences(chunks.drop("ids"), SEQUENCE_TOKENS)


def is_held_out() -> Column:
    """Flag the deterministic 25% holdout set excluded from training. Null for a null ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on the non-holdout documents."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.where(~is_held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        *alias_columns(held_out=is_held_out(), lang_pred=col("language.lang")),
        "language.score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicates of earlier corpus lines removed."""
    return line_report(read_corpus(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a passage from the benchmark."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return contamination_report(read_corpus(spark, data_dir), benchmark)
