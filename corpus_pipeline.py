"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory and
``docs`` is the previous stage's full output. All stages but the last preserve the input columns.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from rowgate.llm.contamination import drop_contaminated
from rowgate.llm.documents import limit_arrow_batch_size
from rowgate.llm.fuzzy_lines import drop_repeated_lines
from rowgate.llm.jaccard import SimilarityConfig, drop_near_duplicates
from rowgate.llm.language import identify_language, train_language_model
from rowgate.llm.packing import assign_chunks_to_sequences
from rowgate.llm.queries import SEQUENCE_TOKENS, read_corpus, build_training_chunks
from rowgate.sources.scratch import LoopState, scratch_scope
from rowgate.sources.tables import repartition_if_small

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose n-grams match no labelled language.

    Character unigrams are excluded because they would match any text in the same alphabet.
    If no document has a ``lang`` label to train on, only documents without letters are dropped.
    """
    limit_arrow_batch_size(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    model = replace(model, gram_sizes=[size for size in model.gram_sizes if size > 1])
    scored_df = identify_language(docs.select(struct("*").alias("doc"), "text"), model)
    return scored_df.where(col("language.score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty."""
    limit_arrow_batch_size(spark)
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle Jaccard >= 0.8), keeping the first of each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    limit_arrow_batch_size(spark)
    return assign_chunks_to_sequences(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    recomputes only part of one stage. Only the latest checkpoint is kept on disk.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpoints = LoopState()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoints.save(stage(spark, repartition_if_small(docs), sf_dir))
    return docs
