"""Shared Spark helpers for corpus operators: vectorized text UDFs and lookup joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from rowgate.llm.arrays import split_by_weight
from rowgate.sources.folders import file_bytes
from rowgate.sources.scratch import LoopState, scratch_scope

# Intermediate arrays are tens of times larger than a slice; this size keeps them in the CPU cache.
SLICE_BYTES = 256 * 1024
BROADCAST_BYTES = 8 * 1024 * 1024

DOCUMENT_KEY = ["id", "version"]
_MAX_ID = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, it uses on the order of a hundred megabytes
    of off-heap buffers per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def iter_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or binary array of about ``slice_bytes``, keeping values intact."""
    for start, end in split_by_weight(pc.binary_length(column).to_numpy(), slice_bytes):
        yield column[start:end]


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column_name: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices of each batch with about ``slice_bytes`` bytes in ``column_name``."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch[column_name]).to_numpy(), slice_bytes
        ):
            yield batch[start:end]


def make_vectorized_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a non-null string or binary column.

    Each task calls ``transform_factory`` once and applies the returned function to every slice.
    """

    @arrow_udf(return_type)
    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            for chunk in iter_slices(batch, slice_bytes):
                yield transform(chunk)
        # Python workers are reused, so avoid retaining this task's peak memory allocation.
        pa.default_memory_pool().release_unused()

    # Prevent Catalyst from inlining and re-evaluating the UDF in every filter on its result.
    return transform_slices.asNondeterministic()


def document_key() -> list[Column]:
    """Return the non-null :data:`DOCUMENT_KEY` columns that identify and order documents.

    Rows with the same ``doc_id`` and ``text`` count as one document. A null ``doc_id`` sorts last.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("doc_id", "text").alias("version"),
    ]


def stored_alone(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``build`` to materialize its result and clean up its intermediate tables."""

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        result_state = LoopState()
        with scratch_scope():
            return result_state.save(build(*args, **kwargs))

    return wrapper


def join_stored(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table.

    If the lookup's files total at most :data:`BROADCAST_BYTES`, it is broadcast to avoid shuffling
    ``df``. Otherwise both sides are shuffled, and adaptive query execution handles skewed keys.
    """
    can_broadcast = file_bytes(lookup, BROADCAST_BYTES) is not None
    return df.join(broadcast(lookup) if can_broadcast else lookup, list(keys), how)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each document, nested in a ``doc`` struct, to the materialized ``results``.

    ``results`` must have at most one row per :func:`document_key`. The struct prevents name
    collisions between the caller's columns and the result columns.
    """
    keyed_docs = docs.select(struct("*").alias("doc"), *document_key())
    return join_stored(keyed_docs, results, DOCUMENT_KEY, "left")
