"""Pack tokenized documents into training sequences with little padding.

:func:`split_into_chunks` tokenizes and chunks documents, :func:`assign_chunks_to_sequences` assigns
each chunk a sequence and offset, and :func:`assemble_sequences` builds one row per sequence. Only
the chunk length histogram, which has at most ``window`` rows, is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from rowgate.functions.columns import alias_columns, struct_of
from rowgate.llm.documents import join_stored, sanitize_text
from rowgate.llm.packing_plan import PackingPattern, plan_sequences
from rowgate.llm.tokens import TokenIds
from rowgate.operators.groups import total
from rowgate.operators.ordered import Ordered
from rowgate.sources.scratch import materialize

_ID_BYTES = 4
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "base",
]


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into full windows plus a remainder.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned
    32-bit integers) and ``doc_tokens``. A null or empty text yields only ``end_id``. Input rows are
    not deduplicated.
    """
    token_ids = TokenIds(docs.sparkSession, tokenizer_path, end_id)
    doc_tokens = (F.length("ids") / _ID_BYTES).cast("long")

    def build_chunk(start: Column) -> Column:
        first_byte = (start * _ID_BYTES + 1).cast("int")
        return struct_of(
            start=start,
            length=least(doc_tokens - start, lit(window)),
            ids=substring("ids", first_byte, window * _ID_BYTES),
            doc_tokens=doc_tokens,
        )

    chunks = transform(sequence(lit(0), doc_tokens - 1, lit(window)), build_chunk)
    tokenized = docs.select("doc_id", token_ids(sanitize_text()).alias("ids"))
    return tokenized.select("doc_id", inline(chunks))


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int, depth: int = 3, bins: int = 256
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk, replacing any columns with those names.

    Every ``length`` must be between 1 and ``window``. Sequences are numbered from 0, and their
    chunks are contiguous from offset 0. For ``depth`` and ``bins``, see :func:`plan_sequences`.
    Chunks of the same length are ranked in slices, so a common length does not become a hot key.
    """
    length = col("length").cast("long")
    row_id = monotonically_increasing_id()
    materialized = materialize(
        chunks.select(*alias_columns(piece=struct("*"), length=length, number=row_id))
    )
    lengths = materialized.select(
        when(length.between(1, window), length).alias("length")
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {window} tokens long"
        )

    plan = plan_sequences(histogram, window, depth, bins)
    slots = [dict(zip(_SLOT_COLUMNS, slot)) for slot in _slots(plan)]
    slots = pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
    by_length = Ordered.of(
        materialized.select("length", "number"), ["length"], ["number"]
    )
    ranked = by_length.scan({"rank": total(lit(1))})
    # Safe to broadcast: the plan size is bounded by the window size.
    joined = ranked.join(
        broadcast(chunks.sparkSession.createDataFrame(slots)), "length"
    )
    slot_rank = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    assignments = joined.where(
        (slot_rank >= 0) & (col("rank") < col("end_rank"))
    ).select(
        "number",
        *alias_columns(
            sequence_id=col("first_sequence")
            + call_function("div", slot_rank, per_sequence),
            offset=col("base") + slot_rank % per_sequence * length,
        ),
    )
    chunk = col("piece").withField("sequence_id", col("sequence_id"))
    assigned_chunks = join_stored(materialized, materialize(assignments), ["number"])
    return assigned_chunks.select(
        chunk.withField("offset", col("offset")).alias("piece")
    ).select("piece.*")


def assemble_sequences(
    assigned_chunks: DataFrame, window: int, pad_id: int
) -> DataFrame:
    """Return the padded ``ids`` and the chunks' ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    chunk = struct("offset", "doc_id", "length", "ids")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("all")
    )
    ids = aggregate("all.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, window * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        *alias_columns(
            ids=padded, doc_ids=col("all.doc_id"), lengths=col("all.length")
        ),
    )


def _slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping chunk ranks to sequences and offsets."""
    next_rank: Counter = Counter()
    first_sequence = 0
    for pattern in plan:
        base_offset = 0
        for length, count in sorted(pattern.pieces.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * pattern.repeats
            yield length, first_rank, next_rank[
                length
            ], count, first_sequence, base_offset
            base_offset += count * length
        first_sequence += pattern.repeats
