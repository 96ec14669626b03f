"""Read and write a tokenized corpus as Huffman-coded binary files.

A single canonical, length-limited code is built from corpus-wide token frequencies. The output
folder contains ``part-N.huff`` files in ascending ``doc_id`` order, and ``index``, a Parquet table
of their frames. The index is written last and serves as the completion marker.

All integers are little-endian. Each file consists of a header followed by frames:

- header: magic bytes ``HUFFIDS1``, tokens per block (u32), vocabulary size (u32), and a code length
  per token id (u8)
- frame: document count (u32), block count (u32), CRC-32 of the rest of the frame (u32); per
  document, ``doc_id`` (i64), its null flag (u8), token count (u32) and byte count (u32); a
  checkpoint per block (u32); the encoded data
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from rowgate.llm.arrays import lengths_to_bounds, from_binary, to_binary, to_structs
from rowgate.llm.documents import iter_batch_slices, make_vectorized_udf, sanitize_text
from rowgate.llm.huffman import HuffmanCode, compute_code_lengths
from rowgate.llm.tokens import TokenIds
from rowgate.operators.groups import total
from rowgate.operators.ordered import Ordered
from rowgate.sources.folders import Location
from rowgate.sources.scratch import LoopState, scratch_scope
from rowgate.sources.task_files import create_output_folder, open_file, published

_MAGIC = b"HUFFIDS1"
_HEADER_DTYPE = np.dtype([("magic", "S8"), ("block_ids", "<u4"), ("id_count", "<u4")])
_FRAME_DTYPE = np.dtype([("documents", "<u4"), ("blocks", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_null", "?"), ("ids", "<u4"), ("bytes", "<u4")]
)
_FRAME_BYTES = 1024 * 1024
_FRAMES_PER_TASK = 64
_FRAME_SCHEMA = "part long, offset long, size long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize the ``text`` column and write the token ids to a new folder, sorted by ``doc_id``.

    Null text is encoded as just ``end_id``. All rows are written, including duplicates. Null
    ``doc_id`` values sort last, and ties are broken by a content hash. Empty input produces an
    empty index.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    tokenizer = TokenIds(spark, tokenizer_path, end_id)
    dtype = tokenizer.narrowest
    with scratch_scope():
        state = LoopState()
        ids = tokenizer(sanitize_text(), dtype).alias("ids")
        tokenized = state.save(docs.select(col("doc_id").cast("long"), ids))
        lengths = compute_code_lengths(
            _count_token_ids(tokenized, dtype, tokenizer.id_count), max_code_bits
        )

        # Encode before sorting so that only compressed data is shuffled.
        encode_udf = make_vectorized_udf(
            partial(_make_encoder, lengths, block_ids, dtype),
            "n_tokens long, checkpoints binary, codes binary",
        )
        encoded = tokenized.select("doc_id", encode_udf("ids").alias("coded")).select(
            "doc_id", "coded.*"
        )
        tiebreakers = {
            "content": xxhash64("codes"),
            "row": monotonically_increasing_id(),
        }
        sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
        partitioned = state.save(encoded.withColumns(tiebreakers)).repartitionByRange(
            *sort_keys
        )
        write_partition = partial(_write_part, folder, lengths, block_ids)
        frames = state.save(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, _FRAME_SCHEMA
            )
        )

        index = Ordered.of(frames, [], ["part", "offset"]).scan(
            {"start": total(col("n_tokens"))}
        )
        index.select(*frames.columns, "start").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt frame fails the read.
    """
    folder = Location(spark, folder).qualified()
    index = spark.read.schema(f"{_FRAME_SCHEMA}, start long").parquet(f"{folder}/index")
    frame_count = index.count()
    partition_count = max(
        1,
        min(frame_count, spark.sparkContext.defaultParallelism),
        frame_count // _FRAMES_PER_TASK,
    )
    partitioned_index = index.repartitionByRange(
        partition_count, "start"
    ).sortWithinPartitions("start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return partitioned_index.mapInArrow(partial(_read_frames, folder), schema)


def _count_token_ids(tokenized: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    """Count token id frequencies. Each task's output and the result have at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in iter_batch_slices(batches, "ids", _FRAME_BYTES):
            local_counts += np.bincount(
                from_binary(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(local_counts),
                "times": local_counts[local_counts > 0],
            }
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, times long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["times"].to_numpy()
    return counts


def _make_encoder(
    lengths: np.ndarray, block_ids: int, dtype: str
) -> Callable[[pa.Array], pa.Array]:
    codec = HuffmanCode(lengths, block_ids)

    def encode(documents: pa.Array) -> pa.Array:
        ids, bounds = from_binary(documents, dtype)
        data, byte_bounds, checkpoints = codec.encode(ids, bounds)
        if checkpoints.max() >> 32:
            raise ValueError("the codes of one document exceed 512 MiB")
        block_bounds = lengths_to_bounds(codec.block_counts(np.diff(bounds)))
        return to_structs(
            n_tokens=np.diff(bounds),
            checkpoints=to_binary(checkpoints.astype("<u4"), block_bounds),
            codes=to_binary(data, byte_bounds),
        )

    return encode


def _part_path(folder: str, partition_id: int) -> str:
    return f"{folder}/part-{partition_id:06d}.huff"


def _write_part(
    folder: str, lengths: np.ndarray, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frame_batches = iter_batch_slices(batches, "codes", _FRAME_BYTES)
    first_batch = next(frame_batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    index = []
    with published(_part_path(folder, partition_id)) as stream:
        stream.write(
            np.array((_MAGIC, block_ids, len(lengths)), _HEADER_DTYPE).tobytes()
        )
        stream.write(lengths.tobytes())
        for batch in chain([first_batch], frame_batches):
            frame, n_tokens = _serialize_frame(batch), batch["n_tokens"].sum().as_py()
            index.append(
                dict(
                    part=partition_id,
                    offset=stream.tell(),
                    size=len(frame),
                    n_tokens=n_tokens,
                )
            )
            stream.write(frame)
    yield pa.RecordBatch.from_pylist(index)


def _serialize_frame(batch: pa.RecordBatch) -> bytes:
    codes, byte_bounds = from_binary(batch["codes"])
    checkpoints, _ = from_binary(batch["checkpoints"], "<u4")
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["is_null"] = batch["doc_id"].is_null()
    documents["ids"] = batch["n_tokens"]
    documents["bytes"] = np.diff(byte_bounds)
    body = documents.tobytes() + checkpoints.tobytes() + codes.tobytes()
    return (
        np.array(
            (len(documents), len(checkpoints), zlib.crc32(body)), _FRAME_DTYPE
        ).tobytes()
        + body
    )


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for partition_id, partition_entries in groupby(entries, itemgetter("part")):
        path = _part_path(folder, partition_id)
        with open_file(path) as file:
            magic, block_ids, vocab_size = np.frombuffer(
                file.read(_HEADER_DTYPE.itemsize), _HEADER_DTYPE
            ).item()
            if magic != _MAGIC:
                raise ValueError(f"{path} is not a token file")
            codec = HuffmanCode(
                np.frombuffer(file.read(vocab_size), np.uint8), block_ids
            )
            for entry in partition_entries:
                frame = file.read_at(entry["size"], entry["offset"])
                *_, checksum = np.frombuffer(frame, _FRAME_DTYPE, 1).item()
                if zlib.crc32(frame[_FRAME_DTYPE.itemsize :]) != checksum:
                    raise ValueError(
                        f"the frame at byte {entry['offset']} of {path} is damaged"
                    )
                yield _decode_frame(frame, codec, entry["start"])


def _decode_frame(
    frame: bytes, codec: HuffmanCode, token_offset: int
) -> pa.RecordBatch:
    document_count, block_count, _ = np.frombuffer(frame, _FRAME_DTYPE, 1).item()
    body = memoryview(frame)[_FRAME_DTYPE.itemsize :]
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, document_count)
    checkpoints = np.frombuffer(body, "<u4", block_count, documents.nbytes)
    data = np.frombuffer(body, np.uint8, offset=documents.nbytes + checkpoints.nbytes)
    token_counts = documents["ids"].astype(np.int64)
    ids = codec.decode(
        data, lengths_to_bounds(documents["bytes"]), checkpoints, token_counts
    )
    bounds = lengths_to_bounds(token_counts)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            ),
            "start": token_offset + bounds[:-1],
            "n_tokens": token_counts,
            "ids": to_binary(ids, bounds),
        }
    )
