"""Shuffle integer pairs as packed binary blocks to avoid the overhead of one row per pair."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowgate.llm.arrays import from_binary, mix64, run_bounds, to_binary
from rowgate.llm.similarity import group_consecutive_rows

#: Parallel arrays of each pair's partition key, key and value, all signed 64-bit integers.
RoutedPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_PACK_BATCH_SIZE = 1 << 18


def partition_pairs(
    df: DataFrame,
    extract_pairs: Callable[[pa.RecordBatch], RoutedPairs],
    num_buckets: int,
) -> DataFrame:
    """Pack and hash-partition pairs for :func:`count_pairs`.

    Pairs with the same partition key go to the same bucket, identified by the ``range`` column.
    """

    def pack_buffer(buffer: list[RoutedPairs]) -> pa.RecordBatch:
        partition_keys, keys, values = map(np.concatenate, zip(*buffer))
        bucket_ids = (
            mix64(partition_keys.view(np.uint64)) % np.uint64(num_buckets)
        ).view(np.int64)
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bounds = run_bounds(bucket_ids[order])
        return pa.record_batch(
            {
                "range": bucket_ids[order[bounds[:-1]]],
                "keys": to_binary(keys[order], bounds),
                "values": to_binary(values[order], bounds),
            }
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, pair_count = [], 0
        for batch in batches:
            buffer.append(extract_pairs(batch))
            pair_count += len(buffer[-1][0])
            if pair_count >= _PACK_BATCH_SIZE:
                yield pack_buffer(buffer)
                buffer, pair_count = [], 0
        if pair_count:
            yield pack_buffer(buffer)

    partitioned = df.mapInArrow(
        pack_batches, "range long, keys binary, values binary"
    ).repartition("range")
    return partitioned.sortWithinPartitions("range")


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield keys, values and counts of each bucket's distinct pairs. Equal keys are contiguous."""
    for bucket in group_consecutive_rows("range", batches):
        keys, values = (
            pa.array(from_binary(bucket[name], np.int64)[0]).dictionary_encode()
            for name in ("keys", "values")
        )
        codes = (
            keys.indices.to_numpy().astype(np.int64) << 32 | values.indices.to_numpy()
        )
        codes.sort()
        bounds = run_bounds(codes)
        codes = codes[bounds[:-1]]
        yield (
            keys.dictionary.to_numpy()[codes >> 32],
            values.dictionary.to_numpy()[codes & 0xFFFFFFFF],
            np.diff(bounds),
        )
