"""Cluster similar items by signature without materializing the candidate pairs.

Items that share a signature form a signature bucket. :func:`build_candidate_buckets` merges the
signature buckets around one item into a candidate bucket (the ``hood`` column), so each text is
shuffled about once regardless of how many signatures it shares. :func:`find_similar_components`
then compares the items of each candidate bucket in *tiles* of bounded size, and each tile emits
only a spanning forest of its similarity edges. Bucket sizes are not capped: two items in a bucket
end up in different components only if they have been compared.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rowgate.llm.arrays import from_binary, mix64, run_bounds, to_binary
from rowgate.llm.components import connected_components
from rowgate.llm.documents import join_stored
from rowgate.sources.scratch import materialize

TILE_BYTES = 2 * 1024 * 1024

#: Parallel arrays of unsigned 64-bit signatures, their items, and those items' quorums.
SignatureBatch = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Builds a comparator for a tile, which returns the candidate rows that are similar to a given row.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]
#: Maps rows sorted by ``tile`` and ``item`` to a ``(node, component)`` spanning forest per tile.
SpanningForestFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_ROW_BYTES = 256
_DISTRIBUTION_BATCH_ROWS = 256
_SORT_BATCH_SIZE = 1 << 19
_SIGNATURES_PER_RANGE = 1 << 18
_MIN_RANGES = 2048
_ENTRY_DTYPE = np.dtype(
    [("signature", "<i8"), ("item", "<i8"), ("quorum", "<i4"), ("is_shared", "?")]
)


def build_candidate_buckets(
    items: DataFrame,
    signature_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[SignatureBatch]],
    estimated_signatures: int,
) -> DataFrame:
    """Return ``(hood, item)`` rows such that any two items sharing a signature share a ``hood``.

    ``signature_fn`` maps batches of ``items`` to signatures. An item's signatures with the same
    *quorum* are ignored unless at least that many of them are shared.

    Nearly all signatures are unique, so they are shuffled as packed binary values keyed by hash
    range, and only the shared ones are expanded into rows. ``estimated_signatures`` sets the number
    of ranges, keeping each to a few megabytes at any scale. It does not affect the result.
    """
    range_count = max(estimated_signatures // _SIGNATURES_PER_RANGE, _MIN_RANGES)
    packed_signatures = items.mapInArrow(
        lambda batches: _partition_signatures(signature_fn(batches), range_count),
        "range long, entries binary",
    )
    by_range = packed_signatures.repartition("range").sortWithinPartitions("range")
    shared = by_range.mapInArrow(
        _filter_shared_signatures, "signature long, item long, quorum int"
    )
    has_quorum = count("*").over(Window.partitionBy("item", "quorum")) >= col("quorum")
    members = materialize(
        shared.withColumn("has_quorum", has_quorum)
        .where("has_quorum")
        .select("signature", "item")
    )

    # A signature bucket's pivot is its smallest item. Assign each bucket to the smallest item that
    # shares any bucket with that pivot.
    item_ranges = members.groupBy("signature").agg(
        F.min("item").alias("pivot"), F.max("item").alias("last")
    )
    pivots = materialize(item_ranges.where(col("pivot") < col("last")).drop("last"))
    pivot_edges = materialize(
        join_stored(members, pivots, ["signature"]).drop("signature").distinct()
    )
    pivot_buckets = (
        pivot_edges.groupBy("item")
        .agg(F.min("pivot").alias("hood"))
        .toDF("pivot", "hood")
    )
    assignments = join_stored(pivot_edges, materialize(pivot_buckets), ["pivot"])
    return materialize(assignments.select("hood", "item").distinct())


def find_similar_components(
    members: DataFrame, compare: ComparatorFactory, tile_bytes: int
) -> DataFrame:
    """Return ``(node, component)`` for items connected, directly or transitively, to a smaller one.

    ``members`` must have ``hood``, ``item``, ``text``, and any columns that ``compare`` needs. A
    bucket larger than ``tile_bytes`` is first hash-partitioned into blocks with two independent
    salts, which merges a large cluster of duplicates in linear time. Only the items left outside
    the bucket's largest component are then compared with all others, one pair of blocks at a time.
    """
    return find_components_with(
        members, partial(_build_spanning_forests, compare), tile_bytes
    )


def find_components_with(
    members: DataFrame, forest_fn: SpanningForestFn, tile_bytes: int
) -> DataFrame:
    """Like :func:`find_similar_components`, but with a custom spanning forest function.

    ``members`` may have a ``hoods`` array instead of ``hood``, so each text is stored only once.
    In tiles that compare two blocks, a ``side`` column identifies each row's block. Pairs within a
    block are handled in other tiles.
    """
    members = materialize(members.withColumn("row", monotonically_increasing_id()))
    if "hoods" in members.columns:
        members = members.withColumn("hood", explode("hoods")).drop("hoods")
    # Texts cannot be split, so cap the size estimate to avoid creating more blocks than texts.
    row_bytes = least(octet_length("text") + _ROW_BYTES, lit(tile_bytes // 2))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, row_bytes).otherwise(0)) / tile_bytes)

    def assign_block(salt: Column, count_col: str) -> Column:
        return pmod(xxhash64("row", salt), col(count_col))

    # First-pass blocks can be small because the second pass covers any pairs they miss.
    min_blocks = count_blocks(lit(True))
    block_count = when(
        min_blocks > 1,
        greatest(min_blocks, ceil(count("*") / _DISTRIBUTION_BATCH_ROWS)),
    )
    large_buckets = materialize(
        members.groupBy("hood").agg(block_count.alias("blocks")).dropna()
    )
    with_block_counts = join_stored(members, large_buckets, ["hood"], "left").fillna(
        1, ["blocks"]
    )
    salts = sequence(lit(1), least(lit(2), "blocks"))
    tile_ids = transform(
        salts, lambda salt: xxhash64("hood", salt, assign_block(salt, "blocks"))
    )
    components = connected_components(
        _compute_tile_edges(with_block_counts, tile_ids, forest_fn)
    )
    if large_buckets.isEmpty():
        return components

    large_bucket_members = join_stored(members, large_buckets, ["hood"], "semi")
    labeled = join_stored(
        large_bucket_members, components.toDF("item", "group"), ["item"], "left"
    )
    # Replace each item with its component id so pairs within a component are not compared again.
    labeled = labeled.withColumn("item", coalesce("group", "item")).drop("group")
    component_sizes = labeled.groupBy("hood", "item").count()
    largest_component = max_by("item", struct("count", "item")).alias("main")
    labeled = join_stored(
        labeled,
        materialize(component_sizes.groupBy("hood").agg(largest_component)),
        ["hood"],
    )
    in_largest = col("item") == col("main")
    side_block_counts = labeled.groupBy("hood").agg(
        count_blocks(in_largest).alias("main_blocks"),
        count_blocks(~in_largest).alias("loose_blocks"),
    )
    unresolved_buckets = materialize(side_block_counts.where(col("loose_blocks") > 0))
    if unresolved_buckets.isEmpty():
        return components

    # Blocks of the largest component get negative ids and need not be compared with each other.
    second_pass_salt = lit(0)
    block_id = when(
        in_largest, -1 - assign_block(second_pass_salt, "main_blocks")
    ).otherwise(assign_block(second_pass_salt, "loose_blocks"))
    min_other_id = when(in_largest, 0).otherwise(-col("main_blocks"))
    tile_ids = transform(
        sequence(min_other_id, col("loose_blocks") - 1),
        lambda other_id: xxhash64(
            "hood", least(block_id, other_id), greatest(block_id, other_id)
        ),
    )
    with_sides = join_stored(labeled, unresolved_buckets, ["hood"]).withColumn(
        "side", block_id
    )
    second_pass_edges = _compute_tile_edges(with_sides, tile_ids, forest_fn)
    return connected_components(components.union(second_pass_edges))


def _partition_signatures(
    signature_batches: Iterable[SignatureBatch], range_count: int
) -> Iterator[pa.RecordBatch]:
    """Pack buffered signatures into one row per hash range, flagging duplicates within a buffer."""

    def pack_by_range(buffer: list[SignatureBatch]) -> pa.RecordBatch:
        signatures, items, quorums = map(np.concatenate, zip(*buffer))
        signatures = mix64(signatures)
        order = np.argsort(signatures)
        signatures = signatures[order]
        items = items[order]
        is_repeat, is_shared = duplicate_masks(signatures)
        columns = [signatures.view(np.int64), items, quorums[order], is_shared]
        entries = np.rec.fromarrays(columns, dtype=_ENTRY_DTYPE)
        # Repeats are already flagged as shared, so salt their partition key to avoid skew.
        signatures[is_repeat] += mix64(items[is_repeat].view(np.uint64))
        range_ids = ((signatures >> 32) * np.uint64(range_count) >> 32).view(np.int64)
        order = np.argsort(range_ids, kind="stable")
        bounds = run_bounds(range_ids[order])
        packed = to_binary(
            entries.take(order).view(np.uint8), bounds * _ENTRY_DTYPE.itemsize
        )
        return pa.record_batch(
            {"range": range_ids[order[bounds[:-1]]], "entries": packed}
        )

    buffer, signature_count = [], 0
    for batch in signature_batches:
        buffer.append(batch)
        signature_count += len(batch[0])
        if signature_count >= _SORT_BATCH_SIZE:
            yield pack_by_range(buffer)
            buffer, signature_count = [], 0
    if signature_count:
        yield pack_by_range(buffer)


def _filter_shared_signatures(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield entries whose signature is flagged as shared or is duplicated within its hash range."""
    for range_batch in group_consecutive_rows("range", parcels):
        entries, _ = from_binary(range_batch["entries"], _ENTRY_DTYPE)
        order = np.argsort(entries["signature"])
        _, is_duplicate = duplicate_masks(entries["signature"][order])
        shared = entries.take(order[is_duplicate | entries["is_shared"][order]])
        if len(shared):
            yield pa.record_batch(
                {name: shared[name].copy() for name in _ENTRY_DTYPE.names[:-1]}
            )


def duplicate_masks(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two duplicate masks for a sorted array: excluding and including first occurrences."""
    is_repeat = np.append(False, sorted_values[1:] == sorted_values[:-1])
    return is_repeat, is_repeat | np.roll(is_repeat, -1)


def _compute_tile_edges(
    members: DataFrame, tile_ids: Column, forest_fn: SpanningForestFn
) -> DataFrame:
    """Shuffle each member to its ``tile_ids`` and return the spanning forest edges of each tile."""
    by_tile = members.withColumn("tile", explode(tile_ids)).repartition("tile")
    return by_tile.sortWithinPartitions("tile", "item").mapInArrow(
        forest_fn, "node long, component long"
    )


def _build_spanning_forests(
    compare: ComparatorFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nodes, components = [], []
    for tile in group_consecutive_rows("tile", batches):
        items = tile["item"].to_numpy()
        if items[0] != items[-1]:
            roots = _find_component_roots(items, compare(tile))
            nodes.append(items[items != roots])
            components.append(roots[items != roots])
    if nodes:
        yield pa.record_batch(
            {"node": np.concatenate(nodes), "component": np.concatenate(components)}
        )


def group_consecutive_rows(
    key_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same ``key_col``. Runs may span input batches."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise(run_bounds(keys).tolist()):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_component_roots(
    items: np.ndarray, find_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each row's root, the first item from which a graph traversal reaches it.

    ``items`` must be sorted in ascending order. Each row is compared only with unvisited rows, so
    n duplicates need n comparisons.
    """
    roots = items.copy()
    is_unvisited = np.ones(len(items), bool)
    for seed in range(len(items)):
        if not is_unvisited[seed]:
            continue
        stack = np.flatnonzero(is_unvisited & (items == items[seed])).tolist()
        is_unvisited[stack] = False
        while stack and is_unvisited.any():
            matches = find_similar(stack.pop(), np.flatnonzero(is_unvisited))
            roots[matches], is_unvisited[matches] = items[seed], False
            stack += matches.tolist()
    return roots
