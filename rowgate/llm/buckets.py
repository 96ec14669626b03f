"""Candidate grouping for items with many blocking keys, some of which match by chance.

Items that share a key form a *bucket*, whose smallest item ID is its *pivot*. Near-duplicates share
many buckets, which should merge into one candidate group (the ``hood`` column). As a corpus grows,
more unrelated items share a key or two, and merging on those would produce a few giant groups.

Keys are shuffled as 8-byte *entries*: 48 bits of the key hash and the low 16 bits of the item ID.
The remaining ID bits, the *prefix* (the ``run`` column), are stored once per shuffle block. A
collision in the 48-bit hash only adds a false-positive candidate.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode

from rowgate.llm.arrays import from_binary, mix64, run_bounds, to_binary, to_lists
from rowgate.llm.documents import join_stored
from rowgate.llm.pair_parcels import RoutedPairs, count_pairs, partition_pairs
from rowgate.llm.similarity import duplicate_masks, group_consecutive_rows
from rowgate.sources.scratch import materialize

#: Maps a batch to its keys, as unsigned 64-bit integers, and the row index of each key.
KeyFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_ENTRIES_PER_RANGE = 1 << 17
# Number of (pivot, item) pairs per range if every key is shared. In practice, most are not.
_PAIRS_PER_RANGE = 1 << 20
_MEMBERS_SCHEMA = "name long, pivot long, pivots binary, items binary"
_STAR_BITS = 12
_ITEM_BITS = 16
_ITEM_MASK = np.uint64((1 << _ITEM_BITS) - 1)
# Maximum entries per prefix and bucket sent to the bucket's own range. Overflow is salted.
_LARGE_GROUP_SIZE = 64
# Items are unlikely to share this many keys by chance. Affects performance, not recall.
_MIN_SHARED_KEYS = 6


def find_candidate_groups(
    items: DataFrame, key_funcs: Sequence[KeyFunction], estimated_keys: int
) -> DataFrame:
    """Return ``(hood, item)`` rows so that items sharing a key in a pass share a candidate group.

    Each of ``key_funcs`` runs as a separate shuffle pass. The ``item`` column should be sequential
    within a partition, and ``estimated_keys`` should approximate the total key count; both affect
    only performance. The result is not materialized and reads tables in the caller's scratch scope.
    """
    return find_candidate_groups_by_item(items, key_funcs, estimated_keys).select(
        explode("hoods").alias("hood"), "item"
    )


def find_candidate_groups_by_item(
    items: DataFrame, key_funcs: Sequence[KeyFunction], estimated_keys: int
) -> DataFrame:
    """Return the result of :func:`find_candidate_groups` as ``(item, hoods)`` rows.

    In a large corpus, an item belongs to many candidate groups.
    """
    num_ranges = estimated_keys // len(key_funcs) // _ENTRIES_PER_RANGE + 1

    def find_bucket_members(key_func: KeyFunction) -> DataFrame:
        blocks = items.mapInArrow(
            lambda batches: _build_shuffle_blocks(
                _entries(batches, key_func), num_ranges
            ),
            "range long, run long, entries binary",
        )
        by_range = blocks.repartition("range").sortWithinPartitions("range")
        return materialize(
            by_range.mapInArrow(_collect_bucket_members, _MEMBERS_SCHEMA)
        )

    members = reduce(DataFrame.union, map(find_bucket_members, key_funcs))
    unsplit = members.where("name is null")
    shards = members.where("name is not null")
    pivots = materialize(shards.groupBy("name").agg(F.min("pivot").alias("pivot")))
    joined = join_stored(shards.drop("pivot"), pivots, ["name"])
    num_pair_ranges = estimated_keys // _PAIRS_PER_RANGE + 1
    pivot_edges = partition_pairs(
        unsplit.unionByName(joined), _route_pivot_edges, num_pair_ranges
    )
    stars = materialize(
        pivot_edges.mapInArrow(
            _group_by_pivot, "pivot long, items array<long>, kin array<long>"
        )
    )

    strong_matches = stars.select("pivot", explode("kin").alias("item"))
    merge_targets = (
        strong_matches.groupBy("item").agg(F.min("pivot")).toDF("pivot", "home")
    )
    merged = join_stored(stars, materialize(merge_targets), ["pivot"], "left")
    merged = merged.select(coalesce("home", "pivot").alias("hood"), "pivot", "items")
    group_members = partition_pairs(merged, _route_group_members, num_pair_ranges)
    return group_members.mapInArrow(
        _collect_groups_per_item, "item long, hoods array<long>"
    )


def _entries(
    batches: Iterable[pa.RecordBatch], key_func: KeyFunction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each item ID prefix with its sorted entries."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            items = batch["item"].to_numpy()
            for start, end in pairwise(run_bounds(items >> _ITEM_BITS).tolist()):
                keys, rows = key_func(batch[start:end])
                low_bits = items[start:end].view(np.uint64) & _ITEM_MASK
                yield int(items[start]) >> _ITEM_BITS, mix64(
                    keys
                ) << _ITEM_BITS | low_bits[rows]

    for prefix, chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        entries = np.concatenate([entries for _, entries in chunks])
        entries.sort()
        yield prefix, entries


def _build_shuffle_blocks(
    entries_by_prefix: Iterable[tuple[int, np.ndarray]], num_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Pack entries into shuffle blocks by item ID prefix and hash range.

    Each shard of a split bucket is marked by duplicating one of its entries.
    """

    def pack_entries(prefix: int, entries: np.ndarray, salt: int) -> pa.RecordBatch:
        range_ids = ((entries >> 32) * np.uint64(num_ranges) >> 32).view(np.int64)
        bounds = run_bounds(range_ids)
        return pa.record_batch(
            {
                "range": (range_ids[bounds[:-1]] + salt) % num_ranges,
                "run": np.full(len(bounds) - 1, prefix, np.int64),
                "entries": to_binary(entries, bounds),
            }
        )

    for prefix, entries in entries_by_prefix:
        is_overflow = np.zeros(len(entries), bool)
        is_overflow[_LARGE_GROUP_SIZE:] = (
            entries[_LARGE_GROUP_SIZE:] ^ entries[:-_LARGE_GROUP_SIZE] <= _ITEM_MASK
        )
        if is_overflow.any():
            is_boundary = np.where(
                is_overflow, ~np.roll(is_overflow, 1), np.roll(is_overflow, -1)
            )
            entries, is_overflow = entries.repeat(1 + is_boundary), is_overflow.repeat(
                1 + is_boundary
            )
            salt = int(mix64(np.array([prefix]).view(np.uint64))[0]) % num_ranges
            yield pack_entries(prefix, entries[is_overflow], salt)
            entries = entries[~is_overflow]
        if len(entries):
            yield pack_entries(prefix, entries, 0)


def _shared(entries: np.ndarray) -> np.ndarray:
    """Return the indices of entries with a duplicate hash, sorted by entry value."""
    # Prefilter on 32 hash bits: sorting them is several times faster than an argsort and
    # eliminates nearly all entries.
    short_hashes = (entries >> _ITEM_BITS).astype(np.uint32)
    sorted_hashes = np.sort(short_hashes)
    is_candidate = np.zeros(1 << 16, bool)
    is_candidate[sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] >> 16] = (
        True
    )
    indices = np.flatnonzero(is_candidate.take(short_hashes >> 16))
    indices = indices[np.argsort(entries[indices])]
    return (
        indices[duplicate_masks(entries[indices] >> _ITEM_BITS)[1]]
        if len(indices)
        else indices
    )


def _collect_bucket_members(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row for all unsplit buckets in a range and one row per shard of a split bucket.

    The unsplit row pairs ``items`` with their ``pivots``. A shard row stores its bucket's hash in
    ``name`` and the smallest of its ``items`` in ``pivot``.
    """
    for range_blocks in group_consecutive_rows("range", parcels):
        entries, bounds = from_binary(range_blocks["entries"], np.uint64)
        indices = _shared(entries)
        if not len(indices):
            continue
        entries = entries[indices]
        prefixes = range_blocks["run"].to_numpy().repeat(np.diff(bounds))[indices]
        items = prefixes << _ITEM_BITS | (entries & _ITEM_MASK).view(np.int64)
        hashes = (entries >> _ITEM_BITS).view(np.int64)
        bucket_bounds = run_bounds(hashes)
        starts = bucket_bounds[:-1]
        sizes = np.diff(bucket_bounds)
        is_split = np.logical_or.reduceat(duplicate_masks(entries)[0], starts).repeat(
            sizes
        )
        pivots = np.minimum.reduceat(items, starts).repeat(sizes)
        is_edge = ~is_split & (items != pivots)
        shard_starts = run_bounds(hashes[is_split])[:-1]
        edge_count = np.count_nonzero(is_edge)
        split_count = np.count_nonzero(is_split)
        row_bounds = np.concatenate(
            [[0], edge_count + shard_starts, [edge_count + split_count]]
        )
        is_unsplit_row = np.arange(len(shard_starts) + 1) == 0
        yield pa.record_batch(
            {
                "name": pa.array(
                    np.append(0, hashes[is_split][shard_starts]), mask=is_unsplit_row
                ),
                "pivot": pa.array(
                    np.append(0, pivots[is_split][shard_starts]), mask=is_unsplit_row
                ),
                "pivots": to_binary(
                    pivots[is_edge], np.minimum(row_bounds, edge_count)
                ),
                "items": to_binary(
                    np.append(items[is_edge], items[is_split]), row_bounds
                ),
            }
        )


def _route_pivot_edges(members: pa.RecordBatch) -> RoutedPairs:
    """Return ``(pivot, item)`` edges keyed by pivot, salting large buckets to reduce skew."""
    items, bounds = from_binary(members["items"], np.int64)
    is_split = (
        members["name"]
        .is_valid()
        .to_numpy(zero_copy_only=False)
        .repeat(np.diff(bounds))
    )
    pivots = members["pivot"].fill_null(0).to_numpy().repeat(np.diff(bounds))
    pivots[~is_split] = from_binary(members["pivots"], np.int64)[0]
    sizes = np.diff(run_bounds(pivots))
    is_large = is_split | (sizes >> _STAR_BITS > 0).repeat(sizes)
    return pivots + (items >> _STAR_BITS) * is_large, pivots, items


def _group_by_pivot(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group items by pivot in each range. ``kin`` lists those sharing many keys with the pivot."""
    for pivots, items, counts in count_pairs(parcels):
        bounds = run_bounds(pivots)
        strong_indices = np.flatnonzero(
            (counts >= _MIN_SHARED_KEYS) & (items != pivots)
        )
        yield pa.record_batch(
            {
                "pivot": pivots[bounds[:-1]],
                "items": to_lists(items, bounds),
                "kin": to_lists(
                    items[strong_indices], np.searchsorted(strong_indices, bounds)
                ),
            }
        )


def _route_group_members(stars: pa.RecordBatch) -> RoutedPairs:
    """Return ``(item, group ID)`` pairs for each pivot and its items, keyed by item."""
    group_ids = stars["hood"].to_numpy()
    sizes = stars["items"].value_lengths().to_numpy()
    items = np.append(stars["pivot"].to_numpy(), stars["items"].flatten().to_numpy())
    return items, items, np.append(group_ids, group_ids.repeat(sizes))


def _collect_groups_per_item(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for items, group_ids, _ in count_pairs(parcels):
        bounds = run_bounds(items)
        yield pa.record_batch(
            {"item": items[bounds[:-1]], "hoods": to_lists(group_ids, bounds)}
        )
