"""Skew-resistant per-key operations that stay distributed even if one key has most of the rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from rowgate.sources.folders import file_bytes

_SALT = "_rowgate_salt"
_SALT_BUCKETS = 4096
_LOOKUP_REPLICAS = 64


@dataclass(frozen=True)
class PartialAggregate:
    """A column aggregate that can be computed by merging partial results. Nulls are ignored."""

    column: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(column: Column) -> PartialAggregate:
    """Return a partial aggregate for the sum of a column."""
    return PartialAggregate(column, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def max_aggregate(column: Column) -> PartialAggregate:
    """Return a partial aggregate for the maximum of a column."""
    return PartialAggregate(column, F.max, greatest)


def least(column: Column) -> PartialAggregate:
    """Return a partial aggregate for the minimum of a column."""
    return PartialAggregate(column, F.min, F.least)


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``. Each task shuffles only one candidate per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("winner")
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "winner.*")
        .select(*rows.columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_column``.

    Spark pushes a row number filter down as a limit before the shuffle, as long as ``n`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    /,
    salt_by: str,
    **aggregates: PartialAggregate,
) -> DataFrame:
    """Add group aggregates to every row, like a window but without shuffling a group to one task.

    Each group is salted with a hash of ``salt_by``. Only partial aggregates are merged in one task,
    then joined back on the salted key. ``rows`` is read twice, and its keys must not be null.
    """
    salted = rows.withColumn(_SALT, pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)))
    partials = salted.groupBy(*keys, _SALT).agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {
            name: agg.aggregate(col(name)).over(group_window)
            for name, agg in aggregates.items()
        }
    )
    return salted.join(merged, [*keys, _SALT]).drop(_SALT)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    broadcast_threshold: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Left-join a much smaller file-backed lookup table that has at most one row per key.

    The table is broadcast if its files total at most ``broadcast_threshold`` bytes. Otherwise it is
    replicated for a salted join, where a hash of ``salt_by`` spreads each key over many tasks.
    """
    if file_bytes(lookup, broadcast_threshold) is not None:
        return rows.join(broadcast(lookup), list(keys), "left")
    salted = rows.withColumn(_SALT, pmod(F.hash(salt_by), lit(_LOOKUP_REPLICAS)))
    replicated = lookup.withColumn(
        _SALT, explode(sequence(lit(0), lit(_LOOKUP_REPLICAS - 1)))
    )
    return salted.join(replicated, [*keys, _SALT], "left").drop(_SALT)


def deduplicate_within_batches(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id within each Arrow batch, without a shuffle.

    Spark deduplicates a stream only after the shuffle, so all copies of a heavily duplicated row
    would go to a single task. Deduplicating map-side first reduces that skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indexes = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indexes)

    return rows.mapInArrow(deduplicate, rows.schema)
