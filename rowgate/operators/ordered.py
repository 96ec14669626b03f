"""Skew-resistant running aggregates, consecutive runs and exact quantiles.

A window partitioned by key shuffles all rows of a key to one task. Here rows are first range
partitioned by (key, order) into *slices* of similar size, so a hot key spans many slices and tied
timestamps are split too. Windows are evaluated within a slice. Slices exchange only one aggregate
row each, and only for keys that cross a slice boundary.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    nullif,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from rowgate.functions.columns import alias_columns, struct_of
from rowgate.operators.groups import PartialAggregate, total
from rowgate.sources.scratch import materialize

_SLICE = "_rowgate_slice"
_CARRIED = "_rowgate_carried"


@dataclass(frozen=True)
class Ordered:
    """Range-partitioned rows whose ``keys`` and ``order`` columns form a unique, non-null key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordered":
        """Range partition rows into slices, materialized so task retries see the same bounds."""
        partitioned = rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order)

    def with_rows(self, rows: DataFrame) -> "Ordered":
        """Reuse the existing slices for a filtered or extended copy of :attr:`rows`."""
        return replace(self, rows=rows)

    def scan(
        self,
        before: Mapping[str, PartialAggregate] | None = None,
        after: Mapping[str, PartialAggregate] | None = None,
    ) -> DataFrame:
        """Add per-key running aggregates over the rows strictly before and after each row."""
        aggregates = [(name, agg, False) for name, agg in (before or {}).items()]
        aggregates += [(name, agg, True) for name, agg in (after or {}).items()]
        slice_keys = [*self.keys, _SLICE]

        partials = self.rows.groupBy(*slice_keys).agg(
            *(agg.aggregate(agg.column).alias(name) for name, agg, _ in aggregates)
        )
        from_other_slices = {
            name: agg.aggregate(col(name)).over(
                _preceding_window(self.keys, [_SLICE], descending)
            )
            for name, agg, descending in aggregates
        }
        slice_count = F.count("*").over(Window.partitionBy(*self.keys))
        carryover = partials.select(
            *slice_keys,
            when(slice_count > 1, struct_of(**from_other_slices)).alias(_CARRIED),
        ).where(col(_CARRIED).isNotNull())

        running_aggregates = {
            name: agg.combine(
                agg.aggregate(agg.column).over(
                    _preceding_window(slice_keys, self.order, descending)
                ),
                col(_CARRIED)[name],
            )
            for name, agg, descending in aggregates
        }
        # Broadcast at most two rows per slice: only its first and last key can cross a boundary.
        joined = self.rows.join(broadcast(carryover), slice_keys, "left")
        return joined.withColumns(running_aggregates).drop(_CARRIED)

    def runs(self, state_columns: Sequence[str]) -> DataFrame:
        """Collapse each key's consecutive rows with equal ``state_columns`` (gaps and islands).

        Each run yields one row with the keys, the state, the order columns of its first row, a
        1-based ``run_no``, ``run_length``, and ``next``: the next row's order columns, or null.
        """
        slice_keys = [*self.keys, _SLICE]
        local_runs = materialize(self._runs_per_slice(state_columns))
        start = col("start")
        following = col("following")

        def add_row_offset(row: Column) -> Column:
            return row.withField("number", row["number"] + col("rows_before"))

        # Represent each slice by its first run, which can only extend the prior slice's last run.
        earlier, later = (
            _preceding_window(self.keys, [_SLICE], descending)
            for descending in (False, True)
        )
        continues_run = col("state").eqNullSafe(last("last_state").over(earlier))
        first_start = add_row_offset(
            when(col("continues") == 1, following).otherwise(start)
        )
        key_window = Window.partitionBy(*self.keys)
        boundaries = (
            local_runs.where(col("run_no") == 1)
            .withColumn("continues", continues_run.cast("int"))
            .withColumn("rows_before", zeroifnull(F.sum("rows").over(earlier)))
            .select(
                *slice_keys,
                "continues",
                "rows_before",
                F.sum(col("runs") - col("continues"))
                .over(earlier)
                .alias("runs_before"),
                F.min(first_start).over(later).alias("later_start"),
                nullif(F.sum("rows").over(key_window), "rows").alias("all_rows"),
            )
            .where(isnotnull("all_rows"))
        )
        # Broadcast at most two rows per slice: only its first and last key can cross a boundary.
        joined = local_runs.join(broadcast(boundaries), slice_keys, "left")
        joined = joined.fillna(0, ["continues", "rows_before", "runs_before"])
        next_start = coalesce(add_row_offset(following), "later_start")
        end = coalesce(next_start["number"], coalesce("all_rows", "rows") + 1)
        return joined.where(col("run_no") > col("continues")).select(
            *self.keys,
            "state.*",
            "start.place.*",
            *alias_columns(
                run_no=col("runs_before") + col("run_no") - col("continues"),
                run_length=end - add_row_offset(start)["number"],
                next=next_start["place"],
            ),
        )

    def _runs_per_slice(self, state_columns: Sequence[str]) -> DataFrame:
        """Return each key's runs within each slice, with the totals for that key and slice."""
        slice_keys = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_keys).orderBy("place")
        unbounded_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows = self.rows.select(
            *slice_keys,
            *alias_columns(place=struct(*self.order), state=struct(*state_columns)),
        )
        flagged = rows.withColumns(
            {
                "is_start": ~col("state").eqNullSafe(lag("state").over(slice_window)),
                "start": struct_of(
                    number=row_number().over(slice_window), place=col("place")
                ),
                "rows": F.count("*").over(unbounded_window),
            }
        )
        run_columns = {
            "run_no": row_number().over(slice_window),
            "following": lead("start").over(slice_window),
            "runs": F.count("*").over(unbounded_window),
            "last_state": last("state").over(unbounded_window),
        }
        return (
            flagged.where("is_start").withColumns(run_columns).drop("is_start", "place")
        )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **probabilities: Fraction
) -> DataFrame:
    """Return one column per probability ``p``: each key's value at 1-based rank ``ceil(p * n)``.

    Equal values are counted first, so only distinct values are sorted.
    """
    value_counts = rows.where(col(value).isNotNull()).groupBy(*keys, value).count()
    count = col("count")
    ranked = Ordered.of(value_counts, keys, [value]).scan(
        before={"below": total(count)}, after={"above": total(count)}
    )
    cumulative_count = col("below") + count
    total_count = cumulative_count + col("above")
    quantiles = {
        name: F.min(
            when(
                cumulative_count * p.denominator >= total_count * p.numerator,
                col(value),
            )
        )
        for name, p in probabilities.items()
    }
    return ranked.groupBy(*keys).agg(*alias_columns(**quantiles))


def _preceding_window(
    keys: Sequence[str], order: Sequence[str], descending: bool
) -> WindowSpec:
    # Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time, so reverse the order instead.
    columns = [desc(name) if descending else asc(name) for name in order]
    return (
        Window.partitionBy(*keys)
        .orderBy(*columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
