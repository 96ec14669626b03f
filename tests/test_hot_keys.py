"""Tests that operators that split hot keys match a plain window partitioned by key."""

import math
import random
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, zeroifnull

from rowgate.operators.groups import (
    max_aggregate,
    least,
    join_lookup,
    total,
    with_group_aggregates,
    deduplicate_within_batches,
)
from rowgate.operators.nesting import nest_children
from rowgate.operators.ordered import Ordered, exact_quantiles
from rowgate.sources.scratch import materialize
from tests.brute_force.tables import group_by_key
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def events():
    """Return rows skewed toward key 0, with runs both shorter and much longer than a slice."""
    rng = random.Random(1)
    hot_key_states = (
        [None] * 300 + [rng.choice([1, 2, None]) for _ in range(200)] + [1] * 400 + [2]
    )
    rows = [(0, step, state) for step, state in enumerate(hot_key_states)]
    return rows + [(1 + step % 40, step, rng.choice([1, 2])) for step in range(150)]


@pytest.fixture(scope="module")
def frame(spark, events):
    return spark.createDataFrame(events, "key int, step int, state int")


def test_hot_key_is_split_across_slices(frame):
    sizes = (
        Ordered.of(frame, ["key"], ["step"])
        .rows.groupBy("_rowgate_slice")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < frame.count() / 5


def test_scan_matches_window_aggregates_across_slices(frame):
    state = col("state")
    result_df = Ordered.of(frame, ["key"], ["step"]).scan(
        before={"sum": total(state), "max": max_aggregate(state)},
        after={"min": least(state)},
    )
    key_window = Window.partitionBy("key").orderBy("step")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = [
        zeroifnull(F.sum(state).over(preceding_window)),
        F.max(state).over(preceding_window),
        F.min(state).over(following_window),
    ]
    assert_same_rows(
        result_df.select("key", "step", "sum", "max", "min"),
        collect_rows(frame.select("key", "step", *expected_columns)),
    )


def test_runs_are_merged_across_slices(frame, events):
    expected = []
    for key, rows in group_by_key(events, lambda row: row[0]).items():
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        for run_number, run in enumerate(runs, 1):
            next_run_start = (
                {"step": runs[run_number][0][1]} if run_number < len(runs) else None
            )
            expected.append(
                (key, run[0][2], run[0][1], run_number, len(run), next_run_start)
            )
    assert_same_rows(Ordered.of(frame, ["key"], ["step"]).runs(["state"]), expected)


def test_exact_quantiles_handle_ties(frame, events):
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    expected = []
    for key, rows in group_by_key(events, lambda row: row[0]).items():
        values = sorted(step // 3 for _, step, _ in rows)
        expected.append(
            (key, *(values[math.ceil(len(values) * q) - 1] for q in quantiles.values()))
        )
    tied_df = frame.withColumn("value", floor(col("step") / 3))
    assert_same_rows(exact_quantiles(tied_df, ["key"], "value", **quantiles), expected)


def test_group_aggregates_are_added_to_every_row(frame):
    result_df = with_group_aggregates(
        frame, ["key"], "step", rows=total(lit(1)), top=max_aggregate(frame.step)
    )
    key_window = Window.partitionBy("key")
    expected_df = frame.select(
        "*", count("*").over(key_window), F.max("step").over(key_window)
    )
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize("broadcast_up_to", [0, 2**20])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, frame, events, broadcast_up_to
):
    lookup_df = materialize(
        spark.range(30).selectExpr("int(id) AS key", "id + 100 AS found")
    )
    joined_df = join_lookup(frame, lookup_df, ["key"], "step", broadcast_up_to)
    assert_same_rows(
        joined_df, [(*row, row[0] + 100 if row[0] < 30 else None) for row in events]
    )


def test_deduplicates_within_batches_before_shuffle(spark):
    skewed_df = spark.range(0, 4000, 1, 2).selectExpr("if(id % 1000 = 0, id, -1) AS id")
    remaining_ids = sorted(
        row.id for row in deduplicate_within_batches(skewed_df, "id").collect()
    )
    assert remaining_ids == [-1, -1, 0, 1000, 2000, 3000]


def test_nest_children_paginates_all_children_in_order(spark):
    parents_df = spark.createDataFrame(
        [(0, "hot"), (1, "small"), (2, "childless")], "key int, name string"
    )
    hot_key_df = spark.range(25_000).selectExpr("0", "int(id * 7919 % 25000)")
    other_df = spark.createDataFrame(
        [(1, 2), (1, 1), (3, 1), (None, 1)], "key int, step int"
    )
    nested_df = nest_children(
        parents_df, other_df.union(hot_key_df), "key", "steps", order=[col("step")]
    )
    steps = list(range(25_000))
    assert sorted(
        nested_df.select("name", "page", "pages", "steps.step").collect()
    ) == [
        ("childless", 0, 1, []),
        *(("hot", page, 3, steps[page * 10_000 :][:10_000]) for page in range(3)),
        ("small", 0, 1, [1, 2]),
    ]
