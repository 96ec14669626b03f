"""Tests that candidate groups cover all pairs sharing a key and merge only for near-duplicates."""

import random
from collections import defaultdict

import numpy as np
import pytest

from rowgate.llm.buckets import find_candidate_groups
from rowgate.llm.documents import join_stored


def collect_neighborhoods(spark, rows, expected=0):
    """Collect candidate groups for ``(item, key)`` rows.

    Asserts that every bucket with multiple items is fully contained in some group.
    """

    def make_key_fn(parity):
        def extract_keys(batch):
            keys = batch["key"].to_numpy().view(np.uint64)
            return keys[keys % 2 == parity], np.flatnonzero(keys % 2 == parity)

        return extract_keys

    df = spark.createDataFrame(rows, "item long, key long")
    buckets = defaultdict(set)
    groups = defaultdict(set)
    for item, key in rows:
        buckets[key].add(item)
    for group_id, item in find_candidate_groups(
        df, [make_key_fn(0), make_key_fn(1)], expected
    ).collect():
        groups[group_id].add(item)
    for bucket in buckets.values():
        assert len(bucket) == 1 or any(bucket <= group for group in groups.values())
    return list(groups.values())


@pytest.mark.parametrize("stride, expected", [(1, 0), (300, 10**13), (2**33, 0)])
def test_groups_hot_keys_and_distant_ids_and_excludes_singletons(
    spark, stride, expected
):
    keys = [*[-1] * 2000, *[*range(500)] * 2, *range(5000, 7000), -1]
    rows = [(stride * item, key) for item, key in enumerate(keys, start=-100)]
    assert sorted(map(len, collect_neighborhoods(spark, rows, expected))) == [
        2
    ] * 500 + [2001]


def test_single_shared_keys_do_not_merge_groups_transitively(spark):
    star_rows = [(item, hub) for hub in range(1, 31) for item in (0, hub)]
    cluster_rows = [
        (item, -hub)
        for hub in range(1, 31)
        for item in (hub, *range(50 * hub, 50 * hub + 30))
    ]
    assert max(map(len, collect_neighborhoods(spark, star_rows + cluster_rows))) == 31


def test_near_duplicates_are_not_replicated_across_groups(spark):
    rng = random.Random(0)
    rows = [
        (item, key) for item in range(300) for key in range(90) if rng.random() < 0.6
    ]
    assert sum(map(len, collect_neighborhoods(spark, rows))) == 300


def test_joins_do_not_fan_out_on_near_duplicate_keys(spark, monkeypatch):
    join_row_counts = []

    def join_and_count(*args):
        join_row_counts.append(join_stored(*args).count())
        return join_stored(*args)

    monkeypatch.setattr("rowgate.llm.buckets.join_stored", join_and_count)
    rows = [(item, key) for item in range(3000) for key in range(12)]
    assert collect_neighborhoods(spark, rows) == [set(range(3000))]
    assert 0 < max(join_row_counts) < 3000
