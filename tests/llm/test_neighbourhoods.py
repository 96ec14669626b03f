"""Test that items with matching signatures are bucketed across tasks for any number of ranges."""

from collections import defaultdict

import numpy as np
import pytest

from rowgate.llm.similarity import build_candidate_buckets


@pytest.mark.parametrize("expected", [0, 10**13])
def test_buckets_group_items_by_signature(spark, expected):
    def compute_signatures(batches):
        for batch in batches:
            items = batch["item"].to_numpy()
            yield batch["key"].to_numpy().view(np.uint64), items, np.ones(
                len(items), np.int32
            )

    hot_keys = [-1] * 2000
    paired_keys = [*range(1000)] * 2
    unique_keys = range(5000, 7000)
    rows = list(enumerate([*hot_keys, *paired_keys, *unique_keys], start=-100))
    df = spark.createDataFrame(rows, "item long, key long")
    items_by_key = defaultdict(list)
    items_by_bucket = defaultdict(list)
    for item, key in rows:
        items_by_key[key].append(item)
    for bucket_id, item in sorted(
        build_candidate_buckets(df, compute_signatures, expected).collect()
    ):
        items_by_bucket[bucket_id].append(item)
    assert sorted(items_by_bucket.values()) == sorted(
        items for items in items_by_key.values() if len(items) > 1
    )
