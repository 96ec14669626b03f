"""Tests for connected components against a reference union-find implementation."""

import random
from itertools import pairwise

import pytest

from rowgate.llm.components import connected_components
from tests.llm.corpus import to_multiset, components


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_handles_chains_hubs_self_loops_and_duplicate_edges(spark, links_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((5000, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)),
        *[(9000, 9000), (9001, 9002), (9002, 9001)],
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    edges_df = spark.createDataFrame([*edges, (7, None)], "a long, b long").repartition(
        8
    )
    components_df = connected_components(edges_df, links_per_task)
    assert to_multiset(components_df) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
