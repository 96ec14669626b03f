"""Test that batched comparison finds the same edges as pair-by-pair comparison, with less work."""

import random
from functools import partial
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rowgate.llm.edit_distance import (
    EditDistancePrefilter,
    edit_distance,
    pairs_within_edit_distance,
)
from rowgate.llm.sieved_tiles import sieved_forests
from rowgate.llm.similarity import find_components_with
from tests.llm.corpus import components, generate_text


@pytest.mark.parametrize(
    "alphabet", ["ab", "aAbé @", [*map(chr, range(0x4E00, 0x6200))]]
)
def test_distances_are_exact_and_prefilter_keeps_pairs_at_threshold(alphabet):
    rng, texts = random.Random(0), []
    for size in [0, 1, 7, 40, 63, 64, 65, 127, 128, 129, 300, 900] * 40 + [2000]:
        text = rng.choices(alphabet, k=size)
        texts.append("".join(text))
        # Apply random edits to create a synthetic near-duplicate.
        for _ in range(rng.randrange(size // 4 + 2)):
            position = rng.randint(0, len(text))
            num_inserted = rng.choice([0, 1] * 20 + [70])
            text[position : position + rng.randrange(3)] = rng.choices(
                alphabet, k=num_inserted
            )
        texts.append("".join(text))
    left = np.arange(len(texts))
    right = left ^ 1
    distances = np.array(
        [edit_distance(texts[i], texts[j]) for i, j in zip(left, right)]
    )
    assert pairs_within_edit_distance(texts, left, right, 2 * distances + 60).all()
    assert pairs_within_edit_distance(texts, left, right, distances).all()
    assert not pairs_within_edit_distance(texts, left, right, distances - 1).any()
    assert len(EditDistancePrefilter(texts, distances)(left, right)[0]) == len(left)


def test_prefilter_prunes_lines_sharing_only_a_phrase():
    lines = [
        f"{generate_text(n, 3)} read more about {generate_text(-n - 1, 3)}"
        for n in range(300)
    ]
    left, right = np.triu_indices(len(lines), 1)
    prefilter = EditDistancePrefilter(
        lines, np.array([len(line) // 5 for line in lines])
    )
    assert len(prefilter(left, right)[0]) < len(left) // 1000


def find_linked_groups(tiles, values):
    """Link rows whose values differ by at most 1; return the components and verified pair count."""
    verified_counts = []

    def make_matcher(rows):
        def verify(left, right):
            verified_counts.append(len(left))
            return (
                abs(rows["value"].to_numpy()[left] - rows["value"].to_numpy()[right])
                <= 1
            )

        return SimpleNamespace(sieve=lambda left, right: (left, right), confirm=verify)

    items = range(len(tiles))
    table = pa.table(
        dict(tile=tiles, item=items, value=values, text=["x" * 2000] * len(tiles))
    )
    forests = sieved_forests(make_matcher, iter(table.to_batches(97)))
    edges = [
        (row["node"], row["component"])
        for batch in forests
        for row in batch.to_pylist()
    ]
    return components(items, edges), sum(verified_counts)


def test_tiles_spanning_batches_preserve_components_without_cross_tile_edges():
    rng = random.Random(0)
    tiles = [
        tile
        for tile, size in enumerate([1, 2, 5, 30, 90] * 8 + [700])
        for _ in range(size)
    ]
    values = [rng.randrange(2 * tiles.count(tile)) for tile in tiles]
    pairs = combinations(range(len(tiles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if tiles[a] == tiles[b] and abs(values[a] - values[b]) <= 1
    ]
    assert find_linked_groups(tiles, values)[0] == components(range(len(tiles)), edges)


def test_comparisons_scale_linearly_with_duplicates():
    groups, num_verified = find_linked_groups([0] * 2001, [9] + [0] * 2000)
    assert len(set(groups.values())) == 2 and num_verified < 4 * 2000


def screened(texts, max_distances):
    indices = np.arange(len(texts))
    pair_batches = EditDistancePrefilter(texts, np.array(max_distances)).among(
        indices, indices + 1
    )
    return {
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    }


@pytest.mark.parametrize("alphabet", ["a", "ab ", "abcdefghijklmnopqrstuvwxyzé中 "])
def test_block_prefilter_keeps_pairs_at_threshold(alphabet):
    rng = random.Random(0)
    texts = []
    max_distances = []
    for size in [0, 1, 2, 7, 40, 64, 128, 253, 254, 255, 256, 700] * 25:
        text = rng.choices(alphabet, k=size)
        texts.append("".join(text))
        # Apply random edits to create a synthetic near-duplicate.
        for _ in range(rng.randrange(size // 8 + 2)):
            position = rng.randint(0, len(text))
            text[position : position + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        texts.append("".join(text))
        max_distances += [edit_distance(*texts[-2:])] * 2
    assert screened(texts, max_distances) >= {
        (i, i + 1) for i in range(0, len(texts), 2)
    }


def test_block_prefilter_prunes_most_pairs_sharing_only_a_word():
    lines = [
        f"{generate_text(n, 4)} the {generate_text(-n - 1, 4)}" for n in range(600)
    ]
    assert (
        len(screened(lines, [len(line) // 5 for line in lines])) < 600 * 599 // 2 // 5
    )


def test_pairs_in_multi_tile_bucket_are_compared_about_once(spark):
    num_items = 3000
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(rows):
        values = rows["value"].to_numpy()

        def prefilter(left, right):
            comparisons.add(len(left))
            is_equal = values[left] == values[right]
            return left[is_equal], right[is_equal]

        return SimpleNamespace(
            sieve=prefilter, confirm=lambda left, _: np.ones(len(left), bool)
        )

    members_df = spark.range(num_items).selectExpr(
        "0L hood", "id item", "'' text", "id div 2 value"
    )
    components_df = find_components_with(
        members_df, partial(sieved_forests, make_matcher), 2**18
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (n + 1, n) for n in range(0, num_items, 2)
    ]
    assert comparisons.value < 1.3 * num_items * (num_items - 1) / 2
