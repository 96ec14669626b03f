"""Test cascading removal and variable expansion on long chains, cycles and random graphs."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import array, col, lit, sequence, when

from rowgate.operators import cascade, expansion
from rowgate.sources.scratch import LoopState
from tests.brute_force.people import compute_cascade_removals
from tests.brute_force.settings import expand_references
from tests.compare import assert_same_rows


def spy_on_loop_passes():
    return patch.object(LoopState, "save", autospec=True, side_effect=LoopState.save)


def check_cascade(spark, graph):
    """Assert that the cascade matches the reference implementation and return the pass count."""
    df = spark.createDataFrame(list(graph.items()), "id bigint, friends array<bigint>")
    removed = compute_cascade_removals(graph)
    with patch.object(
        cascade, "_summaries", side_effect=cascade._summaries
    ) as pass_spy:
        result_df = cascade.cascade(df, "id", "friends")
    assert_same_rows(
        result_df, [(node, *removed.get(node, (None, None))) for node in graph]
    )
    return pass_spy.call_count


def check_expansion(spark, *entities):
    """Assert that the expansion matches the reference implementation and return the pass count."""
    rows = [
        (entity_id, *item)
        for entity_id, variables in enumerate(entities)
        for item in variables.items()
    ]
    df = spark.createDataFrame(rows, "entity int, var_name string, var_value string")
    with spy_on_loop_passes() as pass_spy:
        result_df = expansion.expand_variables(df, "entity")
    assert_same_rows(
        result_df,
        [
            (entity_id, *row)
            for entity_id, variables in enumerate(entities)
            for row in expand_references(variables)
        ],
    )
    return pass_spy.call_count


def test_cascade_removes_long_chain_in_few_passes(spark):
    assert (
        check_cascade(spark, {node: [node + 1, -1] for node in range(1000)} | {-1: []})
        < 16
    )


def test_cascade_removes_long_bidirectional_chain_in_few_passes(spark):
    assert (
        check_cascade(spark, {node: [node - 1, node + 1] for node in range(1000)}) < 16
    )


def test_cascade_handles_high_fan_out(spark):
    friends = when(col("id") == 0, sequence(lit(1), lit(200_000))).otherwise(
        when(col("id") % 50_000 == 0, array(lit(-1))).otherwise(array(lit(0)))
    )
    result_df = cascade.cascade(
        spark.range(200_001).withColumn("friends", friends), "id", "friends"
    )
    counts_df = result_df.groupBy("wave", "blocked_by").count()
    assert_same_rows(counts_df, [(1, -1, 4), (2, 50_000, 1), (3, 0, 199_996)])


def test_cascade_keeps_cycles_and_removes_dangling_chain_referencing_them(spark):
    chain = {node: [node + 1, 200] for node in range(70)}
    cycle = {200 + step: [200 + (step + 1) % 6] for step in range(6)}
    check_cascade(spark, chain | cycle | {500: [500]})


@pytest.mark.parametrize("seed", range(2))
def test_cascade_matches_reference_on_random_graphs(spark, seed):
    rng = random.Random(seed)
    graph = {
        node: [
            node + rng.randint(-4, 7)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
        ]
        for node in range(3000)
        if rng.random() < 0.98
    }
    check_cascade(spark, graph)


def test_long_chains_expand_in_few_passes(spark):
    chain = {f"v{step}": f"<${{V{step + 1}}}|${{plain}}>" for step in range(500)} | {
        "plain": "p"
    }
    cycle = {f"v{step}": f"x${{v{(step + 1) % 96}}}" for step in range(96)} | {
        "in": "${v7}${no}"
    }
    assert check_expansion(spark, chain | {"v500": "end"}, chain, cycle) < 16


def test_expanded_values_are_not_rescanned(spark):
    variables = {
        "dollar": "$",
        "a": "${dollar}{b}",
        "b": "no",
        "c": "${A} $b ${9} \\1 $0",
    }
    check_expansion(spark, variables)
    assert ("c", "resolved", "${b} $b ${9} \\1 $0", 2) in expand_references(variables)


def test_unresolved_references_do_not_expand_exponentially(spark):
    check_expansion(spark, {f"v{n}": f"${{v{n + 1}}}-${{v{n + 1}}}" for n in range(40)})


def test_expansion_matches_reference_on_random_graphs(spark):
    rng = random.Random(0)

    def make_value(index):
        num_references = rng.choice([0, 1, 1, 1, 2, 3])
        return f"{index}" + "".join(
            f"(${{v{index + rng.randint(-1, 9)}}})" for _ in range(num_references)
        )

    entities = [
        {f"v{n}": make_value(n) if n < 30 else "." for n in range(38)}
        for _ in range(150)
    ]
    check_expansion(spark, *entities)
