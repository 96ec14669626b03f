"""Referential integrity within a table: reject rows that reference a missing or rejected row.

A rejected row's ``wave`` is its distance to the nearest missing id. The shortest-path search uses
pointer jumping: an edge to a node with only one or two outgoing edges is replaced by shortcut edges
to that node's targets. A chain of n rows, one-way or bidirectional, therefore takes about log n
iterations instead of n.

Edges are ``(node, target, hops)`` rows, so long reference lists are never collected. A null target
represents any missing id. Once a node's wave is final, it is written once and leaves the loop.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from rowgate.functions.columns import alias_columns, struct_of
from rowgate.sources.scratch import LoopState, materialize, new_scratch_path


def cascade(rows: DataFrame, id_column: str, references_column: str) -> DataFrame:
    """Return each row's 1-based rejection ``wave`` and the smallest id that it is ``blocked_by``.

    Both are null for rows that are not rejected. Cycles alone do not cause rejection.

    Args:
        id_column: name of a unique, non-null id column.
        references_column: name of an array column of the ids that each row references.
    """
    nodes = materialize(
        rows.select(*alias_columns(node=col(id_column), targets=col(references_column)))
    )
    edges = nodes.select("node", explode("targets").alias("target"))
    resolved = edges.join(
        nodes.select("node", "node").toDF("target", "found"), "target", "left"
    )
    rejected = _compute_waves(
        resolved.select(
            "node", *alias_columns(target=col("found"), hops=lit(1).cast("long"))
        )
    )

    target_waves = (
        nodes.select("node").join(rejected, "node", "left").fillna(-1, ["wave"])
    )
    blockers = (
        edges.join(rejected, "node")
        .join(target_waves.toDF("target", "fell"), "target", "left")
        .where(zeroifnull("fell") == col("wave") - 1)
        .groupBy("node", "wave")
        .agg(F.min("target").alias("blocked_by"))
    )
    return nodes.join(blockers, "node", "left").select(
        col("node").alias(id_column), "wave", "blocked_by"
    )


def _compute_waves(links: DataFrame) -> DataFrame:
    """Return ``(node, wave)`` for every node that can reach a null target."""
    scratch_path = new_scratch_path(links.sparkSession)
    link_state = LoopState()
    node_state = LoopState()
    links = link_state.save(_keep_shortest_edges(links.withColumn("is_new", lit(True))))
    for iteration in count(1):
        # Invariant: every path of up to `iteration` hops has been explored.
        nodes = node_state.save(_summaries(links, certain_up_to=iteration + 1))
        converged = nodes.where("improved").count() == 0
        newly_settled = (
            nodes.where(col("is_settled") | lit(converged))
            .select("node", "wave")
            .dropna()
        )
        newly_settled.write.mode("append").parquet(scratch_path)
        settled = links.sparkSession.read.schema(newly_settled.schema).parquet(
            scratch_path
        )
        if converged:
            return settled
        links = link_state.save(
            _keep_shortest_edges(
                _relax_edges(links, nodes.where("NOT is_settled"), settled)
            )
        )


def _summaries(links: DataFrame, certain_up_to: int) -> DataFrame:
    """Return each node's lowest ``wave`` so far, its ``degree``, and up to two of its edges."""
    is_terminal = isnull("target")
    edge = when(~is_terminal, struct("target", "hops"))
    summaries = links.groupBy("node").agg(
        F.min(when(is_terminal, col("hops"))).alias("wave"),
        F.count("target").alias("degree"),
        array(F.min(edge), F.max(edge)).alias("links"),
        bool_or(is_terminal & col("is_new")).alias("improved"),
    )
    is_final = coalesce(col("wave") <= certain_up_to, lit(False))
    return summaries.withColumn("is_settled", is_final | (col("degree") == 0))


def _relax_edges(
    links: DataFrame, unsettled: DataFrame, settled: DataFrame
) -> DataFrame:
    """Run one iteration: propagate each target's distance, then shortcut, keep or drop the edge."""
    nodes = unsettled.unionByName(settled, allowMissingColumns=True)
    targets = nodes.select(
        *alias_columns(target=col("node"), next=struct("wave", "degree", "links"))
    )
    hops, next_ = col("hops"), col("next")
    unchanged = array(struct("target", "hops"))
    terminal_edge = struct_of(target=lit(None), hops=try_add(hops, next_["wave"]))
    # In a cycle, the hop count keeps doubling until it overflows to null and the edge is dropped.
    shortcuts = transform(
        next_["links"], lambda edge: edge.withField("hops", try_add(hops, edge.hops))
    )
    # Only nodes with at most two edges may gain edges, which keeps the graph sparse.
    can_shortcut = (next_["degree"] == 1) | (
        (next_["degree"] == 2) & (col("degree") <= 2)
    )
    next_edges = (
        when(isnull(next_["degree"]), array())
        .when(can_shortcut, shortcuts)
        .otherwise(unchanged)
    )
    joined = links.join(unsettled.select("node", "degree"), "node").join(
        targets, "target"
    )
    candidates = joined.select(
        "node", inline(concat(array(terminal_edge), next_edges)), lit(True)
    )
    previous_best = unsettled.select("node", lit(None), "wave", lit(False))
    return candidates.union(previous_best).toDF("node", "target", "hops", "is_new")


def _keep_shortest_edges(links: DataFrame) -> DataFrame:
    """Keep the shortest edge per node and target. Set ``is_new`` if no old edge is as short."""
    valid_edges = links.where(
        isnotnull("hops") & ~col("node").eqNullSafe(col("target"))
    )
    previous_hops = F.min(when(~col("is_new"), col("hops")))
    shortest = alias_columns(
        hops=F.min("hops"), is_new=~F.min("hops").eqNullSafe(previous_hops)
    )
    return valid_edges.groupBy("node", "target").agg(*shortest)
