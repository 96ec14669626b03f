"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from rowgate.sources.scratch import LoopState

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` rows for ``edges``, an edge list with two integer columns.

    Each component is identified by its smallest node, which has no row of its own. In each
    iteration, tasks first contract their local edges into stars. If the graph is not yet a forest
    of stars, the large-star and small-star steps of Kiveris et al. (2014) follow, so a chain takes
    about log n iterations at worst. Every step is checkpointed to shared storage. No step collects
    a node's neighbours: minima use partial aggregation, and adaptive query execution splits skewed
    joins on high-degree nodes.
    """
    graph_state, min_state = LoopState(), LoopState()
    graph = graph_state.save(edges.toDF("node", "component").dropna())
    while True:
        coalesced = graph.coalesce(graph.count() // edges_per_task + 1)
        contract = partial(_contract_edges, edges_per_task)
        graph = graph_state.save(
            coalesced.mapInArrow(contract, "node long, component long")
        )
        if _is_forest_of_stars(graph):
            return graph
        # Large-star: redirect each node's incoming edges to its smallest neighbour.
        min_neighbours = min_state.save(_get_min_neighbours(graph)).withColumnRenamed(
            "node", "component"
        )
        target = coalesce("smallest", "component").alias("component")
        graph = graph_state.save(
            graph.join(min_neighbours, "component", "left").select("node", target)
        )
        # Small-star: connect each node and its out-neighbours to the smallest of those neighbours.
        joined = graph.join(min_state.save(_get_min_neighbours(graph)), "node")
        endpoints = explode(array("node", "component"))
        graph = graph_state.save(
            joined.select(endpoints, "smallest").toDF("node", "component").distinct()
        )


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars, buffering about ``limit`` edges at a time."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges.astype(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[roots][is_leaf]})


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edges."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.where((col("points") == 1) & (col("links") > 1)).count() == 0
