"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.operators.lookup import lookup
from kinfold.sources.workspace import materialize, release

# Approximate number of edges that a task processes in one local union-find pass.
CHUNK_EDGES = 100_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of the two-column ``edge_list`` to ``component``, a representative node of its component.

    Nodes with only self-loops or edges to null are omitted. In each iteration, every node gets a pseudorandom
    priority and merges into the locally reachable node with the smallest value. The graph shrinks geometrically,
    so even a long chain takes a logarithmic number of iterations, and the total work is linear.
    """
    edges = _canonicalize_edges(edge_list)
    merge_history = []
    while (num_edges := edges.count()) > CHUNK_EDGES:
        merge_history.append(
            _choose_merge_targets(
                edges.coalesce(math.ceil(num_edges / CHUNK_EDGES)), len(merge_history)
            )
        )
        edges, stale_df = _contract_edges(edges, merge_history[-1]), edges
        release(stale_df)

    # The remaining edges fit in one chunk, so a single local pass resolves every component.
    components = _choose_merge_targets(edges.coalesce(1), len(merge_history))
    release(edges)
    for merges in reversed(merge_history):
        components, stale_df = _resolve_merge_targets(merges, components), components
        release(merges, stale_df)
    return components.select("node", F.col("target").alias("component"))


def connected_components_by_min_node(edge_list: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but use the smallest node of each ``component`` as its id."""
    components = connected_components(edge_list)
    min_nodes = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    with_min_node = lookup(
        components, min_nodes, ["component"], "size", spread_by="node"
    )
    return with_min_node.select("node", F.col("smallest").alias("component"))


def union_roots(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union ``pairs``, of shape (2, edges), in place. ``roots`` maps each index to the smallest index in its set."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the ``target`` it merges into."""
    node_type = edges.schema["a"].dataType.simpleString()
    with_priorities = edges.withColumns(
        {f"lot_{endpoint}": F.xxhash64(endpoint, F.lit(iteration)) for endpoint in "ab"}
    )
    candidates = with_priorities.mapInPandas(
        _propose_local_targets,
        f"node {node_type}, degree bigint, target {node_type}, lot bigint",
    )
    best_target = F.min(F.struct("lot", "target")).target.alias("target")
    return materialize(
        candidates.groupBy("node").agg(best_target, F.sum("degree").alias("degree")),
        "merges",
    )


def _propose_local_targets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each node, find the connected node with the smallest priority (``lot``) in its chunk, without a shuffle."""
    for edges in _coalesce_batches(batches):
        endpoints = pd.DataFrame(
            {
                "node": pd.concat([edges.a, edges.b]),
                "lot": pd.concat([edges.lot_a, edges.lot_b]),
            }
        )
        nodes = endpoints.groupby(["lot", "node"]).size().reset_index(name="degree")
        roots = np.arange(len(nodes))
        union_roots(
            roots, pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
        )
        yield nodes.assign(
            target=nodes.node.to_numpy()[roots], lot=nodes.lot.to_numpy()[roots]
        )


def _coalesce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_EDGES:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        node_mapping = merges.toDF(endpoint, f"new_{endpoint}", f"degree_{endpoint}")
        edges = lookup(
            edges,
            node_mapping,
            [endpoint],
            f"degree_{endpoint}",
            spread_by=other_endpoint,
        )
    return _canonicalize_edges(edges.select("new_a", "new_b"))


def _resolve_merge_targets(merges: DataFrame, later_merges: DataFrame) -> DataFrame:
    """Map each node in ``merges`` to its final target by resolving its current target through ``later_merges``."""
    final_targets = later_merges.select("node", "target").toDF("target", "final")
    targets = merges.groupBy("target").count().join(final_targets, "target", "left")
    resolved = lookup(merges, targets, ["target"], "count", spread_by="node")
    return materialize(
        resolved.select("node", F.coalesce("final", "target").alias("target")),
        "components",
    )


def _canonicalize_edges(edge_list: DataFrame) -> DataFrame:
    valid_edges = edge_list.toDF("a", "b").where(F.col("a") != F.col("b"))
    canonical_edges = valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "edges")
