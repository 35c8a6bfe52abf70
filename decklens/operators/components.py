"""Distributed connected components using randomised contraction (Bögeholz et al., 2020)."""

from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.operators.joins import Lookup
from decklens.operators.scratch import scratch_table
from decklens.schemas import Batches

BATCHES_PER_BLOCK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for the nodes in a `node, other` edge list, ignoring self-loops.

    Each component is labelled by one of its nodes. Each iteration assigns every node a leader, the node with the
    lowest hash that it is known to be connected to, and contracts the graph onto those leaders. This removes a constant
    fraction of the nodes regardless of topology, so even a long chain converges in O(log n) iterations.
    """
    leader_lookups: list[Lookup] = []
    for seed in count():
        canonical_edges = edges.select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        edges = scratch_table(
            canonical_edges.where(F.col("node") != F.col("other")).distinct()
        )
        if edges.isEmpty():
            break
        leader_lookups.append(Lookup(_select_leaders(edges, seed), "node"))
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, leader_lookups[-1]), leader_lookups[-1]
        )

    components = leader_lookups.pop().frame if leader_lookups else edges
    for leaders in reversed(leader_lookups):
        joined = Lookup(components.toDF("leader", "component"), "leader").join(
            leaders.frame, "left"
        )
        components = joined.select("node", F.coalesce("component", "leader"))
    return components.toDF("node", "component")


def find_local_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, computed locally within a task.

    Nodes are indexed from 0, and each column of `edges` is one edge.
    """
    parent = np.arange(num_nodes)
    while np.diff(roots := parent[edges], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column).alias(f"{column}_rank")

    ranked_edges = edges.select("node", "other", hash_node("node"), hash_node("other"))
    candidates = ranked_edges.mapInArrow(
        _find_block_leaders, edges.toDF("node", "leader").schema
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_and_reverse_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    return leaders.join(edges).select(
        F.col("other").alias("node"), F.col("leader").alias("other")
    )


def _find_block_leaders(batches: Batches) -> Batches:
    """Map each node in a block of edges to the lowest-ranked node connected to it within that block."""
    while block := list(islice(batches, BATCHES_PER_BLOCK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "other") for batch in block]
        )
        ranks = np.concatenate(
            [batch[f"{column}_rank"] for column in ("node", "other") for batch in block]
        )
        nodes = endpoints.take(np.argsort(ranks)).unique()
        roots = find_local_roots(
            pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "leader": nodes.take(roots)})
