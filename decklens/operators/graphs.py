"""PageRank and community detection on a weighted graph of catalogue items.

Edges stay on the executors. Each iteration sends one value per node to the executors and collects one row per node.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.functions.lists import collection_literal
from decklens.operators.parameters import collect_parameters, lookup_values
from decklens.operators.scratch import checkpoint


@dataclass(frozen=True)
class Graph:
    """A weighted directed graph.

    `nodes` holds `node, weight_in, weight_out`, sorted by node in code point order. `edges` references nodes by row index.
    """

    nodes: pd.DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from directed `source, target, weight` edges, which must not contain self-loops."""
        edges = checkpoint(edges)
        endpoints = edges.select(
            "weight",
            F.posexplode(F.array("source", "target")).alias("incoming", "node"),
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum(F.col("weight") * F.col("incoming")).alias("weight_in"),
            F.sum(F.col("weight") * (1 - F.col("incoming"))).alias("weight_out"),
        )
        nodes = collect_parameters(degrees).sort_values("node", ignore_index=True)
        node_indices = lookup_values(
            F.array("source", "target"), pd.Series(nodes.index, nodes["node"]), -1
        )
        indexed_edges = edges.select(
            node_indices.cast("array<int>").alias("ends"), "weight"
        ).select(
            F.get("ends", 0).alias("source"), F.get("ends", 1).alias("target"), "weight"
        )
        return cls(nodes, checkpoint(indexed_edges))


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 2e-4
) -> np.ndarray:
    """Compute each node's weighted PageRank by power iteration, with uniform teleportation."""
    num_nodes = len(graph.nodes)
    scores = np.ones(num_nodes) / max(num_nodes, 1)
    weight_out = graph.nodes["weight_out"].to_numpy()
    converged = num_nodes == 0
    while not converged:
        score_per_weight = collection_literal(
            (scores / np.maximum(weight_out, 1)).tolist(), "array<double>"
        )
        inflow = F.sum(F.col("weight") * score_per_weight[F.col("source")]).alias(
            "inflow"
        )
        node_inflows = collect_parameters(graph.edges.groupBy("target").agg(inflow))
        damped_inflows = damping * np.bincount(
            node_inflows["target"], node_inflows["inflow"], num_nodes
        )
        previous_scores = scores
        scores = damped_inflows + (1 - damped_inflows.sum()) / num_nodes
        converged = (
            np.abs(previous_scores / scores - 1).max() * damping / (1 - damping)
            < tolerance
        )
    return scores


def detect_communities(
    graph: Graph, seed: int = 0, tolerance: float = 1e-3
) -> np.ndarray:
    """Return a community label for each node. The graph must contain every edge in both directions.

    Uses the Louvain method (Blondel et al., 2008): move single nodes while modularity increases, then move whole
    communities as supernodes. Converges when neither kind of move changes modularity (at most 1) by more than `tolerance`.
    """
    labels = np.arange(len(graph.nodes))
    modularity = 0.0
    rng = np.random.default_rng(seed)
    improving = len(labels) > 0
    while improving:
        supernodes = np.unique(labels, return_inverse=True)[1]
        previous_modularity = modularity
        supernode_labels, modularity = _run_local_moving(
            graph, supernodes, rng, tolerance
        )
        labels = supernode_labels[supernodes]
        improving = modularity - previous_modularity > tolerance
    return labels


def _run_local_moving(
    graph: Graph, supernodes: np.ndarray, rng: np.random.Generator, tolerance: float
) -> tuple[np.ndarray, float]:
    """Run the Louvain local moving phase and return each supernode's community label and the modularity.

    Simultaneous moves can cancel each other out, so each iteration tries only a random subset of them.
    """
    degree = np.bincount(supernodes, graph.nodes["weight_out"])
    labels = np.arange(len(degree))
    move_fraction = 0.75
    modularity, best_labels = _find_best_moves(graph, supernodes, labels, degree)
    while len(candidates := np.flatnonzero(best_labels != labels)):
        sampled = rng.choice(
            candidates, max(1, int(len(candidates) * move_fraction)), replace=False
        )
        trial_labels = labels.copy()
        trial_labels[sampled] = best_labels[sampled]
        trial_modularity, trial_best_labels = _find_best_moves(
            graph, supernodes, trial_labels, degree
        )
        gain = trial_modularity - modularity
        if gain > 0:
            labels = trial_labels
            modularity = trial_modularity
            best_labels = trial_best_labels
        else:
            move_fraction /= 2
        if abs(gain) < tolerance or (gain <= 0 and len(sampled) == 1):
            break
    return labels, modularity


def _find_best_moves(
    graph: Graph, supernodes: np.ndarray, labels: np.ndarray, degree: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the modularity of `labels` and each supernode's highest-gain community, assuming no others move."""
    total_weight = degree.sum()
    volume = np.bincount(labels, degree, len(labels))
    supernode_lookup, label_lookup = (
        collection_literal(values.tolist(), "array<int>")
        for values in (supernodes, labels)
    )
    degree_lookup, volume_lookup = (
        collection_literal(values.tolist(), "array<double>")
        for values in (degree, volume)
    )
    supernode = F.col("unit")
    label = F.col("label")
    neighbour_weight = F.col("pull")
    source = supernode_lookup[F.col("source")]
    target = supernode_lookup[F.col("target")]
    community_weights = graph.edges.groupBy(
        source.alias("unit"), label_lookup[target].alias("label")
    ).agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * (source != target).cast("int")).alias("pull"),
    )
    is_current_community = label == label_lookup[supernode]
    gain = neighbour_weight - degree_lookup[supernode] * volume_lookup[label] / float(
        total_weight
    )
    moves = collect_parameters(
        community_weights.groupBy("unit")
        .agg(
            F.sum(F.when(is_current_community, F.col("weight")).otherwise(0)).alias(
                "inside"
            ),
            F.sum(F.when(is_current_community, neighbour_weight).otherwise(0)).alias(
                "home_pull"
            ),
            F.max(
                F.when(~is_current_community, F.struct(gain.alias("gain"), label))
            ).alias("best"),
        )
        .select("unit", "inside", "home_pull", "best.*")
    ).sort_values("unit")
    current_gain = (
        moves["home_pull"].to_numpy()
        - degree * (volume[labels] - degree) / total_weight
    )
    best_labels = np.where(
        moves["gain"].to_numpy(float) > current_gain,
        moves["label"].fillna(0).to_numpy(int),
        labels,
    )
    return (
        moves["inside"].sum() / total_weight - ((volume / total_weight) ** 2).sum(),
        best_labels,
    )
