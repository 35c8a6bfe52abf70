"""Pattern mining on final decks: frequent card sets, card communities, and winning deck archetypes."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.analytics.cards import count_decks
from decklens.functions.cards import card_id, distinct_cards
from decklens.functions.lists import collection_literal, list_sum
from decklens.operators.cooccurrence import count_pairs
from decklens.operators.graphs import Graph, detect_communities
from decklens.operators.itemsets import find_frequent_itemsets
from decklens.operators.joins import Lookup
from decklens.operators.parameters import (
    collect_parameters,
    create_parameters_df,
    lookup_values,
)
from decklens.operators.scratch import checkpoint_with_metrics
from decklens.schemas import LINEAGE_COLUMNS
from decklens.sources.mappings import get_mapped_cards

MAX_K_MEANS_STEPS = 1000


def frequent_card_sets(
    runs: DataFrame, catalogue: DataFrame, min_decks: int = 10, one_in: int = 500
) -> DataFrame:
    """Return frequent sets of two or more mapped cards in winning decks.

    A set must appear in at least `min_decks` winning decks and have a support of at least 1 / `one_in`.
    Mining runs on the executors, partitioned by each set's least frequent card.
    """
    cards = sorted(
        collect_parameters(get_mapped_cards(catalogue).select("card"))["card"]
    )
    card_indices = lookup_values(
        F.transform("master_deck", card_id), pd.Series(range(len(cards)), cards), -1
    )
    winning_decks = runs.where("victory").select(
        F.array_except(card_indices.cast("array<int>"), F.lit([-1])).alias("items")
    )
    decks, metrics = checkpoint_with_metrics(winning_decks, wins=F.count("*"))
    min_support_count = max(min_decks, -(-metrics["wins"] // one_in), 1)
    card_names = collection_literal(cards, "array<string>")
    return find_frequent_itemsets(decks, min_support_count).select(
        F.transform("items", lambda index: card_names[index]).alias("cards"),
        F.array_size("items").alias("set_size"),
        F.col("baskets").alias("won_decks"),
        F.try_divide("baskets", F.lit(metrics["wins"])).alias("support"),
    )


def card_communities(
    runs: DataFrame, catalogue: DataFrame, min_decks: int = 5, min_lift: int = 2
) -> DataFrame:
    """Detect communities of cards that co-occur with high lift, labelling each by its first card in sort order."""
    pairs = count_pairs(
        runs, distinct_cards(F.col("master_deck")), {"decks": F.lit(True)}
    )
    pair_count = F.col("decks").cast("decimal(18,0)")
    count_a = F.col("decks_a").cast("decimal(18,0)")
    edges = pairs.where(
        (pair_count >= min_decks)
        & (pair_count * count_decks(runs) >= count_a * F.col("decks_b") * min_lift)
    )
    both_directions = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "source", "target"
    )
    graph = Graph.from_edges(
        edges.select(both_directions, F.col("decks").alias("weight"))
    )
    cards = graph.nodes[["node", "weight_out"]].assign(
        community=graph.nodes["node"]
        .groupby(detect_communities(graph))
        .transform("first")
    )
    communities = create_parameters_df(
        runs, cards, "card string, link_weight bigint, community string"
    )
    return communities.join(get_mapped_cards(catalogue), "card", "left").select(
        "card", "pack", "link_weight", "community"
    )


@dataclass(frozen=True)
class Archetypes:
    """Clustering result: each winning deck's archetype (`decks`), and archetype sizes and mean pack shares (`profiles`)."""

    decks: DataFrame
    profiles: DataFrame


def deck_archetypes(
    runs: DataFrame, catalogue: DataFrame, num_archetypes: int = 12, seed: int = 0
) -> Archetypes:
    """Cluster winning decks with k-means, using each pack's share of the deck's mapped card copies as features."""
    cards = collect_parameters(get_mapped_cards(catalogue).select("card", "pack"))
    pack_indices, packs = pd.factorize(cards["pack"], sort=True)
    deck_packs = lookup_values(
        F.transform("master_deck", card_id), pd.Series(pack_indices, cards["card"]), -1
    )
    deck_profiles = runs.where("victory").select(
        *LINEAGE_COLUMNS, _build_pack_profile(deck_packs, len(packs)).alias("deck")
    )
    decks, metrics = checkpoint_with_metrics(
        deck_profiles.where(F.col("deck.mapped_copies") > 0).select(
            *LINEAGE_COLUMNS,
            "deck.mapped_copies",
            array_to_vector(F.col("deck.shares")).alias("features"),
        ),
        decks=F.count("*"),
    )
    if metrics["decks"]:
        k_means = KMeans(
            k=num_archetypes,
            seed=seed,
            maxIter=MAX_K_MEANS_STEPS,
            tol=1e-3,
            predictionCol="archetype",
        )
        model = k_means.fit(decks)
        if model.summary.numIter >= MAX_K_MEANS_STEPS:
            raise ArithmeticError(
                f"the archetypes did not settle in {MAX_K_MEANS_STEPS} steps"
            )
        assignments = model.transform(decks)
    else:
        assignments = decks.withColumn("archetype", F.lit(0))
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    centroids = Lookup(
        assignments.groupBy("archetype").agg(F.count("*").alias("decks"), centroid),
        "archetype",
    )
    squared_diffs = F.zip_with(
        vector_to_array(F.col("features")),
        "mean",
        lambda x, mean: (x - mean) * (x - mean),
    )
    shares = F.map_from_arrays(
        collection_literal(packs.tolist(), "array<string>"), "mean"
    )
    return Archetypes(
        centroids.join(assignments).select(
            *LINEAGE_COLUMNS,
            "mapped_copies",
            "archetype",
            F.sqrt(list_sum(squared_diffs)).alias("distance"),
        ),
        centroids.frame.select("archetype", "decks", shares.alias("pack_shares")),
    )


def _build_pack_profile(deck_packs: Column, packs: int) -> Column:
    """Build a struct of `mapped_copies` and per-pack `shares` from each card copy's pack index (-1 if unmapped)."""

    @F.arrow_udf("mapped_copies bigint, shares array<double>")
    def pack_profile(decks: pa.Array) -> pa.Array:
        deck_indices = pc.list_parent_indices(decks).to_numpy()
        pack_indices = decks.flatten().to_numpy().astype(np.int64)
        flat_indices = (deck_indices * packs + pack_indices)[pack_indices >= 0]
        copy_counts = np.bincount(flat_indices, minlength=len(decks) * packs).reshape(
            len(decks), packs
        )
        mapped_copies = copy_counts.sum(axis=1)
        shares = (copy_counts / np.maximum(mapped_copies, 1)[:, None]).ravel()
        share_lists = pa.ListArray.from_arrays(
            np.arange(len(decks) + 1) * packs, shares
        )
        return pa.StructArray.from_arrays(
            [pa.array(mapped_copies), share_lists], ["mapped_copies", "shares"]
        )

    return pack_profile.asNondeterministic()(deck_packs)
