"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verifying every match on the full shingle sets.

1. Each permutation gives a document two signature values, its minimum and maximum shingle hash. Each matches
   between two documents with probability equal to their Jaccard similarity, so half the permutations suffice.
2. Documents with identical sets are deduplicated into one *node*. Nodes that match in a whole band of values
   share an LSH bucket.
3. Overlapping buckets are merged into *cells*, and each node is compared with the most central node of its cell.
   This resolves a group of near-identical documents of any size with one comparison per member.
4. Nodes that do not match their centre may still match another member. Those with too many shingles unique to
   them are pruned by count. The rest are compared with the whole cell, in tiles of bounded size that return a
   spanning forest rather than all matching pairs.
5. A cell with too many unmatched nodes is first split on the rare shingles that any similar pair must share
   (prefix filtering), and its subcells go back to step 3.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.llm.documents import document_key, select_one_row_per_key
from decklens.llm.tallies import factorise_keys
from decklens.llm.tokens import (
    HASH_MULTIPLIER,
    Lists,
    batched_text_udf,
    mix64,
    shingles,
)
from decklens.operators.components import connected_components, find_local_roots
from decklens.operators.scratch import Store, scratch_table, temporary_tables

TILE_SIDE_SHINGLES = 1 << 18
TILE_SIDE_NODES = 512
# Tiling shuffles each set about twice per grid row. With this many rows or more, splitting the cell is cheaper.
CROWDED_ROWS = 8
MAX_DIVISIONS = 3
SHINGLE_BATCH_SIZE = 4096
EDGE_SCHEMA = "node bigint, other bigint"


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing with signatures of `2 * permutations` values.

    With the defaults, a pair with similarity 0.75 has a 1 in 190,000 chance of sharing no band.
    """

    shingle_words: int = 5
    permutations: int = 64
    band_values: int = 4

    def __post_init__(self) -> None:
        if self.permutations % self.band_values:
            raise ValueError("permutations must be a multiple of band_values")

    def sets(self, texts: pa.Array) -> Lists:
        return shingles(texts, self.shingle_words).counted()[0]

    def signatures(self, sets: Lists) -> np.ndarray:
        """Return one column per set: its minima under all permutations, then its maxima. Empty sets get zeros."""
        nonempty = np.flatnonzero(sets.sizes())
        hashes = (sets.values >> 32).astype(np.uint32)
        seeds = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        extrema = np.zeros((2, self.permutations, len(sets.sizes())), np.uint64)
        for i, (multiplier, increment) in enumerate(seeds):
            permuted = hashes * (multiplier | 1) + increment
            extrema[0, i, nonempty] = np.minimum.reduceat(
                permuted, sets.offsets[nonempty]
            )
            extrema[1, i, nonempty] = np.maximum.reduceat(
                permuted, sets.offsets[nonempty]
            )
        return extrema.reshape(2 * self.permutations, -1)

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return the size and digest of each text's shingle set, and its LSH bucket in each band."""
        sets = self.sets(texts)
        bands = self.signatures(sets).reshape(-1, self.band_values, len(texts))
        buckets = np.arange(len(bands), dtype=np.uint64)[:, None]
        for position in range(self.band_values):
            buckets = mix64(buckets * np.uint64(HASH_MULTIPLIER) + bands[:, position])
        buckets = Lists.of_sizes(
            buckets.T.ravel(), np.full(len(texts), len(bands))
        ).to_arrow()
        digests = pa.array(
            [blake2b(row, digest_size=16).digest() for row in sets.each()], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sets.sizes(), digests, buckets], ["n_shingles", "digest", "buckets"]
        )


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for every row. Other input columns are ignored.

    Texts match if the Jaccard similarity of their word shingles is at least `threshold`. Each group is a connected
    component of matches; its first document supplies the group id and is marked `kept`. Texts that are null or have
    no words never match. Duplicate rows get the same result, and a group's id is null only if all its ids are null.
    Texts are shingled without truncation, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, threshold, hashing).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each group of `near_duplicate_groups`."""
    return select_one_row_per_key(
        docs,
        document_key(),
        _assign_duplicate_groups(docs, threshold, hashing)
        .where("kept")
        .select("doc")
        .distinct(),
    )


def _assign_duplicate_groups(
    docs: DataFrame, threshold: float, hashing: MinMaxHash
) -> DataFrame:
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    summary_udf = batched_text_udf(
        hashing.summarise, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    shingle_set_udf = batched_text_udf(
        lambda texts: hashing.sets(texts).to_arrow(), "array<bigint>"
    )
    texts = docs.select(document_key(), "text")
    with temporary_tables(docs.sparkSession) as store:
        summaries = store(
            texts.select("doc", summary_udf("text").alias("summary")).select(
                "doc", "summary.*"
            )
        )
        by_digest = summaries.where("n_shingles > 0").groupBy("digest")
        nodes = by_digest.agg(
            F.min("doc").alias("doc"), F.first("buckets").alias("buckets")
        )
        nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))
        assignments = store(_assign_cells(nodes, store))

        candidates = store(
            nodes.join(assignments, "node", "semi").select("doc", "node")
        )
        candidate_texts = texts.join(candidates.hint("merge"), "doc").dropDuplicates(
            ["doc"]
        )
        sets = store(
            candidate_texts.select("node", shingle_set_udf("text").alias("shingles"))
        )
        components = connected_components(
            _find_similarity_edges(
                assignments, sets, rational_threshold, store, MAX_DIVISIONS
            )
        )

        grouped = nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        grouped = store(grouped.select("digest", "doc", "component"))
        canonical_docs = store(
            grouped.groupBy("component").agg(F.min("doc").alias("first"))
        )
        canonical_by_digest = grouped.join(canonical_docs, "component").select(
            "digest", "first"
        )
        canonical_doc = F.coalesce("first", "doc")
        result_columns = canonical_doc["doc_id"].alias("component_id"), (
            canonical_doc == F.col("doc")
        ).alias("kept")
        return scratch_table(
            summaries.join(canonical_by_digest, "digest", "left").select(
                "doc", "n_shingles", *result_columns
            )
        )


def _assign_cells(nodes: DataFrame, store: Store) -> DataFrame:
    """Return `cell, node, centrality`, assigning each bucket to the cell of the largest bucket it overlaps."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(node_buckets.groupBy("bucket").count().where("count > 1"))
    node_window = Window.partitionBy("node")
    node_stats = {
        "largest": F.max(F.struct("count", "bucket")).over(node_window),
        "centrality": F.sum("count").over(node_window),
    }
    members = store(
        node_buckets.join(shared_buckets.hint("shuffle_hash"), "bucket").withColumns(
            node_stats
        )
    )
    cells = store(
        members.groupBy("bucket").agg(F.max("largest")["bucket"].alias("cell"))
    )
    return members.join(cells, "bucket").select("cell", "node", "centrality").distinct()


def _find_similarity_edges(
    assignments: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    store: Store,
    remaining_splits: int,
) -> DataFrame:
    """Return verified `node, other` edges with the same connected components as all similar pairs within cells."""
    comparisons = store(_compare_to_centres(assignments, sets, threshold))
    edges = comparisons.where("settled").select("node", F.col("centre").alias("other"))
    min_sizes = store(comparisons.groupBy("cell").agg(F.min("size").alias("smallest")))
    candidates = store(_prune_candidates(comparisons, min_sizes, threshold))
    grids = store(_plan_tile_grids(candidates))
    is_oversized = F.col("rows") >= CROWDED_ROWS
    if remaining_splits and not grids.where(is_oversized).isEmpty():
        oversized_cells = store(
            min_sizes.join(grids.where(is_oversized), "cell", "semi")
        )
        subcells = store(
            _split_cells(
                store(comparisons.join(oversized_cells, "cell")), threshold, store
            )
        )
        edges = edges.union(
            _find_similarity_edges(
                subcells, sets, threshold, store, remaining_splits - 1
            )
        )
        grids = grids.where(~is_oversized)
    tiles = (
        _replicate_to_tiles(candidates.join(grids, "cell"))
        .join(sets, "node")
        .groupBy("cell", "tile")
    )
    return edges.union(
        tiles.applyInArrow(
            lambda tile: _build_tile_forest(threshold, tile), EDGE_SCHEMA
        )
    )


def _compare_to_centres(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each node's `centre`, `size`, `extra` (shingles not in the centre) and `settled` (matches the centre)."""
    centres = assignments.groupBy("cell").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("node")
    )
    centres = centres.join(sets, "node").select(
        "cell", F.col("node").alias("centre"), F.col("shingles").alias("core")
    )
    comparisons = assignments.join(sets, "node").join(centres.hint("merge"), "cell")
    comparisons = comparisons.withColumns(
        {"size": F.size("shingles"), "extra": F.array_except("shingles", "core")}
    )
    matches_centre = _is_similar(
        threshold, F.col("size") - F.size("extra"), F.col("size") + F.size("core")
    )
    return comparisons.withColumn("settled", matches_centre).drop("shingles", "core")


def _can_reach_threshold(threshold: Fraction, max_overlap: Column) -> Column:
    """Check whether a node sharing at most `max_overlap` shingles could match, given its cell's `smallest` set size."""
    return _is_similar(
        threshold, max_overlap, F.col("size") + F.greatest("smallest", max_overlap)
    )


def _prune_candidates(
    comparisons: DataFrame, min_sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the nodes that could still reach the threshold without the shingles unique to them within the cell."""
    extra_shingles = comparisons.select(
        "cell", "node", F.explode("extra").alias("shingle")
    )
    shingle_counts = extra_shingles.groupBy("cell", "shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.where("holders = 1")
        .groupBy("cell", "node")
        .agg(F.count("*").alias("private"))
    )
    node_stats = (
        comparisons.join(min_sizes, "cell")
        .join(unique_counts, ["cell", "node"], "left")
        .fillna(0)
    )
    candidates = node_stats.where(
        _can_reach_threshold(threshold, F.col("size") - F.col("private"))
    )
    return candidates.select("cell", "node", "size", "settled")


def _split_cells(
    comparisons: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Reassign nodes to smaller cells so that every similar pair involving an unmatched node still shares a cell.

    A pair is grouped by its rarest shared extra shingle, so its overlap is limited to that shingle, more frequent
    ones and the centre's. A pair with no shared extra shingle stays in the original cell. Shingles that occur in
    exactly the same nodes map to one subcell.
    """
    comparisons = comparisons.withColumn("central", F.col("size") - F.size("extra"))
    extra_shingles = comparisons.withColumn("shingle", F.explode("extra"))
    subcell_id = F.bit_xor(F.xxhash64("cell", "node")).alias("part")
    all_matched = F.bool_and("settled").alias("done")
    shingle_stats = store(
        extra_shingles.groupBy("cell", "shingle")
        .agg(F.count("*").alias("count"), subcell_id, all_matched)
        .where("count > 1")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("cell", "node").orderBy(F.desc("count"), "shingle")
    )
    ranked = extra_shingles.join(shingle_stats, ["cell", "shingle"]).withColumn(
        "shared", F.col("central") + frequency_rank
    )
    reassigned = ranked.where(
        ~F.col("done") & _can_reach_threshold(threshold, F.col("shared"))
    )
    retained = comparisons.where(_can_reach_threshold(threshold, F.col("central")))
    return (
        retained.select("cell", "node", "centrality")
        .union(reassigned.select("part", "node", "centrality"))
        .distinct()
    )


def _plan_tile_grids(candidates: DataFrame) -> DataFrame:
    """Size each unresolved cell's tile grid: `rows` partition its unmatched nodes and `columns` all its nodes."""
    load = F.greatest(F.col("size") / TILE_SIDE_SHINGLES, F.lit(1 / TILE_SIDE_NODES))
    n_rows = F.ceil(F.sum(F.when(~F.col("settled"), load)))
    n_columns = F.ceil(F.sum(load))
    grids = candidates.groupBy("cell").agg(
        n_rows.alias("rows"), n_columns.alias("columns"), F.count("*").alias("nodes")
    )
    return grids.where("rows > 0 AND nodes > 1")


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each node to every tile in its grid column.

    Unmatched nodes also go to every tile in their grid row, where `asks` marks them as the probe side.
    """
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    row = F.pmod(F.xxhash64("node"), n_rows)
    column = F.pmod(F.xxhash64("node"), n_columns)
    row_tiles = F.when(F.col("settled"), F.array()).otherwise(
        F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    )
    replicated = candidates.withColumn(
        "tile",
        F.explode(
            F.array_union(
                row_tiles, F.sequence(column, n_rows * n_columns - 1, n_columns)
            )
        ),
    )
    is_probe = ~F.col("settled") & (F.floor(F.col("tile") / n_columns) == row)
    return replicated.select("cell", "tile", "node", is_probe.alias("asks"))


def _build_tile_forest(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compare the probe sets with all sets in the tile, and link each non-root node to its component's root."""
    sets = Lists.of_arrow(tile["shingles"])
    probe_rows = np.flatnonzero(tile["asks"].to_numpy())
    _, shingle_ids = factorise_keys(sets.values.view(np.uint64))
    is_shared = np.bincount(shingle_ids) > 1
    rows = sets.rows()[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlap = np.zeros((len(probe_rows), len(tile)), np.int64)
    for start in range(0, is_shared.sum(), SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(tile), min(SHINGLE_BATCH_SIZE, is_shared.sum() - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + SHINGLE_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlap += (incidence[probe_rows] @ incidence.T).astype(np.int64)
    probe_indices, matched_rows = np.nonzero(
        _is_similar(threshold, overlap, sets.sizes()[probe_rows, None] + sets.sizes())
    )
    roots = find_local_roots(
        np.array([probe_rows[probe_indices], matched_rows]), len(tile)
    )
    return pa.table({"node": tile["node"], "other": tile["node"].take(roots)}).filter(
        roots != np.arange(len(tile))
    )


def _is_similar(
    threshold: Fraction, overlap: Column | np.ndarray, sizes: Column | np.ndarray
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes.

    Cross-multiplying keeps the comparison exact.
    """
    return overlap * float(threshold.denominator) >= (sizes - overlap) * float(
        threshold.numerator
    )
