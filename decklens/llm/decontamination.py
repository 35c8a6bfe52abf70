"""Detect benchmark contamination in training data by greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A benchmark item and a document are covered with *tiles*: non-overlapping common token spans, matched longest first.
Tiles may appear in any order, so an item is still detected if its sentences were reordered or separated.
Tokens are alphanumeric sequences; case, ASCII punctuation and whitespace are ignored.

Only pairs that share enough *seeds* (n-grams of the minimum tile length) or a complete *passage* are tiled, since no
other pair could be flagged.
"""

from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.lists import evaluate_once, coalesce_to_empty
from decklens.llm.documents import (
    join_document_attributes,
    document_key,
    exclude_documents,
)
from decklens.llm.tokens import (
    ALPHANUMERIC,
    Lists,
    decode_texts,
    ngrams,
    batched_text_udf,
    slice_by_bytes,
    rolling_hashes,
    words,
)
from decklens.operators.joins import Lookup
from decklens.operators.parameters import collect_parameters
from decklens.operators.scratch import scratch_table, temporary_tables

# A Bloom filter (8 MB regardless of benchmark size) drops seeds absent from the benchmark before the join.
BLOOM_FILTER_BITS = 1 << 26
BLOOM_FILTER_SHIFTS = (0, 32)
TEMPLATE_ITEM_THRESHOLD = 16
ITEM_MARK, DOCUMENT_MARK = 1, 2
TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"
NGRAM_HASHES_TYPE = "struct<seeds: array<bigint>, passages: array<bigint>>"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_passage: int = 8,
) -> DataFrame:
    """Add or replace the `contaminated`, `coverage` and `leaks` columns.

    A document leaks a `benchmark` item (`item_id, text`) if tiles of at least `min_match` tokens cover at least
    `min_coverage` of the item, or if it quotes a passage of `min_passage` tokens, regardless of item length.
    Template text such as instructions does not count as a passage if it occurs in more than TEMPLATE_ITEM_THRESHOLD
    items and covers less than `min_coverage` of the item.
    `leaks` lists the leaked items with their coverage and tiles; `coverage` is their maximum, or 0 if there are none.
    Null and empty texts are clean, and items shorter than `min_match` tokens never match. Duplicate documents get the
    same result, and duplicate benchmark rows are reported once. Ids may be null. Texts are never truncated,
    other columns are preserved, and an empty benchmark flags nothing.
    """
    flagged = join_document_attributes(
        docs,
        _find_leaks([docs], benchmark, min_match, min_coverage, min_passage),
        sparse=True,
    )
    coverage = F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0))
    return flagged.withColumns(
        {
            "contaminated": F.isnotnull("leaks"),
            "coverage": coverage,
            "leaks": coalesce_to_empty("leaks"),
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_passage: int = 8,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged.

    Editing can split a leak into fragments that look coincidental. Given the unedited `originals`, also drop rows
    that still contain a tile of an item leaked by an original with the same id. Null ids never match an original.
    """
    versions = [docs] if originals is None else [originals, docs]
    return exclude_documents(
        docs, _find_leaks(versions, benchmark, min_match, min_coverage, min_passage)
    )


def find_greedy_tiles(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return `(item_start, doc_start, length)` for each tile of two token sequences. Ties go to the earliest match.

    Matched tokens are overwritten with a different sentinel on each side, so later matches cannot include them.
    """
    item, document, tiles = item.copy(), document.copy(), []

    def has_no_match(length: int) -> bool:
        return not np.isin(
            rolling_hashes(item, length), rolling_hashes(document, length)
        ).any()

    lengths = range(min_match, min(len(item), len(document)) + 1)
    while num_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        length, lengths = (
            lengths[num_matching_lengths - 1],
            lengths[: num_matching_lengths - 1],
        )
        item_hashes = rolling_hashes(item, length)
        doc_hashes = rolling_hashes(document, length)
        for item_pos in np.flatnonzero(np.isin(item_hashes, doc_hashes)).tolist():
            span = item[item_pos : item_pos + length]
            for doc_pos in (
                []
                if ITEM_MARK in span
                else np.flatnonzero(doc_hashes == item_hashes[item_pos]).tolist()
            ):
                if np.array_equal(span, document[doc_pos : doc_pos + length]):
                    span[:], document[doc_pos : doc_pos + length] = (
                        ITEM_MARK,
                        DOCUMENT_MARK,
                    )
                    tiles.append((item_pos, doc_pos, length))
                    break
    return tiles


def _find_leaks(
    versions: list[DataFrame],
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    min_passage: int,
) -> DataFrame:
    """Return `doc, leaks` for the contaminated documents in the last corpus version.

    Only texts that may share a seed or passage with a benchmark item are materialised and shuffled.
    """
    lengths = {"seeds": min_match, "passages": max(min_passage, min_match)}
    with temporary_tables(benchmark.sparkSession) as materialise:
        items = benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
        for name, length in lengths.items():
            items = items.withColumn(
                name,
                batched_text_udf(partial(_hash_seed_ngrams, length), "array<bigint>")(
                    "item_text"
                ),
            )
        item_columns = {
            "item": F.monotonically_increasing_id(),
            "n_tokens": F.size("seeds") + min_match - 1,
        }
        items = materialise(items.withColumns(item_columns))
        seed_index = materialise(_build_seed_index(items, min_match, min_coverage))
        passage_index = materialise(
            _build_seed_index(
                items.withColumn("seeds", F.col("passages")),
                lengths["passages"],
                min_coverage,
            )
        )
        prefilter_udf = batched_text_udf(
            partial(
                _prefilter_ngrams,
                lengths,
                _build_bloom_filter(seed_index.union(passage_index)),
            ),
            NGRAM_HASHES_TYPE,
        )
        tiling_udf = F.arrow_udf(
            lambda item_texts, texts: _tile_pairs(min_match, item_texts, texts),
            TILES_TYPE,
        )
        covered_tokens = F.aggregate(
            "tiles.length", F.lit(0), lambda acc, length: acc + length
        )

        leaked_pairs = None
        for docs in versions:
            candidates = docs.select(
                document_key(),
                "text",
                evaluate_once(prefilter_udf("text")).alias("runs"),
            )
            candidates = materialise(
                candidates.where(
                    "size(runs.seeds) + size(runs.passages) > 0"
                ).dropDuplicates(["doc"])
            )
            pairs = _find_candidate_pairs(
                candidates, seed_index, passage_index, leaked_pairs
            )
            pairs = pairs.join(candidates.drop("runs"), "doc").join(
                items.drop(*lengths), "item"
            )
            tiles = evaluate_once(tiling_udf("item_text", "text"))
            tiled = pairs.withColumn("tiles", tiles).withColumn(
                "coverage", covered_tokens / F.col("n_tokens")
            )
            leaked_pairs = tiled.where(
                F.col("certain") | (F.col("coverage") >= min_coverage)
            )
            leaked_pairs = materialise(
                leaked_pairs.select("doc", "item", "item_id", "coverage", "tiles")
            )
        leaks = F.array_sort(
            F.collect_list(F.struct("item_id", "coverage", "tiles"))
        ).alias("leaks")
        return scratch_table(leaked_pairs.groupBy("doc").agg(leaks))


def _find_candidate_pairs(
    candidates: DataFrame,
    seed_index: DataFrame,
    passage_index: DataFrame,
    prior_leaks: DataFrame | None,
) -> DataFrame:
    """Return the `doc, item` pairs to tile. Passage matches and fragments of prior leaks are `certain` at any coverage."""
    seed_hits = candidates.select("doc", F.explode("runs.seeds").alias("seed")).join(
        seed_index, "seed"
    )
    coverage_bounds = seed_hits.groupBy("doc", "item", "missing").agg(
        F.sum("reach").alias("reach")
    )
    confirmed = candidates.select("doc", F.explode("runs.passages").alias("seed")).join(
        passage_index, "seed"
    )
    if prior_leaks is not None:
        leak_lookup = Lookup(
            prior_leaks.select("doc.doc_id", "item").distinct(), "doc_id", "item"
        )
        residual_hits = leak_lookup.join(
            seed_hits.withColumn("doc_id", F.col("doc.doc_id")), "left_semi"
        )
        confirmed = confirmed.unionByName(residual_hits.drop("doc_id"))
    unconfirmed = coverage_bounds.where("reach >= missing").select(
        "doc", "item", F.lit(False).alias("certain")
    )
    pairs = unconfirmed.union(confirmed.select("doc", "item", F.lit(True)))
    return pairs.groupBy("doc", "item").agg(F.max("certain").alias("certain"))


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from seeds to benchmark items.

    `reach` is an upper bound on the item tokens a seed covers; `missing` is the token count that seeds must cover.
    Template text shared by many items would join all of them to every document that contains it. Unless it meets the
    coverage threshold on its own, it is assumed to match and excluded from the index.
    """
    seeds = items.select(
        "item", "n_tokens", F.posexplode("seeds").alias("place", "seed")
    )
    template_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item") > TEMPLATE_ITEM_THRESHOLD).alias("template")
    )
    seeds = (
        Lookup(template_flags.where("template"), "seed")
        .join(seeds, "left")
        .fillna(False)
    )
    gap = F.lead("place").over(
        Window.partitionBy("item", "template").orderBy("place")
    ) - F.col("place")
    seeds = seeds.withColumn(
        "tokens", F.when(F.col("template"), F.least(gap, F.lit(min_match))).otherwise(0)
    )
    required_tokens = F.floor(F.col("n_tokens") * min_coverage)
    seeds = seeds.withColumn(
        "rest", required_tokens - F.sum("tokens").over(Window.partitionBy("item"))
    )
    missing_tokens = (
        F.when(F.col("rest") > 0, F.col("rest"))
        .otherwise(required_tokens)
        .alias("missing")
    )
    max_covered_tokens = (F.count("*") * min_match).alias("reach")
    return (
        seeds.where("NOT template OR rest <= 0")
        .groupBy("seed", "item", missing_tokens)
        .agg(max_covered_tokens)
    )


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    slots = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(BLOOM_FILTER_BITS - 1)
        for shift in BLOOM_FILTER_SHIFTS
    ]
    by_word = index.select(F.explode(F.array(*slots)).alias("slot")).groupBy(
        F.expr("slot DIV 64").alias("word")
    )
    nonzero_words = collect_parameters(
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    )
    bits = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bits[nonzero_words["word"]] = nonzero_words["bits"]
    return bits


def _tokenise(texts: pa.Array) -> Lists:
    return words(
        pa.array([text.casefold() for text in decode_texts(texts)]),
        ALPHANUMERIC,
        lower=False,
    )


def _hash_seed_ngrams(min_match: int, texts: pa.Array) -> pa.Array:
    return ngrams(_tokenise(texts), min_match).to_arrow()


def _prefilter_ngrams(
    lengths: dict[str, int], bits: np.ndarray, texts: pa.Array
) -> pa.Array:
    tokens = _tokenise(texts)
    candidate_hashes = [
        _apply_bloom_filter(ngrams(tokens, length), bits) for length in lengths.values()
    ]
    return pa.StructArray.from_arrays(candidate_hashes, list(lengths))


def _apply_bloom_filter(seeds: Lists, bits: np.ndarray) -> pa.Array:
    for shift in BLOOM_FILTER_SHIFTS:
        slots = (seeds.values >> shift).view(np.int64) & BLOOM_FILTER_BITS - 1
        seeds = seeds.where(bits[slots >> 6] >> (slots & 63) & 1)
    return seeds.counted()[0].to_arrow()


def _tile_pairs(min_match: int, item_texts: pa.Array, texts: pa.Array) -> pa.Array:
    tiles = [
        find_greedy_tiles(item, document, min_match)
        for batch in slice_by_bytes(texts)
        for item, document in zip(
            _tokenise(item_texts[batch]).each(), _tokenise(texts[batch]).each()
        )
    ]
    return pa.array(
        tiles,
        pa.list_(
            pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int32()))
        ),
    )
