"""A distributed suffix array with longest common prefix (LCP) lengths over multiple symbol sequences.

The input has one row per symbol: `at, symbol, length, end`. A sequence of `length` symbols occupies consecutive
positions `at` up to `end` (exclusive). Suffixes stop at the end of their sequence, and ties are broken by position.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from decklens.functions.lists import evaluate_once
from decklens.operators.ordering import split_into_ordered_chunks, add_running_totals
from decklens.operators.scratch import Store

INITIAL_PREFIX_WIDTH = 8
LEAF_PLACES = 1 << 12
FAN_IN = 1 << 10
CANDIDATE_SCHEMA = "place bigint, at bigint, lcp bigint, repeated bigint, open boolean"


def build_suffix_array(symbols: DataFrame, store: Store) -> DataFrame:
    """Return each suffix's position (`at`), 1-based rank (`place`), predecessor (`before`) and their LCP length (`lcp`).

    The first suffix is its own predecessor, with an LCP of 0.
    """
    ordered = store(
        add_running_totals(
            _rank_suffixes(symbols, store), ["ranks", "at"], place=F.lit(1)
        )
    )
    predecessors = ordered.select(
        (F.col("place") + 1).alias("place"),
        F.struct("at", "symbol", "end", "ranks").alias("above"),
    )
    first_suffix = ordered.where("place = 1").select(
        "place", "at", F.col("at").alias("before"), F.lit(0).alias("lcp")
    )
    return _compute_lcp(ordered.join(predecessors, "place"), symbols).union(
        first_suffix
    )


def find_longest_previous_factors(suffixes: DataFrame, store: Store) -> DataFrame:
    """For each suffix `at`, return the length (`repeated`) of its longest prefix that also starts at an earlier position.

    `suffixes` is the materialised output of `build_suffix_array`. The length is the depth of the innermost LCP
    interval in which the suffix is not the earliest. Rank ranges are searched in parallel and merged as a tree.
    Only the earliest suffix of each interval that touches a range boundary stays unresolved (`open`) and moves
    to the next level, so the search scales to intervals of any size.
    """
    pending = suffixes.withColumn("repeated", F.lit(0))
    n_suffixes = suffixes.count()
    width = LEAF_PLACES
    resolved = []
    while True:
        ranges = pending.select(
            "place",
            "at",
            "lcp",
            "repeated",
            F.expr(f"place DIV {width}").alias("range"),
        )
        results = ranges.groupBy("range").applyInArrow(_search_range, CANDIDATE_SCHEMA)
        if width > n_suffixes:
            return reduce(DataFrame.union, resolved, results).select("at", "repeated")
        results = store(results)
        resolved.append(results.where("NOT open"))
        pending = results.where("open")
        width = width * FAN_IN


def _search_range(rows: pa.Table) -> pa.Table:
    ranks, positions, lcp, repeat_lengths, _ = (
        column.to_numpy().astype(np.int64) for column in rows.sort_by("place").columns
    )
    next_lcp = np.append(lcp[1:], np.iinfo(np.int64).max)
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], next_lcp[::-1])[::-1]
    repeat_lengths = np.max([repeat_lengths, left_lcp, right_lcp], axis=0)
    is_unresolved = repeat_lengths < np.maximum(
        np.minimum.accumulate(lcp), np.minimum.accumulate(next_lcp[::-1])[::-1]
    )
    lcp[is_unresolved] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_unresolved)[:-1] + 1)
    )
    return pa.table(
        {
            "place": ranks,
            "at": positions,
            "lcp": lcp,
            "repeated": repeat_lengths,
            "open": is_unresolved,
        }
    )


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> list[int]:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller position."""
    stack, lengths = [], []
    for position, length in zip(positions.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            length = min(length, stack.pop()[1])
        stack.append((position, length if stack else 0))
        lengths.append(stack[-1][1])
    return lengths


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("end").orderBy("at")


def _rank_suffixes(symbols: DataFrame, store: Store) -> DataFrame:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993). The sort key `ranks` has one entry per round.

    Each round doubles the prefix width and ranks prefixes by the ranks of their two halves. Only distinct keys are
    sorted, so duplicates add no sorting cost. A suffix is no longer ranked once its prefix reaches the sequence end.
    """
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    prefix = F.collect_list("symbol").over(
        _sequence_window().rowsBetween(0, INITIAL_PREFIX_WIDTH - 1)
    )
    ranked = _append_rank(
        symbols.withColumns({"ranks": F.array().cast("array<bigint>"), "key": prefix}),
        store,
    )
    width, finished = INITIAL_PREFIX_WIDTH, []
    while width < max_length:
        ranked = store(ranked)
        finished.append(ranked.where(F.col("length") <= width))
        unfinished = ranked.where(F.col("length") > width)
        can_extend = F.col("end") - F.col("at") > width
        sort_key = F.concat(
            F.slice("ranks", -1, 1), F.lead("ranks", width).over(_sequence_window())
        )
        ranked = _append_rank(
            unfinished.withColumn("key", sort_key).where(can_extend), store
        )
        ranked = ranked.unionByName(unfinished.where(~can_extend))
        width = 2 * width
    return reduce(DataFrame.unionByName, finished, ranked)


def _append_rank(keyed: DataFrame, store: Store) -> DataFrame:
    key_ranks = store(
        split_into_ordered_chunks(keyed.select("key").distinct(), ["key"]).drop("chunk")
    )
    return (
        keyed.join(key_ranks, "key")
        .withColumn("ranks", F.array_append("ranks", F.col("position")))
        .drop(*key_ranks.columns)
    )


def _compute_lcp(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute LCP lengths, comparing symbols only where a match starts. Within a match, each LCP is the previous minus 1.

    The ranks bound each comparison by twice its result, and those results sum to O(n log n) (Kärkkäinen,
    Manzini and Puglisi, 2009), so even very long sequences are not shuffled once per suffix.
    """
    window = _sequence_window()
    position = F.col("at")
    predecessor = F.col("above")
    match_extends = (predecessor["symbol"] == F.col("symbol")) & (
        predecessor["at"] + 1 < predecessor["end"]
    )
    next_pair = F.when(match_extends, F.array(position + 1, predecessor["at"] + 1))
    is_continuation = (
        F.lag(next_pair).over(window).eqNullSafe(F.array(position, predecessor["at"]))
    )
    max_lcp = F.when(
        ~is_continuation,
        INITIAL_PREFIX_WIDTH
        * F.pow(2, _common_prefix_length(F.col("ranks"), predecessor["ranks"])),
    )
    pairs = pairs.withColumns(
        {"depth": max_lcp.cast("int"), "above": predecessor.dropFields("ranks")}
    )

    def slice_prefix(start: Column, end: Column) -> Column:
        """Slice the prefix immediately after the join to avoid copying the full sequence into each row."""
        return evaluate_once(
            F.slice("sequence", (start - end).cast("int"), F.col("depth"))
        )

    ordered_symbols = F.sort_array(F.collect_list(F.struct("at", "symbol")))["symbol"]
    sequences = symbols.groupBy("end").agg(ordered_symbols.alias("sequence"))
    pairs = (
        pairs.join(sequences, "end")
        .withColumn("own", slice_prefix(position, F.col("end")))
        .drop("sequence")
    )
    pairs = pairs.withColumn("above_end", predecessor["end"]).join(
        sequences.toDF("above_end", "sequence"), "above_end"
    )
    pairs = pairs.withColumn(
        "other", slice_prefix(predecessor["at"], predecessor["end"])
    )
    match_end = position + _common_prefix_length(F.col("own"), F.col("other"))
    matches = pairs.select(
        "place",
        "at",
        "end",
        predecessor["at"].alias("before"),
        match_end.alias("reach"),
    )
    return matches.select(
        "place",
        "at",
        "before",
        (F.last("reach", ignorenulls=True).over(window) - position).alias("lcp"),
    )


def _common_prefix_length(first: Column, second: Column) -> Column:
    is_equal = F.zip_with(first, second, lambda left, right: left.eqNullSafe(right))
    return F.array_position(F.array_append(is_equal, False), False) - 1
