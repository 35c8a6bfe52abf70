"""Exact substring deduplication: remove long byte strings seen earlier in the corpus, using run-length indexes.

A *window* is a substring of the minimum removable length. The corpus is sharded to co-locate identical windows:

1. A window's *anchor* (minimiser) is its lowest-hashing substring of about half its length, so identical windows
   share an anchor. Windows whose anchor is unique in the corpus cannot repeat and are filtered out.
2. Each remaining anchor is assigned to one bucket (`home`), normally a chunk of one document that contains it.
   Consecutive windows in the same bucket are shuffled as one passage, and identical passages are deduplicated,
   so buckets are small and repetitive.
3. Tasks index their buckets' passages, stream the matching statistics and emit each window's first occurrence.
   Oversized buckets, such as a phrase in millions of contexts, fall back to a group-by on individual windows.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions.lists import coalesce_to_empty
from decklens.llm import tallies
from decklens.llm.documents import KEY_TYPE, join_document_attributes, document_key
from decklens.llm.run_length_index import RunLengthIndex
from decklens.llm.tallies import (
    Totals,
    factorise_keys,
    pack,
    message_schema,
    build_shard_messages,
    tally,
    unpack,
    map_blocks_with_totals,
)
from decklens.llm.tokens import (
    HASH_MULTIPLIER,
    Lists,
    concat_ranges,
    find_run_boundaries,
    mix64,
    slice_by_bytes,
    rolling_hashes,
)
from decklens.operators.joins import Lookup
from decklens.operators.scratch import scratch_table, temporary_tables
from decklens.schemas import Batches

HOME_STRETCH_BYTES = 1 << 14
# An anchor with more occurrences than this gets a dedicated bucket.
SHARED_HOME_COPIES = 64
MAX_HOME_BYTES = 1 << 20
PASSAGE_WINDOWS = 2048
SHARD_BYTES = 1 << 19
ANCHOR_SLICE_BYTES = 1 << 16

BLOCKS = f"block bigint, n_anchors bigint, docs array<{KEY_TYPE}>, sizes binary, anchors array<bigint>, widths binary"
CANDIDATE_SCHEMA = f"doc {KEY_TYPE}, candidates array<struct<start: bigint, end: bigint, home: bigint>>"
WINDOW_SCHEMA = f"doc {KEY_TYPE}, start bigint, end bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add or replace `removed` (the maximal duplicate byte spans in `text`) and `kept` (the remaining bytes).

    A byte is removed if it lies in a substring of `min_bytes` UTF-8 bytes that also starts earlier, in the same
    or a preceding document. Substrings never cross documents and are matched against the original input. A span
    boundary may split a multi-byte character, which `make_valid_utf8` repairs. Null text is treated as empty,
    duplicate rows get the same result, and null ids sort last. Texts are never truncated for the search, other
    columns are preserved, and empty input gives empty output.
    """
    texts = docs.select(document_key(), F.col("text").cast("binary").alias("text"))
    with temporary_tables(docs.sparkSession) as store:
        with temporary_tables(docs.sparkSession) as store_intermediate:
            blocks = store_intermediate(
                texts.mapInArrow(
                    partial(_build_anchor_blocks, min_bytes, tallies.BLOCK_BYTES),
                    BLOCKS,
                )
            )
            shards = tallies.choose_shard_count(
                docs.sparkSession, blocks.agg(F.sum("n_anchors")).first()[0] or 0
            )
            messages = blocks.mapInArrow(
                partial(_build_anchor_messages, shards), message_schema("count", "home")
            )
            anchors = store_intermediate(
                tally(messages, count=np.add, home=np.minimum).drop("owner")
            )
            candidates = store(
                map_blocks_with_totals(
                    blocks, [anchors], _find_candidate_ranges, CANDIDATE_SCHEMA
                ).dropDuplicates(["doc"])
            )
        first_occurrences = _find_first_occurrences(
            store(_extract_distinct_passages(texts, candidates, min_bytes)), min_bytes
        )
        first_occurrences = first_occurrences.groupBy("doc").agg(
            F.collect_list(F.struct("start", "end")).alias("fresh")
        )
        spans = F.arrow_udf(
            lambda ranges, first_ranges: _compute_repeated_spans(
                min_bytes, ranges, first_ranges
            ),
            SPANS_TYPE,
        )("candidates", "fresh")
        removed = scratch_table(
            candidates.join(first_occurrences, "doc", "left").select(
                "doc", spans.alias("removed")
            )
        )
    annotated = join_document_attributes(docs, removed).withColumn(
        "removed", coalesce_to_empty("removed")
    )
    return annotated.withColumn(
        "kept",
        _remove_spans(F.coalesce("text", F.lit("")).cast("binary"), F.col("removed")),
    )


def _build_anchor_blocks(min_bytes: int, block_bytes: int, batches: Batches) -> Batches:
    for block_id, block in tallies.split_into_blocks(batches, block_bytes):
        parts = [
            _segment_by_anchor(block["text"][rows], min_bytes)
            for rows in slice_by_bytes(block["text"], ANCHOR_SLICE_BYTES)
        ]
        sizes, anchors, widths = map(np.concatenate, zip(*parts))
        yield pa.record_batch(
            {"block": [block_id], "n_anchors": [len(anchors)]}
            | {
                "docs": pa.ListArray.from_arrays([0, len(block)], block["doc"]),
                "sizes": pack(sizes),
            }
            | {
                "anchors": Lists.of_sizes(anchors, [len(anchors)]).to_arrow(),
                "widths": pack(widths),
            }
        )


def _segment_by_anchor(
    texts: pa.Array, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text's windows into segments that share an anchor. Return segment counts per text, anchors and widths."""
    text_bytes = Lists.of_bytes(texts)
    anchor_bytes = ceil(min_bytes * 0.48)
    hashes = rolling_hashes(text_bytes.values, anchor_bytes) * np.uint64(
        HASH_MULTIPLIER
    )
    min_hashes, covered = hashes, 1
    while step := min(covered, min_bytes - anchor_bytes + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    has_window = text_bytes.sizes() >= min_bytes
    starts = text_bytes.offsets[:-1][has_window]
    ends = text_bytes.offsets[1:] - min_bytes + 1
    boundaries = find_run_boundaries(
        min_hashes,
        np.concatenate(
            [
                starts,
                ends[has_window],
                _compute_passage_splits(starts, ends[has_window]),
            ]
        ),
    )
    # In periodic text an anchor recurs within one segment. Split that segment once so the anchor counts as repeated.
    is_recurrence = hashes[covered - 1 :] == min_hashes
    is_recurrence[boundaries[:-1]] = False
    recurrences = np.flatnonzero(is_recurrence)
    boundaries = np.sort(
        np.append(
            boundaries,
            recurrences[
                find_run_boundaries(np.searchsorted(boundaries, recurrences))[:-1]
            ],
        )
    )

    rows = np.searchsorted(text_bytes.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < ends[rows]
    return (
        np.bincount(rows[in_bounds], minlength=len(texts)),
        mix64(min_hashes[boundaries[:-1][in_bounds]]),
        np.diff(boundaries)[in_bounds],
    )


def _compute_passage_splits(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    split_counts = (ends - starts - 1) // PASSAGE_WINDOWS
    return (
        np.repeat(starts, split_counts)
        + concat_ranges(np.ones_like(split_counts), split_counts) * PASSAGE_WINDOWS
    )


def _read_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document keys and each segment's document index, start offset, window count and anchor."""
    widths = Lists.of_sizes(
        unpack(block["widths"]).values.view(np.int64), unpack(block["sizes"]).values
    )
    cumulative_widths = np.append(0, np.cumsum(widths.values))
    starts = cumulative_widths[:-1] - np.repeat(
        cumulative_widths[widths.offsets[:-1]], widths.sizes()
    )
    anchors = Lists.of_arrow(block["anchors"]).values.view(np.uint64)
    return block["docs"][0].values, widths.rows(), starts, widths.values, anchors


def _build_anchor_messages(shards: int, batches: Batches) -> Batches:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        docs, rows, starts, _, anchors = _read_block(block)
        keys, key_indices = factorise_keys(anchors)
        chunk_ids = (
            docs.field("text_hash").to_numpy()[rows] + starts // HOME_STRETCH_BYTES
        ).view(np.uint64)
        buckets = np.full(len(keys), np.iinfo(np.uint64).max)
        np.minimum.at(buckets, key_indices, chunk_ids)
        yield build_shard_messages(
            block["block"][0].as_py(),
            shards,
            keys,
            count=np.bincount(key_indices),
            home=buckets,
        )


def _find_candidate_ranges(block: pa.Table, totals: list[Totals]) -> pa.Table:
    """Return each document's ranges of consecutive windows that may be duplicates and share a bucket."""
    docs, rows, starts, widths, anchors = _read_block(block)
    key_indices = factorise_keys(anchors)[1]
    counts = totals[0]["count"][key_indices]
    buckets = np.where(
        counts > SHARED_HOME_COPIES, anchors, totals[0]["home"][key_indices]
    ).view(np.int64)
    boundaries = find_run_boundaries(
        buckets,
        np.append(
            find_run_boundaries(counts > 1),
            np.flatnonzero(starts % PASSAGE_WINDOWS == 0),
        ),
    )
    first, last = (
        indices[counts[boundaries[:-1]] > 1]
        for indices in (boundaries[:-1], boundaries[1:] - 1)
    )
    ranges = pa.record_batch(
        {
            "start": starts[first],
            "end": starts[last] + widths[last],
            "home": buckets[first],
        }
    )
    doc_offsets = find_run_boundaries(rows[first])
    candidates = pa.ListArray.from_arrays(doc_offsets, ranges.to_struct_array())
    return pa.table(
        {"doc": docs.take(rows[first][doc_offsets[:-1]]), "candidates": candidates}
    )


def _extract_distinct_passages(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the distinct passages in each bucket, with the location of their first occurrence as `origin`."""
    passage = F.substring(
        "text", F.col("start") + 1, F.col("end") - F.col("start") + min_bytes - 1
    ).alias("passage")
    ranges = texts.join(candidates.hint("shuffle_hash"), "doc").select(
        "doc", "text", F.inline("candidates")
    )
    return ranges.groupBy("home", passage).agg(
        F.min(F.struct("doc", "start")).alias("origin")
    )


def _find_first_occurrences(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ranges of windows that have no earlier occurrence."""
    size = F.sum(F.length("passage")).alias("size")
    oversized_buckets = Lookup(
        passages.groupBy("home").agg(size).where(F.col("size") > MAX_HOME_BYTES), "home"
    )
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    shard = F.pmod(
        F.xxhash64("home"),
        F.lit(
            max(ceil((passages.agg(size).first()[0] or 0) / SHARD_BYTES), parallelism)
        ),
    )
    sharded = oversized_buckets.join(passages, "anti").select(
        shard.alias("shard"), "origin.*", "passage"
    )
    index_results = sharded.groupBy("shard").applyInArrow(
        lambda rows: _index_shard(min_bytes, rows), WINDOW_SCHEMA
    )

    offsets = F.explode(F.sequence(F.lit(0), F.length("passage") - min_bytes)).alias(
        "shift"
    )
    windows = oversized_buckets.join(passages, "semi").select(
        "origin.*", "passage", offsets
    )
    window_hash = F.unhex(F.md5(F.substring("passage", F.col("shift") + 1, min_bytes)))
    origin = F.struct("doc", (F.col("start") + F.col("shift")).alias("start"))
    fallback_results = (
        windows.groupBy(window_hash)
        .agg(F.min(origin).alias("origin"))
        .select("origin.*")
    )
    return index_results.union(fallback_results.withColumn("end", F.col("start") + 1))


def _index_shard(min_bytes: int, shard: pa.Table) -> pa.Table:
    sort_keys = [
        (name, "ascending")
        for name in ("doc.unnumbered", "doc.doc_id", "doc.text_hash", "start")
    ]
    shard = shard.take(pc.sort_indices(shard.flatten(), sort_keys))
    index = RunLengthIndex.build(Lists.of_bytes(shard["passage"].combine_chunks()))
    starts, ends = (
        np.flatnonzero(np.diff(index.first_occurrences(min_bytes), prepend=False))
        .reshape(-1, 2)
        .T
    )
    passage_indices = np.searchsorted(index.text.offsets, starts, "right") - 1
    shift = (
        shard["start"].to_numpy()[passage_indices] - index.text.offsets[passage_indices]
    )
    return pa.table(
        {
            "doc": shard["doc"].take(passage_indices),
            "start": starts + shift,
            "end": ends + shift,
        }
    )


def _compute_repeated_spans(
    min_bytes: int, candidates: pa.Array, first_occurrences: pa.Array
) -> pa.Array:
    """Merge each document's candidate windows, excluding first occurrences, into maximal byte spans."""

    def encode_endpoints(ranges: pa.Array, field_name: str) -> np.ndarray:
        return (
            pc.list_parent_indices(ranges).to_numpy() << 32
            | ranges.flatten().field(field_name).to_numpy()
        )

    # First occurrences lie within the candidate ranges, so they can be subtracted by swapping their starts and ends.
    starts = np.sort(
        np.append(
            encode_endpoints(candidates, "start"),
            encode_endpoints(first_occurrences, "end"),
        )
    )
    ends = np.sort(
        np.append(
            encode_endpoints(candidates, "end"),
            encode_endpoints(first_occurrences, "start"),
        )
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + min_bytes - 1
    is_span_start = starts > np.append(-1, ends[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.record_batch(
        {"start": starts & 0xFFFFFFFF, "end": ends & 0xFFFFFFFF}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, np.arange(len(candidates) + 1) << 32), spans
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def join_remaining_bytes(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content).cast("bigint"))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    # Bind the bytes to a lambda argument so they are copied out of the row once rather than once per span.
    return F.transform(F.array(data), join_remaining_bytes)[0]
