"""Corpus-wide aggregation for keys that occur about once per word, such as n-grams.

Shuffling one row per occurrence would move many times the size of the corpus. Instead, each task pre-aggregates
a *block* of a few megabytes of text and emits its distinct 64-bit keys as packed arrays: one *message* per
*shard* of the key range. Each shard aggregates its messages and replies to each with the totals for its keys.
This also limits skew: however frequent a key is, its shard receives it at most once per block.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.tokens import Lists, find_run_boundaries, slice_by_bytes
from decklens.schemas import Batches

BLOCK_BYTES = 8 << 20
KEYS_PER_SHARD = 1_000_000
NO_REPLY = -1

Totals = dict[str, np.ndarray]


def split_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a task's rows into blocks by `text` size, each with an ID that is unique across tasks."""
    blocks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], block_bytes)
    )
    return enumerate(blocks, TaskContext.get().partitionId() << 24)


def choose_shard_count(spark: SparkSession, keys: int) -> int:
    """Return a shard count that keeps shards small and is at least the default parallelism."""
    return max(ceil(keys / KEYS_PER_SHARD), spark.sparkContext.defaultParallelism)


def pack(numbers: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """Encode 64-bit integers as base-128 varints: one binary per row, or a single one if `offsets` is omitted."""
    remaining = numbers.view(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    starts = Lists.of_sizes(remaining, widths).offsets
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        data[positions] = remaining.astype(np.uint8) | 128
        remaining = remaining >> 7
        positions = positions + 1
        if not remaining.all():
            remaining, positions = (
                remaining[has_more := remaining != 0],
                positions[has_more],
            )
    data[starts[1:] - 1] &= 127
    byte_offsets = starts[[0, -1] if offsets is None else offsets].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def unpack(packed: pa.Array | pa.ChunkedArray) -> Lists:
    """Decode each binary produced by `pack` into a list of unsigned integers."""
    data, offsets = Lists.of_bytes(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    last_positions = np.flatnonzero(data < 128)
    widths = np.diff(last_positions, prepend=-1)
    numbers = data[last_positions].astype(np.uint64)
    for digit in range(1, widths.max(initial=0)):
        pending = (
            slice(None) if digit < widths.min() else np.flatnonzero(widths > digit)
        )
        numbers[pending] = (
            numbers[pending] << 7 | data[last_positions[pending] - digit] & 127
        )
    return Lists(numbers, np.searchsorted(last_positions, offsets))


def factorise_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input key among them."""
    # Sorting with the index in the low bits is several times faster than argsort and leaves the keys nearly sorted.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = np.sort(sorted_keys, kind="stable")
    boundaries = find_run_boundaries(sorted_keys)
    codes = np.empty(len(keys), np.int32)
    codes[order] = Lists(order, boundaries).rows()
    return sorted_keys[boundaries[:-1]], codes


def message_schema(*values: str) -> str:
    return ", ".join(
        [
            "block bigint, shard bigint, keys binary",
            *[f"{name} binary" for name in values],
        ]
    )


def build_shard_messages(
    block: int, num_shards: int, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Partition a block's sorted distinct keys and their 64-bit values by shard. Keys are delta-encoded."""
    shard_ids = ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
    boundaries = find_run_boundaries(shard_ids)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[boundaries[:-1]] = keys[boundaries[:-1]]
    packed = {
        name: pack(column, boundaries)
        for name, column in ({"keys": deltas} | values).items()
    }
    return pa.record_batch(
        {
            "block": np.full(len(boundaries) - 1, block),
            "shard": shard_ids[boundaries[:-1]],
        }
        | packed
    )


def tally(sent: DataFrame, **combiners: np.ufunc) -> DataFrame:
    """Aggregate each named value by key and reply to every message whose block ID is not `NO_REPLY`.

    A summed value may be null in a message. Replies also include `owner`, which is 1 for exactly one block per key.
    """

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("block")
        deltas = unpack(shard["keys"])
        prefix_sums = np.append(np.uint64(0), np.cumsum(deltas.values))
        keys = prefix_sums[1:] - np.repeat(
            prefix_sums[deltas.offsets[:-1]], deltas.sizes()
        )
        order = np.argsort(keys, kind="stable")
        boundaries = find_run_boundaries(keys[order])
        group_ids = np.empty(len(keys), np.int64)
        group_ids[order] = Lists(order, boundaries).rows()

        needs_reply = shard["block"].to_numpy() != NO_REPLY
        requested = Lists.of_sizes(
            np.flatnonzero(np.repeat(needs_reply, deltas.sizes())),
            deltas.sizes()[needs_reply],
        )
        group_ids = group_ids[requested.values]
        replies = shard.select(["block", "shard"]).filter(needs_reply)
        for name, combiner in combiners.items():
            values = np.zeros(len(keys), np.uint64)
            values[np.repeat(shard[name].is_valid().to_numpy(), deltas.sizes())] = (
                unpack(shard[name]).values
            )
            totals = combiner.reduceat(values[order], boundaries[:-1])
            replies = replies.append_column(
                name, pack(totals[group_ids], requested.offsets)
            )
        is_owner = (order[boundaries[:-1]][group_ids] == requested.values).astype(
            np.uint64
        )
        return replies.append_column("owner", pack(is_owner, requested.offsets))

    schema = ", ".join(
        [
            "block bigint, shard bigint",
            *[f"{name} binary" for name in (*combiners, "owner")],
        ]
    )
    return sent.groupBy("shard").applyInArrow(aggregate_shard, schema)


def map_blocks_with_totals(
    blocks: DataFrame,
    tallies: list[DataFrame],
    map_block: Callable[[pa.Table, list[Totals]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `map_block` with each block's row and its totals from each tally, in the order of the block's keys."""
    value_columns = [tally_df.drop("block", "shard").columns for tally_df in tallies]

    def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        by_tally = [
            replies.filter(pc.field("tally") == index).sort_by("shard")
            for index in range(len(value_columns))
        ]
        return map_block(
            block,
            [
                {name: unpack(rows[name]).values for name in names}
                for rows, names in zip(by_tally, value_columns)
            ],
        )

    tagged_tallies = [
        tally_df.withColumn("tally", F.lit(index))
        for index, tally_df in enumerate(tallies)
    ]
    replies = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_tallies,
    )
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
