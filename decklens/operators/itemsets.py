"""Exact frequent itemset mining, partitioned by each itemset's least frequent item.

Work is partitioned as in parallel FP-growth, but each item's baskets are shuffled and counted as bitmaps (Eclat). An
FP-tree needs one node per item per basket once baskets diverge, whereas an item's bitmaps need at most about one bit
per occurrence of a more frequent item.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.operators.parameters import collect_parameters
from decklens.schemas import Batches

BITMAP_BLOCK_SCHEMA = pa.schema(
    {"rank": pa.int32(), "partners": pa.list_(pa.int32()), "bits": pa.binary()}
)
ITEMSET_SCHEMA = pa.schema({"items": pa.list_(pa.int32()), "baskets": pa.int64()})
ROWS_PER_BATCH = 1000


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return the itemsets of size two or more that occur in at least `min_support_count` baskets.

    Each output row has the `items` in ascending order and their support count in `baskets`.
    Each input basket's `items` must be distinct, non-null integers. The input is scanned twice.
    """
    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    frequent_items = collect_parameters(
        item_counts.where(F.col("count") >= min_support_count)
    )
    ranked = frequent_items.sort_values(["count", "item"], ascending=False)[
        "item"
    ].to_numpy(np.int32)

    def mine_group(batches: Batches) -> Batches:
        return _to_record_batches(
            _mine_itemsets_for_item(batches, ranked, min_support_count), ITEMSET_SCHEMA
        )

    bitmap_blocks = baskets.select("items").mapInArrow(
        partial(_encode_baskets, ranked), "rank int, partners array<int>, bits binary"
    )
    return bitmap_blocks.groupBy("rank").applyInArrow(
        mine_group, "items array<int>, baskets bigint"
    )


def _encode_baskets(ranked: np.ndarray, batches: Batches) -> Batches:
    return _to_record_batches(
        (
            block
            for batch in batches
            for block in _build_bitmap_blocks(batch["items"], ranked)
        ),
        BITMAP_BLOCK_SCHEMA,
    )


def _build_bitmap_blocks(
    baskets: pa.Array, ranked: np.ndarray
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Yield a `(rank, partners, bits)` block per item, where partners are its more frequent co-occurring items.

    Each partner's bitmap has one bit for every basket that contains the item.
    """
    ranks = pc.index_in(baskets.flatten(), pa.array(ranked)).fill_null(-1).to_numpy()
    basket_indices = pc.list_parent_indices(baskets).to_numpy()[ranks >= 0]
    ranks = ranks[ranks >= 0]
    ranks = ranks[np.lexsort((ranks, basket_indices))]
    offsets_in_basket = np.arange(len(basket_indices)) - np.searchsorted(
        basket_indices, basket_indices
    )
    for rank, positions in enumerate(
        np.split(np.argsort(ranks, kind="stable"), np.cumsum(np.bincount(ranks)))
    ):
        prefix_lengths = offsets_in_basket[positions]
        if prefix_lengths.any():
            column_indices = np.repeat(np.arange(len(positions)), prefix_lengths)
            prefix_ranks = ranks[
                np.arange(len(column_indices))
                + (positions - np.cumsum(prefix_lengths))[column_indices]
            ]
            is_partner = np.bincount(prefix_ranks) > 0
            incidence = np.zeros((is_partner.sum(), len(positions)), bool)
            incidence[np.cumsum(is_partner)[prefix_ranks] - 1, column_indices] = True
            yield rank, np.flatnonzero(is_partner).astype(np.int32), np.packbits(
                incidence, axis=1
            ).tobytes()


def _mine_itemsets_for_item(
    batches: Batches, ranked: np.ndarray, min_support_count: int
) -> Iterator[tuple[list[int], int]]:
    """Concatenate one item's bitmap blocks and mine the itemsets in which it is the least frequent item."""
    blocks = []
    is_partner = np.zeros(len(ranked), bool)
    for batch in batches:
        item = int(ranked[batch["rank"][0].as_py()])
        for partners, packed_bits in zip(
            batch["partners"].to_numpy(zero_copy_only=False), batch["bits"].to_pylist()
        ):
            blocks.append(
                (
                    partners.copy(),
                    np.frombuffer(packed_bits, np.uint8).reshape(len(partners), -1),
                )
            )
            is_partner[partners] = True
    end_offsets = np.cumsum([block.shape[1] for _, block in blocks])
    rank_to_row = np.cumsum(is_partner) - 1
    bitmaps = np.zeros((is_partner.sum(), -(-end_offsets[-1] // 8)), np.uint64)
    for end, (partners, block) in zip(end_offsets, blocks):
        bitmaps.view(np.uint8)[
            rank_to_row[partners], end - block.shape[1] : end
        ] = block
    return _extend_itemset([item], ranked[is_partner], bitmaps, min_support_count)


def _extend_itemset(
    prefix: list[int], items: np.ndarray, bitmaps: np.ndarray, min_support_count: int
) -> Iterator[tuple[list[int], int]]:
    """Recursively yield the frequent itemsets that extend `prefix` with some of `items`, with their support counts.

    Each row of `bitmaps` marks the baskets that contain both `prefix` and the corresponding item.
    """
    counts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    frequent_indices = np.argsort(-counts)[
        : np.count_nonzero(counts >= min_support_count)
    ]
    items = items[frequent_indices]
    bitmaps = bitmaps[frequent_indices]
    for index, (item, count) in enumerate(
        zip(items.tolist(), counts[frequent_indices].tolist())
    ):
        itemset = sorted([*prefix, item])
        yield itemset, count
        if index:
            yield from _extend_itemset(
                itemset,
                items[:index],
                bitmaps[:index] & bitmaps[index],
                min_support_count,
            )


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
