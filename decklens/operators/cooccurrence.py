"""Item co-occurrence counts over array columns, without exploding each array into pairs.

Each task pre-aggregates its arrays into an item-by-item matrix of bounded size and emits only the matrix cells.
Shuffle size therefore scales with the number of tasks and the catalogue size, not with the number of input rows.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.statistics import sum_columns
from decklens.schemas import Batches

BUFFER_CELLS = 2_000_000
DENSITY_THRESHOLD = 0.08
CELLS_PER_BATCH = 20_000

# Matrix cells in coordinate (COO) format: lower item codes, higher item codes, and the values to add per weight.
Cells = tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]


def gram_matrix(
    rows: DataFrame,
    items: Column,
    weights: dict[str, Column],
    amounts: Column | None = None,
) -> DataFrame:
    """Sum each weight over the rows containing both items, for each pair `item_a <= item_b`.

    `items` must be an array of distinct, non-null strings. If `amounts` is given (one value per item),
    a row's weight is multiplied by the amounts of both items.
    """
    input_columns = [
        items.alias("items"),
        *[weight.cast("double").alias(name) for name, weight in weights.items()],
    ]
    if amounts is not None:
        input_columns.append(amounts.cast("array<double>").alias("amounts"))
    schema = ", ".join(
        ["a string", "b string", *[f"{name} double" for name in weights]]
    )
    partial_sums = rows.select(*input_columns).mapInArrow(
        partial(_aggregate_partition_cells, list(weights), BUFFER_CELLS), schema
    )
    pair_key = F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")
    return partial_sums.groupBy(*pair_key).agg(*sum_columns(*weights))


def count_pairs(
    rows: DataFrame, items: Column, conditions: dict[str, Column]
) -> DataFrame:
    """Count the rows that match each condition and contain both items, for each pair `item_a < item_b`.

    The marginal counts for each item are returned in columns suffixed `_a` and `_b`.
    """
    cells = gram_matrix(rows, items, conditions)
    is_diagonal = F.col("item_a") == F.col("item_b")
    marginals = {
        f"{name}_{side}": F.max(F.when(is_diagonal, F.col(name))).over(
            Window.partitionBy(f"item_{side}")
        )
        for side in "ab"
        for name in conditions
    }
    counts = cells.withColumns(
        {name: F.col(name).cast("bigint") for name in conditions}
    )
    return counts.withColumns(marginals).where(~is_diagonal)


def _aggregate_partition_cells(
    names: list[str], buffer_cells: int, batches: Batches
) -> Batches:
    """Sum a partition's pair weights, using a fixed-size dense matrix for the first items seen and a buffer for the rest."""
    item_codes: dict[str, int] = {}
    dense_dim = isqrt(buffer_cells // 2)
    dense_sums = {name: np.zeros(dense_dim * dense_dim) for name in names}
    is_populated = np.zeros(dense_dim * dense_dim, bool)
    buffer: list[pa.Table] = []
    for batch in batches:
        for low, high, values in _compute_batch_cells(batch, names, item_codes):
            in_dense = high < dense_dim
            flat_indices = (low * dense_dim + high)[in_dense]
            is_populated[flat_indices] = True
            for name in names:
                np.add.at(dense_sums[name], flat_indices, values[name][in_dense])
            if in_dense.all():
                continue
            buffer.append(
                pa.table({"cell": low << 32 | high} | values).filter(~in_dense)
            )
            if sum(map(len, buffer)) > buffer_cells:
                buffer = [_merge_cell_sums(buffer, names)]
                if len(buffer[0]) > buffer_cells // 2:
                    yield from _decode_cells(buffer.pop(), item_codes)
    if buffer:
        yield from _decode_cells(_merge_cell_sums(buffer, names), item_codes)
    low, high = is_populated.reshape(dense_dim, dense_dim).nonzero()
    yield from _decode_cells(
        pa.table(
            {"cell": low << 32 | high}
            | {name: dense_sums[name][is_populated] for name in names}
        ),
        item_codes,
    )


def _compute_batch_cells(
    batch: pa.RecordBatch, names: list[str], item_codes: dict[str, int]
) -> Iterator[Cells]:
    """Yield a batch's cell values, using a matrix product if it is dense, or else pairing items at increasing offsets."""
    encoded = batch["items"].flatten().dictionary_encode()
    codes = np.array(
        [
            item_codes.setdefault(item, len(item_codes))
            for item in encoded.dictionary.to_pylist()
        ],
        np.int64,
    )
    item_indices = encoded.indices.to_numpy()
    row_indices = pc.list_parent_indices(batch["items"]).to_numpy()
    amounts = (
        batch["amounts"].flatten().to_numpy()
        if "amounts" in batch.schema.names
        else np.ones(len(item_indices))
    )
    weights = {name: batch[name].to_numpy() for name in names}

    def build_cells(
        a: np.ndarray, b: np.ndarray, values: dict[str, np.ndarray]
    ) -> Cells:
        return np.minimum(codes[a], codes[b]), np.maximum(codes[a], codes[b]), values

    if len(item_indices) > DENSITY_THRESHOLD * len(batch) * len(codes):
        incidence, matrix = np.zeros((2, len(batch), len(codes)))
        incidence[row_indices, item_indices], matrix[row_indices, item_indices] = (
            1,
            amounts,
        )
        a, b = np.triu(incidence.T @ incidence).nonzero()
        yield build_cells(
            a,
            b,
            {
                name: (matrix.T * weight @ matrix)[a, b]
                for name, weight in weights.items()
            },
        )
        return
    left, right, list_end = (
        np.arange(len(item_indices)),
        np.arange(len(item_indices)),
        np.searchsorted(row_indices, row_indices, side="right"),
    )
    while len(left):
        product = amounts[left] * amounts[right]
        yield build_cells(
            item_indices[left],
            item_indices[right],
            {
                name: weight[row_indices[left]] * product
                for name, weight in weights.items()
            },
        )
        has_next = right + 1 < list_end[left]
        left, right = left[has_next], right[has_next] + 1


def _merge_cell_sums(tables: list[pa.Table], names: list[str]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("cell", use_threads=False)
        .aggregate([(n, "sum") for n in names])
    )
    return pa.table(
        {"cell": sums["cell"]} | {name: sums[f"{name}_sum"] for name in names}
    )


def _decode_cells(cells: pa.Table, item_codes: dict[str, int]) -> Batches:
    items = pa.array(list(item_codes), pa.string())
    for batch in cells.to_batches(CELLS_PER_BATCH):
        packed_keys = batch["cell"].to_numpy()
        pairs = {
            "a": items.take(packed_keys >> 32),
            "b": items.take(packed_keys & 0xFFFFFFFF),
        }
        yield pa.record_batch(
            pairs | {name: batch[name] for name in cells.column_names[1:]}
        )
