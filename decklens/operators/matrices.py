"""Solve linear systems over an item catalogue while keeping the matrix distributed.

Only the diagonal and a fixed-size leading block are collected to the driver, where they precondition a conjugate
gradient solver. A catalogue that fits in the block converges in one step; a long tail of rare items adds a few passes.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from decklens.operators.parameters import collect_parameters, sum_vectors
from decklens.operators.scratch import checkpoint
from decklens.schemas import Batches

LEADING_ITEMS = 1000
MAX_STEPS = 1000


def symmetric_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by eigendecomposition.

    Avoids `np.linalg.inv`: with some OpenBLAS builds it hangs on a matrix of about a hundred rows
    once the process has forked, as PySpark does to start the JVM.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors / eigenvalues @ eigenvectors.T


class SymmetricMatrix:
    """A matrix of `gram_matrix` entries restricted to `items`, which are ordered by descending frequency."""

    def __init__(self, entries_df: DataFrame, value: str, items: pd.Index):
        item_names = pa.array(items, pa.string())
        head_size = min(len(items), LEADING_ITEMS)

        def index_items(batches: Batches) -> Batches:
            for batch in batches:
                indices = {
                    side: pc.index_in(batch[f"item_{side}"], item_names)
                    for side in "ab"
                }
                yield pa.record_batch(indices | {"value": batch[value]}).drop_null()

        entries_df = entries_df.select("item_a", "item_b", value).mapInArrow(
            index_items, "a int, b int, value double"
        )
        self._size = len(items)
        self._head = np.zeros((head_size, head_size))
        self._tail = None
        if len(items) > head_size:
            entries_df = checkpoint(entries_df)
            self._tail = entries_df.where(f"greatest(a, b) >= {head_size}")
        entries_pdf = collect_parameters(
            entries_df.where(f"greatest(a, b) < {head_size} OR a = b")
        )
        a, b, values = (entries_pdf[name].to_numpy() for name in entries_pdf)
        self._diagonal = np.bincount(a, values * (a == b), len(items))
        in_head = a < head_size
        self._head[a[in_head], b[in_head]] = self._head[b[in_head], a[in_head]] = (
            values[in_head]
        )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            a, b, values = (column.to_numpy() for column in batch.columns)
            transpose_product = np.bincount(
                b, values * vector[a] * (a != b), len(vector)
            )
            return np.bincount(a, values * vector[b], len(vector)) + transpose_product

        head_product = np.pad(
            self._head @ vector[: len(self._head)], (0, self._size - len(self._head))
        )
        return (
            head_product
            if self._tail is None
            else head_product + sum_vectors(self._tail, self._size, multiply_batch)
        )

    def rough_inverse(
        self, diagonal_shift: np.ndarray | float, factor: float = 1
    ) -> Callable:
        """Return a driver-side approximation of `solve` that inverts the leading block and the remaining diagonal."""
        shift = np.broadcast_to(diagonal_shift, self._size)
        head_size = len(self._head)
        head_inverse = symmetric_inverse(
            factor * self._head + np.diag(shift[:head_size])
        )
        tail_diagonal = (factor * self._diagonal + shift)[head_size:]
        return lambda rhs: np.append(
            head_inverse @ rhs[:head_size], rhs[head_size:] / tail_diagonal
        )

    def solve(
        self, diagonal_shift: np.ndarray | float, rhs: np.ndarray, factor: float = 1
    ) -> np.ndarray:
        """Solve `(factor * matrix + diag(diagonal_shift)) x = rhs`. The system must be positive definite."""
        precondition = self.rough_inverse(diagonal_shift, factor)
        solution = np.zeros(self._size)
        residual = np.array(rhs, float)
        direction = precondition(residual)
        norm_sq = initial_norm_sq = residual @ direction
        for _ in range(MAX_STEPS):
            if norm_sq <= initial_norm_sq * 1e-18:
                return solution
            matvec = factor * (self @ direction) + diagonal_shift * direction
            step_size = norm_sq / (direction @ matvec)
            solution += step_size * direction
            residual -= step_size * matvec
            norm_sq, previous_norm_sq = (
                residual @ (preconditioned := precondition(residual)),
                norm_sq,
            )
            direction = preconditioned + norm_sq / previous_norm_sq * direction
        raise ArithmeticError(f"the equations were not solved in {MAX_STEPS} steps")
