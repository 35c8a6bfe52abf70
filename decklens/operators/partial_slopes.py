"""Estimate treatment effects adjusted for controls, using one linear regression per catalogue item.

Input rows are never shuffled. One pass sums each item's cross-products; a second computes clustered standard errors.
"""

from collections.abc import Callable
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.operators.parameters import collect_parameters, create_parameters_df
from decklens.schemas import Batches

# Each row's terms are ordered as: intercept, controls, treatment, outcome.
TREATMENT, OUTCOME = -2, -1
# Relative rounding-error tolerances for the controls' singular values and the residual treatment variance.
SINGULAR, NEGLIGIBLE = 1e-11, 1e-6
SLOPES_SCHEMA = "item string, rows bigint, treated bigint, raw_difference double, slope double, std_error double"


class Observations(NamedTuple):
    """A batch of observations as equal-length columns; `controls` is a matrix with one row per observation."""

    item: pa.DictionaryArray
    cluster: np.ndarray
    treated: np.ndarray
    controls: np.ndarray
    outcome: np.ndarray

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> "Observations":
        cluster, treated, outcome = (
            np.asarray(batch[name]) for name in ("cluster", "treated", "outcome")
        )
        controls = batch["controls"].flatten().to_numpy().reshape(len(batch), -1)
        return cls(
            batch["item"].dictionary_encode(), cluster, treated, controls, outcome
        )

    def terms(self) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(self.item)), self.controls, self.treated, self.outcome]
        )


BatchUnpacker = Callable[[pa.RecordBatch], Observations]


def estimate_partial_slopes(
    df: DataFrame, unpack: BatchUnpacker = Observations.of_rows
) -> DataFrame:
    """Fit per-item regressions on `item, cluster, treated, controls, outcome` and return SLOPES_SCHEMA rows.

    Rows in a cluster may be correlated, but must be contiguous. The slope is null if the treatment is collinear
    with the controls, as when all of an item's rows are treated. Observations that share most of their values are
    cheaper to transfer packed into one row, in any format that `unpack` can decode on the executors.
    """
    items, products = _sum_cross_products(df, unpack)
    count = products[:, 0, 0]
    treated_count = products[:, 0, TREATMENT]
    treated_sum = products[:, TREATMENT, OUTCOME]
    raw_difference = _safe_divide(treated_sum, treated_count) - _safe_divide(
        products[:, 0, OUTCOME] - treated_sum, count - treated_count
    )

    # Partial out the controls: applied to a row's terms, these weights give its residualized treatment and outcome.
    control_coefs = (
        np.linalg.pinv(products[:, :-2, :-2], SINGULAR, hermitian=True)
        @ products[:, :-2, -2:]
    )
    treatment_weights, outcome_weights = np.moveaxis(
        np.concatenate(
            [-control_coefs, np.tile(np.eye(2), (len(items), 1, 1))], axis=1
        ),
        2,
        0,
    )
    treatment_rss = (treatment_weights * products[:, TREATMENT]).sum(axis=1)
    treatment_rss[treatment_rss < NEGLIGIBLE * count] = np.nan
    slope = (treatment_weights * products[:, OUTCOME]).sum(axis=1) / treatment_rss

    residual_weights = outcome_weights - slope[:, None] * treatment_weights
    score_partition = partial(
        _sum_squared_cluster_scores,
        unpack,
        pa.array(items, pa.string()),
        treatment_weights,
        residual_weights,
    )
    squared_scores_pdf = collect_parameters(
        df.mapInArrow(score_partition, "item string, square double")
        .groupBy("item")
        .sum("square")
    )
    std_error = (
        np.sqrt(
            squared_scores_pdf.set_index("item")["sum(square)"]
            .reindex(items)
            .to_numpy()
        )
        / treatment_rss
    )
    result_columns = [
        items,
        count.astype(int),
        treated_count.astype(int),
        raw_difference,
        slope,
        std_error,
    ]
    return create_parameters_df(
        df, pd.DataFrame(dict(enumerate(result_columns))), SLOPES_SCHEMA
    )


def _sum_cross_products(
    df: DataFrame, unpack: BatchUnpacker
) -> tuple[pd.Index, np.ndarray]:
    """Return the items and the cross-product (Gram) matrix of each item's terms."""
    partial_sums_df = df.mapInArrow(
        partial(_compute_cross_products, unpack), "item string, products array<double>"
    )
    entries_pdf = collect_parameters(
        partial_sums_df.select("item", F.posexplode("products"))
        .groupBy("item", "pos")
        .sum("col")
    )
    matrices_pdf = entries_pdf.pivot(index="item", columns="pos")
    num_terms = isqrt(matrices_pdf.shape[1]) or 3
    return matrices_pdf.index, matrices_pdf.to_numpy().reshape(
        len(matrices_pdf), num_terms, num_terms
    )


def _safe_divide(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    return total / np.where(count > 0, count, np.nan)


def _compute_cross_products(unpack: BatchUnpacker, batches: Batches) -> Batches:
    sums: dict[str, np.ndarray] = {}
    for observations in map(unpack, batches):
        item_indices = observations.item.indices.to_numpy()
        groups = np.split(
            observations.terms()[np.argsort(item_indices)],
            np.cumsum(np.bincount(item_indices)),
        )
        for item, terms in zip(observations.item.dictionary.to_pylist(), groups):
            if len(terms):
                sums[item] = sums.get(item, 0) + (terms.T @ terms).ravel()
    if sums:
        yield pa.record_batch({"item": list(sums), "products": list(sums.values())})


def _sum_squared_cluster_scores(
    unpack: BatchUnpacker,
    items: pa.Array,
    treatment: np.ndarray,
    residual: np.ndarray,
    batches: Batches,
) -> Batches:
    """Sum squared cluster scores per item. A score is the cluster's sum of residualized treatment times residual."""
    sum_squares = np.zeros(len(items))
    carryover = np.zeros(len(items))
    last_cluster = None
    for observations in map(unpack, batches):
        item_indices = (
            pc.index_in(observations.item.dictionary, items)
            .take(observations.item.indices)
            .to_numpy()
        )
        terms = observations.terms()
        cluster = observations.cluster
        scores = np.einsum("ij,ij->i", terms, treatment[item_indices]) * np.einsum(
            "ij,ij->i", terms, residual[item_indices]
        )
        # The last cluster of a batch may continue into the next batch, where it gets index 0.
        cluster_indices = np.cumsum(
            np.append(cluster[0] != last_cluster, cluster[1:] != cluster[:-1])
        )
        group_keys, group_indices = np.unique(
            np.append(
                np.arange(len(items)), cluster_indices * len(items) + item_indices
            ),
            return_inverse=True,
        )
        sums = np.bincount(group_indices, np.append(carryover, scores))
        is_last = group_keys // len(items) == cluster_indices[-1]
        sum_squares += np.bincount(group_keys % len(items), sums**2 * ~is_last)
        carryover = np.bincount(group_keys % len(items), sums * is_last)
        last_cluster = cluster[-1]
    yield pa.record_batch({"item": items, "square": sum_squares + carryover**2})
