"""Host-level models: pack recommendations and retention prediction."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.analytics.hosts import timed_runs
from decklens.functions.statistics import sigmoid, sum_columns
from decklens.functions.times import date_to_epoch_seconds, utc_date
from decklens.models.holdout import DEFAULT_CUTOFF
from decklens.operators.cooccurrence import gram_matrix
from decklens.operators.parameters import collect_parameters, lookup_values
from decklens.operators.scratch import checkpoint, checkpoint_with_metrics
from decklens.schemas import Batches

AFFINITY_PRIOR_HOSTS = 20
# Highly active hosts draft nearly every pack, so the affinity signal is weak. This weight was tuned on earlier cutoffs.
AFFINITY_WEIGHT = 20

RECENT_DAYS = 90
RETURN_DAYS = 31


def pack_recommendations(
    runs: DataFrame, cutoff: date = DEFAULT_CUTOFF, places: int = 5, min_hosts: int = 5
) -> DataFrame:
    """Recommend the top `places` packs for each host, excluding those it drafted before the cutoff.

    A pack's score is the log of its share of all picks plus its weighted mean affinity to the host's picks.
    Affinity is the log ratio of the number of hosts that drafted both packs to the number expected from activity alone.
    Packs drafted by fewer than `min_hosts` hosts, such as those from corrupt records, are scored by pick share only.
    `later_picked` indicates whether the host drafted the pack on or after the cutoff.
    """
    is_before_cutoff = F.col("epoch_time") < date_to_epoch_seconds(cutoff)
    picks = (
        timed_runs(runs)
        .select("host", "epoch_time", F.explode("pack_choices.picked").alias("pack"))
        .where(F.col("pack").isNotNull())
        .groupBy("host", "pack")
        .agg(
            F.count_if(is_before_cutoff).alias("picks"),
            F.bool_or(~is_before_cutoff).alias("later"),
        )
    )
    histories = picks.groupBy("host").agg(
        F.collect_list(F.when(F.col("picks") > 0, F.struct("pack", "picks"))).alias(
            "own"
        ),
        F.collect_list(F.when(F.col("later"), F.col("pack"))).alias("later"),
    )
    hosts = checkpoint(histories.where(F.array_size("own") > 0))
    pack_totals = (
        hosts.select(F.inline("own"))
        .groupBy("pack")
        .agg(*sum_columns("picks"), (F.count("*") < min_hosts).alias("rare"))
    )
    packs = (
        collect_parameters(pack_totals).sort_values(["rare", "pack"]).set_index("pack")
    )
    recommend = partial(
        _recommend_for_batches,
        packs["picks"],
        _compute_affinities(hosts, packs.index[~packs["rare"]]),
        places,
    )
    recommendations = hosts.mapInArrow(
        recommend,
        "host string, later array<string>, packs array<string>, scores array<double>",
    )
    return recommendations.select(
        "*", F.posexplode("packs").alias("index", "pack")
    ).select(
        "host",
        (F.col("index") + 1).alias("place"),
        "pack",
        F.get("scores", F.col("index")).alias("score"),
        F.array_contains("later", F.col("pack")).alias("later_picked"),
    )


def host_return_prediction(
    runs: DataFrame, cutoff: date = DEFAULT_CUTOFF, training_periods: int = 3
) -> DataFrame:
    """Predict the probability that each host active in the 90 days before the cutoff plays in the next 31 days.

    A logistic regression is trained on `training_periods` earlier cutoffs, 31 days apart, whose labels are
    known by `cutoff`. Each host contributes at most one labelled row per period.
    """
    activity, label_counts = checkpoint_with_metrics(
        _aggregate_host_activity(runs, cutoff, training_periods),
        returned=F.count_if((F.col("periods_back") > 0) & F.col("returned")),
        left=F.count_if((F.col("periods_back") > 0) & ~F.col("returned")),
    )
    features = [
        F.log1p(name)
        for name in (
            "recent_runs",
            "active_days",
            "last_month_days",
            "idle_days",
            "known_days",
        )
    ]
    if label_counts["returned"] and label_counts["left"]:
        train_df = activity.where(F.col("periods_back") > 0).select(
            F.col("returned").cast("double").alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        log_odds = sum(
            (feature * float(w) for feature, w in zip(features, model.coefficients)),
            F.lit(model.intercept),
        )
    else:
        log_odds = F.log1p("active_days") - F.log1p("idle_days")
    current_activity = activity.where(F.col("periods_back") == 0)
    return current_activity.select(
        "host", "recent_runs", "returned", sigmoid(log_odds).alias("return_chance")
    )


def _aggregate_host_activity(
    runs: DataFrame, cutoff: date, training_periods: int
) -> DataFrame:
    """Compute activity features and the `returned` label per recently active host, at `cutoff` and each training cutoff."""
    daily_counts = (
        timed_runs(runs)
        .groupBy("host", utc_date(F.col("epoch_time")).alias("day"))
        .count()
    )
    daily_counts_by_period = daily_counts.withColumn(
        "periods_back", F.explode(F.sequence(F.lit(0), F.lit(training_periods)))
    )
    days_before_cutoff = (
        F.datediff(F.lit(cutoff), "day") - F.col("periods_back") * RETURN_DAYS
    )

    def is_in_lookback(lookback_days: int) -> Column:
        return days_before_cutoff.between(1, lookback_days)

    return (
        daily_counts_by_period.groupBy("host", "periods_back")
        .agg(
            F.sum(F.when(is_in_lookback(RECENT_DAYS), F.col("count"))).alias(
                "recent_runs"
            ),
            F.count_if(is_in_lookback(RECENT_DAYS)).alias("active_days"),
            F.count_if(is_in_lookback(RETURN_DAYS)).alias("last_month_days"),
            F.min(F.when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "idle_days"
            ),
            F.max(days_before_cutoff).alias("known_days"),
            F.bool_or(days_before_cutoff.between(1 - RETURN_DAYS, 0)).alias("returned"),
        )
        .where(F.col("active_days") > 0)
    )


def _compute_affinities(hosts: DataFrame, packs: pd.Index) -> np.ndarray:
    pack_indices = F.array_remove(
        lookup_values("own.pack", pd.Series(range(len(packs)), packs), -1).cast(
            "array<int>"
        ),
        -1,
    )
    cells = gram_matrix(hosts, pack_indices.cast("array<string>"), {"hosts": F.lit(1)})
    a, b, pair_counts = (
        collect_parameters(cells.where("item_a != item_b")).astype(int).to_numpy().T
    )
    observed = np.zeros((len(packs), len(packs)))
    observed[a, b] = observed[b, a] = pair_counts
    expected = np.outer(observed.sum(axis=0), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    return AFFINITY_WEIGHT * np.log(
        (observed + AFFINITY_PRIOR_HOSTS) / (expected + AFFINITY_PRIOR_HOSTS)
    )


def _recommend_for_batches(
    popularity: pd.Series, affinities: np.ndarray, places: int, batches: Batches
) -> Batches:
    packs = pa.array(popularity.index, pa.string())
    log_prior = np.log(popularity / popularity.sum()).to_numpy()
    for batch in batches:
        host_picks = batch["own"].flatten()
        pick_counts = np.zeros((len(batch), len(packs)))
        pick_indices = (
            pc.list_parent_indices(batch["own"]).to_numpy(),
            pc.index_in(host_picks.field("pack"), packs).to_numpy(),
        )
        pick_counts[pick_indices] = host_picks.field("picks").to_numpy()
        scores = np.where(pick_counts > 0, -np.inf, log_prior)
        scores[:, : len(affinities)] += (
            pick_counts[:, : len(affinities)]
            @ affinities
            / pick_counts.sum(axis=1, keepdims=True)
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :places]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        is_undrafted = np.isfinite(top_scores)
        offsets = np.append(0, np.cumsum(is_undrafted.sum(axis=1)))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "later": batch["later"],
                "packs": pa.ListArray.from_arrays(
                    offsets, packs.take(top_indices[is_undrafted])
                ),
                "scores": pa.ListArray.from_arrays(offsets, top_scores[is_undrafted]),
            }
        )
