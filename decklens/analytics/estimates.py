"""Approximate aggregations with quantified error, using summaries whose size is independent of the run count."""

from functools import partial
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklens.analytics.packs import aggregate_pack_outcomes
from decklens.functions.lists import list_size
from decklens.functions.packs import distinct_packs
from decklens.functions.statistics import sum_columns
from decklens.operators.scratch import checkpoint_with_metrics
from decklens.schemas import Batches

SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 1000


def build_monthly_host_sketches(runs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of hosts (about 1% error) per pack and month, as `pack, period, runs, sketch`."""
    # Hash hosts first because the sketch ignores empty strings.
    hashed_runs = runs.where(F.col("host").isNotNull()).select(
        F.substring("file_path", 1, 7).alias("period"),
        F.xxhash64("host").alias("host"),
        "current_packs_csv",
    )
    return (
        hashed_runs.withColumn("pack", F.explode(distinct_packs("current_packs_csv")))
        .groupBy("pack", "period")
        .agg(
            F.count("*").alias("runs"),
            F.hll_sketch_agg("host", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_hosts_between(
    sketches: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Merge sketches over an inclusive `YYYY/MM` range to estimate distinct hosts, returning `pack, runs, hosts`."""
    host_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hosts")
    in_range = F.col("period").between(start or "0000/00", end or "9999/99")
    return (
        sketches.where(in_range).groupBy("pack").agg(*sum_columns("runs"), host_count)
    )


def estimate_hosts_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts per pack for each month and overall (period `all`)."""
    monthly = sketches.select(
        "pack", "period", "runs", F.hll_sketch_estimate("sketch").alias("hosts")
    )
    return monthly.unionByName(
        estimate_hosts_between(sketches).withColumn("period", F.lit("all"))
    )


def run_quantiles(runs: DataFrame) -> DataFrame:
    """Estimate percentiles of deck size, playtime and final floor by level and outcome, within 0.1% rank error."""
    measures = {"deck_size": list_size("master_deck")}
    measures |= {
        name: F.col(name).cast("bigint") for name in ("playtime", "floor_reached")
    }
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    aggregated = runs.groupBy("ascension_level", "victory").agg(
        F.count("*").alias("runs"),
        *[
            F.percentile_approx(value, quantiles, QUANTILE_ACCURACY).alias(name)
            for name, value in measures.items()
        ],
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        aggregated.unpivot(
            ["ascension_level", "victory", "runs"],
            list(measures),
            "measure",
            "estimates",
        )
        .select("*", F.explode(percentile_map).alias("percentile", "estimate"))
        .select(
            "ascension_level", "victory", "measure", "percentile", "runs", "estimate"
        )
    )


def frequent_loadouts(
    runs: DataFrame, min_share: float = 0.0025, error: float = 0.0005
) -> DataFrame:
    """Find all pack combinations used in at least `min_share` of runs, undercounting by at most `error` of all runs.

    Uses lossy counting (Manku and Motwani, 2002): each batch emits only the loadouts whose share of that batch
    exceeds `error`, which keeps the long tail of one-off combinations out of the shuffle.
    """
    loadouts = runs.select(
        F.array_join(F.sort_array(distinct_packs("current_packs_csv")), ",").alias(
            "loadout"
        )
    )
    batch_counts = loadouts.mapInArrow(
        partial(_find_block_heavy_hitters, error), "loadout string, runs bigint"
    )
    counts, metrics = checkpoint_with_metrics(
        batch_counts.groupBy("loadout").agg(*sum_columns("runs")), total=F.sum("runs")
    )
    total_runs = metrics["total"] or 0
    frequent = counts.where(
        F.col("loadout").isNotNull()
        & (F.col("runs") >= (min_share - error) * total_runs)
    )
    return frequent.withColumn("total_runs", F.lit(total_runs).cast("bigint"))


def pack_win_bootstrap(
    runs: DataFrame, resamples: int = 1000, min_hosts: int = 20
) -> DataFrame:
    """Compute pack win rates with standard errors and 95% confidence intervals from a host-level Poisson bootstrap.

    Each resample gives every host a Poisson(1) weight, which approximates sampling with replacement at scale.
    Weights are seeded only by host name, so they are consistent across packs and task retries.
    Each resample that contains a pack contributes one win rate: weighted wins divided by weighted runs.
    """
    host_outcomes = aggregate_pack_outcomes(
        runs.where(F.col("host").isNotNull()), "host"
    )
    totals = (
        host_outcomes.select("pack", F.xxhash64("host").alias("seed"), "runs", "wins")
        .hint("rebalance", "seed")
        .sortWithinPartitions("seed")
        .mapInArrow(
            partial(_bootstrap_pack_totals, resamples),
            "pack string, resample int, hosts long, runs long, wins long",
        )
        .groupBy("pack", "resample")
        .agg(*sum_columns("hosts", "runs", "wins"))
    )
    sample_stats = F.struct(
        "hosts", "runs", F.try_divide("wins", "runs").alias("win_rate")
    )
    rate = F.try_divide("wins", "runs")
    pack_stats = (
        totals.withColumn(
            "observed",
            F.first(sample_stats).over(Window.partitionBy("pack").orderBy("resample")),
        )
        .where(F.col("resample") > 0)
        .groupBy("pack", "observed")
        .agg(
            F.round(F.stddev(rate), 12).alias("std_error"),
            F.percentile(rate, [0.025, 0.975]).alias("ends"),
        )
        .select("pack", "observed.*", "std_error", "ends")
    )
    bounds = {
        "rate_low": F.least(F.get("ends", 0), "win_rate"),
        "rate_high": F.greatest(F.get("ends", 1), "win_rate"),
    }
    return (
        pack_stats.where(F.col("hosts") >= min_hosts).withColumns(bounds).drop("ends")
    )


def _find_block_heavy_hitters(error: float, batches: Batches) -> Batches:
    """Yield each batch's heavy-hitter loadout counts, with all other non-empty loadouts counted under a null key."""
    for batch in batches:
        loadouts = batch["loadout"].filter(pc.not_equal(batch["loadout"], ""))
        loadout_counts = pc.value_counts(loadouts)
        heavy_hitters = loadout_counts.filter(
            pc.greater(loadout_counts.field("counts"), error * len(loadouts))
        )
        counts = heavy_hitters.field("counts").to_pylist()
        yield pa.record_batch(
            {
                "loadout": pa.array(
                    [*heavy_hitters.field("values").to_pylist(), None], pa.string()
                ),
                "runs": pa.array([*counts, len(loadouts) - sum(counts)], pa.int64()),
            }
        )


def _bootstrap_pack_totals(resamples: int, batches: Batches) -> Batches:
    """Yield a partition's weighted host, run and win totals per pack and resample. Resample 0 is unweighted."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        seeds, host_indices = np.unique(batch["seed"].to_numpy(), return_inverse=True)
        weights = np.column_stack(
            [np.ones(len(seeds)), _draw_poisson_samples(seeds, resamples)]
        )
        counts = np.stack(
            [np.ones(len(batch)), batch["runs"].to_numpy(), batch["wins"].to_numpy()]
        )
        encoded_packs = batch["pack"].dictionary_encode()
        for pack_index, pack in enumerate(encoded_packs.dictionary.to_pylist()):
            row_indices = np.flatnonzero(encoded_packs.indices.to_numpy() == pack_index)
            totals[pack] = (
                totals.get(pack, 0)
                + counts[:, row_indices] @ weights[host_indices[row_indices]]
            )
    for pack, total in totals.items():
        keys = [
            pa.repeat(pack, resamples + 1),
            np.arange(resamples + 1, dtype=np.int32),
        ]
        yield pa.record_batch(
            [*keys, *total.astype(np.int64)],
            ["pack", "resample", "hosts", "runs", "wins"],
        )


def _draw_poisson_samples(seeds: np.ndarray, num_samples: int) -> np.ndarray:
    """Draw Poisson(1) samples, one row per seed, using the SplitMix64 generator with its published constants."""
    bits = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, num_samples + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    cdf = np.cumsum([exp(-1) / factorial(k) for k in range(16)])
    return np.searchsorted(cdf, (bits ^ bits >> 31) / 2.0**64)
