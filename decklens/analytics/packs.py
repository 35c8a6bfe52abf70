"""Pack performance by month, version, level and host, plus pairwise pack comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.lists import distinct_non_null
from decklens.functions.packs import distinct_packs
from decklens.functions.statistics import outcome_counts, sum_columns, two_proportion_z
from decklens.functions.times import month_index
from decklens.operators.cooccurrence import count_pairs
from decklens.schemas import MONTH_COLUMNS

RELEASE_VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def aggregate_pack_outcomes(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Count `runs` and `wins`, grouped by pack and `group_cols`."""
    pack_runs = runs.select(
        F.explode(distinct_packs("current_packs_csv")).alias("pack"),
        *group_cols,
        "victory",
    )
    return pack_runs.groupBy("pack", *group_cols).agg(*outcome_counts())


def monthly_pack_trend(runs: DataFrame) -> DataFrame:
    """Compute each pack's monthly run share and win rate, plus its rolling three-month and previous-month win rates."""
    month_window = Window.partitionBy("pack").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    rolling_window = month_window.rangeBetween(-2, 0)
    prev_month_window = month_window.rangeBetween(-1, -1)
    return _aggregate_outcomes_with_totals(runs, *MONTH_COLUMNS).select(
        "pack",
        *MONTH_COLUMNS,
        "runs",
        F.try_divide("wins", "runs").alias("win_rate"),
        F.try_divide("runs", "all_runs").alias("run_share"),
        (F.sum("wins").over(rolling_window) / F.sum("runs").over(rolling_window)).alias(
            "rolling_win_rate"
        ),
        (
            F.sum("wins").over(prev_month_window)
            / F.sum("runs").over(prev_month_window)
        ).alias("previous_win_rate"),
    )


def version_balance_shift(runs: DataFrame, min_runs: int = 20) -> DataFrame:
    """Compute the change in each pack's win rate between releases, with its z-score."""
    counts = aggregate_pack_outcomes(
        runs.where(F.col("pmversion").rlike(RELEASE_VERSION_PATTERN)), "pmversion"
    )
    version_parts = F.split("pmversion", r"\.").try_cast("array<int>")
    release_window = Window.partitionBy("pack").orderBy(version_parts, "pmversion")
    wins = F.col("wins")
    total = F.col("runs")
    previous = F.col("previous")
    return (
        counts.where(total >= min_runs)
        .withColumn(
            "previous",
            F.lag(F.struct("pmversion", "runs", "wins")).over(release_window),
        )
        .select(
            *counts.columns,
            previous["pmversion"].alias("previous_version"),
            (wins / total - previous["wins"] / previous["runs"]).alias("rate_change"),
            two_proportion_z(wins, total, previous["wins"], previous["runs"]).alias(
                "z_score"
            ),
        )
    )


def pack_level_adjusted(runs: DataFrame) -> DataFrame:
    """Compare each pack's actual wins with its expected wins, given the levels at which it was played."""
    expected = F.sum(F.col("runs") * F.try_divide("all_wins", "all_runs")).alias(
        "expected_wins"
    )
    totals = (
        _aggregate_outcomes_with_totals(runs, "ascension_level")
        .groupBy("pack")
        .agg(*sum_columns("runs", "wins"), expected)
    )
    return totals.withColumn("win_ratio", F.try_divide("wins", "expected_wins"))


def host_weighted_pack_win(runs: DataFrame) -> DataFrame:
    """Compute pack win rates with hosts weighted equally, plus the most active host's share of runs."""
    return (
        aggregate_pack_outcomes(runs.where(F.col("host").isNotNull()), "host")
        .groupBy("pack")
        .agg(
            F.sum("runs").alias("runs"),
            F.count("*").alias("hosts"),
            (F.sum("wins") / F.sum("runs")).alias("win_rate"),
            F.avg(F.try_divide("wins", "runs")).alias("host_win_rate"),
            (F.max("runs") / F.sum("runs")).alias("top_host_share"),
        )
    )


def pack_pair_synergy(runs: DataFrame, min_runs: int = 20) -> DataFrame:
    """Compute each pack pair's synergy: its joint win rate divided by the mean of the two individual win rates."""
    conditions = {"runs": F.lit(True), "wins": F.col("victory")}
    pairs = count_pairs(runs, distinct_packs("current_packs_csv"), conditions)
    rates = pairs.where(F.col("runs") >= min_runs).select(
        F.col("item_a").alias("pack_a"),
        F.col("item_b").alias("pack_b"),
        "runs",
        "wins",
        F.try_divide("wins", "runs").alias("win_rate"),
        F.try_divide("wins_a", "runs_a").alias("rate_a"),
        F.try_divide("wins_b", "runs_b").alias("rate_b"),
    )
    return rates.withColumn(
        "synergy", F.try_divide("win_rate", (F.col("rate_a") + F.col("rate_b")) / 2)
    )


def pack_head_to_head(runs: DataFrame) -> DataFrame:
    """For each pair of packs offered together, count how often each was picked over the other."""
    picked = F.col("picked")
    not_picked = F.col("beaten")
    pair_counts = (
        runs.select(F.inline("pack_choices"))
        .select(picked, F.explode(distinct_non_null("not_picked")).alias("beaten"))
        .where(picked != not_picked)
        .groupBy(
            F.least(picked, not_picked).alias("pack_a"),
            F.greatest(picked, not_picked).alias("pack_b"),
        )
        .agg(
            F.count_if(picked < not_picked).alias("a_over_b"),
            F.count_if(picked > not_picked).alias("b_over_a"),
        )
    )
    return pair_counts.withColumn(
        "a_share", F.col("a_over_b") / (F.col("a_over_b") + F.col("b_over_a"))
    )


def pack_drafted_vs_dealt(runs: DataFrame) -> DataFrame:
    """Compare each pack's win rate when drafted by the player and when dealt (in play without being picked).

    Dealt packs are independent of player preference, so a large gap indicates selection bias, not pack strength.
    """
    pack_runs = runs.select(
        F.explode(distinct_packs("current_packs_csv")).alias("pack"),
        F.col("pack_choices.picked"),
        "victory",
    )
    is_drafted = F.coalesce(F.array_contains("picked", F.col("pack")), F.lit(False))
    is_win = F.col("victory")
    conditions = {
        "drafted_wins": is_drafted & is_win,
        "drafted_runs": is_drafted,
        "dealt_wins": ~is_drafted & is_win,
        "dealt_runs": ~is_drafted,
    }
    return (
        pack_runs.groupBy("pack")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .select(
            "pack",
            "drafted_runs",
            F.try_divide("drafted_wins", "drafted_runs").alias("drafted_win_rate"),
            "dealt_runs",
            F.try_divide("dealt_wins", "dealt_runs").alias("dealt_win_rate"),
            two_proportion_z(*map(F.col, conditions)).alias("z_score"),
        )
    )


def _aggregate_outcomes_with_totals(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate pack outcomes with per-group `all_runs` and `all_wins`, using a null sentinel pack to scan once."""
    pack_col = F.explode(
        F.array_append(distinct_packs("current_packs_csv"), F.lit(None))
    ).alias("pack")
    counts = (
        runs.select(pack_col, *group_cols, "victory")
        .groupBy("pack", *group_cols)
        .agg(*outcome_counts())
    )
    window = Window.partitionBy(*group_cols)
    with_totals = counts.withColumns(
        {"all_runs": F.max("runs").over(window), "all_wins": F.max("wins").over(window)}
    )
    return with_totals.where(F.col("pack").isNotNull())
