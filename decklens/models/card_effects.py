"""Estimate each card's effect on win probability, controlling for confounders."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.analytics.cards import aggregate_deck_outcomes
from decklens.analytics.quality import get_latest_runs, run_dedup_keys
from decklens.functions.cards import distinct_cards, taken_card
from decklens.functions.lists import distinct_non_null, list_size, coalesce_to_empty
from decklens.functions.statistics import sum_columns
from decklens.models.choices import (
    extract_card_rewards,
    filter_contested_choices,
    estimate_choice_scores,
)
from decklens.operators.concurrency import map_concurrently
from decklens.operators.cooccurrence import gram_matrix
from decklens.operators.joins import Lookup, split_duplicate_candidates
from decklens.operators.matrices import SymmetricMatrix
from decklens.operators.parameters import (
    collect_parameters,
    create_parameters_df,
    lookup_values,
)
from decklens.operators.partial_slopes import Observations, estimate_partial_slopes
from decklens.operators.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
)
from decklens.schemas import LINEAGE_COLUMNS

# Sentinel option for taking no card; it cannot collide with a card ID.
NO_CARD = "\x00no card"
MAX_STEPS = 1000
HOST_PRIOR_RUNS = 10
PICK_PRIOR_RUNS = 100
SECONDS_PER_DAY = 86_400


def card_win_effects(runs: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each card's odds ratio from a logistic regression of victory on cards, deck size and ascension level.

    The fit minimises the summed log loss plus `penalty` times the squared weights, on unscaled features.
    """
    cards = (
        collect_parameters(aggregate_deck_outcomes(runs).drop("wins"))
        .sort_values("card")
        .assign(odds_ratio=1.0)
    )
    if not cards.empty:
        decks = runs.select(
            F.col("victory").cast("double").alias("label"),
            distinct_cards(F.col("master_deck")).alias("cards"),
            (F.col("ascension_level") / 20).alias("level"),
            F.log1p(list_size("master_deck")).alias("size"),
        )
        encoded_decks = CountVectorizerModel.from_vocabulary(
            cards["card"].tolist(), "cards", "held"
        ).transform(decks)
        features = VectorAssembler(
            inputCols=["held", "level", "size"], outputCol="features"
        ).transform(encoded_decks)
        training, metrics = checkpoint_with_metrics(
            features.select("label", "features"), runs=F.count("*")
        )
        # MLlib averages the loss and halves the penalty. A rare card's effect on the mean loss shrinks as the
        # run count grows, so scale the tolerance down accordingly.
        run_weight = 1 / metrics["runs"]
        regression = LogisticRegression(
            regParam=2 * penalty * run_weight,
            standardization=False,
            maxIter=MAX_STEPS,
            tol=min(1e-6, 0.02 * run_weight),
        )
        model = regression.fit(training)
        if model.summary.totalIterations >= MAX_STEPS:
            raise ArithmeticError(f"the regression did not settle in {MAX_STEPS} steps")
        cards["odds_ratio"] = np.exp(model.coefficients.toArray()[: len(cards)])
    return create_parameters_df(
        runs, cards, "card string, decks bigint, odds_ratio double"
    )


def card_pick_uplift(runs: DataFrame) -> DataFrame:
    """Estimate the change in win probability from picking an offered card over any other option.

    For each card, both the pick and the outcome are regressed on covariates known at the time of the reward: the
    level, the host's earlier results, the stage, the competing options, and the value of earlier picks. The uplift
    is the slope of the outcome residual on the pick residual, with standard errors clustered by run. Resent runs
    are deduplicated.
    """
    runs = _with_pick_values(_with_baseline_features(runs))
    rewards = scratch_table(_build_reward_choices(runs))
    scores = estimate_choice_scores(rewards.select("options", F.lit(1).alias("count")))[
        "score"
    ]
    slopes = estimate_partial_slopes(
        rewards, partial(_build_offer_observations, np.exp(scores))
    )
    return slopes.toDF(
        "card", "offers", "picks", "raw_difference", "uplift", "std_error"
    )


def _with_baseline_features(runs: DataFrame) -> DataFrame:
    """Deduplicate runs, then add the level's win rate and the host's `skill`: its smoothed residual on earlier days."""
    columns = (
        *LINEAGE_COLUMNS,
        "host",
        "epoch_time",
        "ascension_level",
        "victory",
        "card_choices",
    )
    unique_runs, duplicate_candidates = split_duplicate_candidates(
        runs, run_dedup_keys(F.col("play_id"))
    )
    runs = checkpoint(
        unique_runs.select(*columns).union(
            get_latest_runs(duplicate_candidates, *columns)
        )
    )
    runs = runs.withColumns(
        {
            "won": F.col("victory").cast("double"),
            "day": F.floor(F.col("epoch_time") / SECONDS_PER_DAY),
        }
    )
    level_rates = runs.groupBy("ascension_level").agg(F.avg("won").alias("level_rate"))
    runs = Lookup(level_rates, "ascension_level").join(runs)
    residual = F.col("won") - F.col("level_rate")
    daily_totals = (
        runs.groupBy("host", "day")
        .agg(F.sum(residual).alias("edge"), F.count("*").alias("runs"))
        .dropna()
    )
    prior_days = (
        Window.partitionBy("host")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    skill = F.sum("edge").over(prior_days) / (
        F.sum("runs").over(prior_days) + HOST_PRIOR_RUNS
    )
    skill_lookup = Lookup(
        daily_totals.select("host", "day", skill.alias("skill")), "host", "day"
    )
    return skill_lookup.join(runs, "left").fillna({"skill": 0})


def _with_pick_values(runs: DataFrame) -> DataFrame:
    """Add `values`, the coefficient of each reward's pick in a ridge regression of victory on all picks.

    Uses two-fold cross-fitting to avoid target leakage: each fold gets the values fitted on the other.
    """
    picks = coalesce_to_empty(F.transform("card_choices.picked", taken_card))
    runs = checkpoint(
        runs.withColumns({"run": F.xxhash64(*LINEAGE_COLUMNS), "picks": picks})
    )
    residual = F.col("won") - F.col("level_rate") - F.col("skill")
    folds = (F.col("run") < 0, F.col("run") >= 0)

    def fit_pick_values(in_fold: Column) -> Column:
        training = runs.where(in_fold).select(
            distinct_non_null("picks").alias("cards"), residual.alias("surprise")
        )
        by_card = training.select(
            F.explode("cards").alias("card"), "surprise", F.lit(1).alias("runs")
        ).groupBy("card")
        cards = collect_parameters(
            by_card.agg(*sum_columns("surprise", "runs"))
        ).sort_values(["runs", "card"], ascending=False)
        cells = gram_matrix(training, F.col("cards"), {"runs": F.lit(1)})
        coefficients = SymmetricMatrix(cells, "runs", cards["card"]).solve(
            PICK_PRIOR_RUNS, cards["surprise"].to_numpy()
        )
        return lookup_values(
            "picks", pd.Series(coefficients, cards["card"]), default=0.0
        )

    first_fold_values, second_fold_values = map_concurrently(
        runs.sparkSession, fit_pick_values, folds
    )
    return runs.withColumn(
        "values", F.when(folds[0], second_fold_values).otherwise(first_fold_values)
    )


def _build_reward_choices(runs: DataFrame) -> DataFrame:
    """Return each reward that offered a card, with its options (pick first, `NO_CARD` included) and covariates."""
    no_card_columns = {
        "picked": F.coalesce("picked", F.lit(NO_CARD)),
        "not_picked": F.array_append(coalesce_to_empty("not_picked"), NO_CARD),
    }
    pick_indicators = F.transform("picks", lambda pick: pick.isNotNull().cast("double"))
    running_totals = {
        "earlier_picks": _exclusive_prefix_sums(pick_indicators),
        "earlier_value": _exclusive_prefix_sums(F.col("values")),
    }
    run_columns = ("run", "won", "ascension_level", "level_rate", "skill")
    stage = F.log("choice_no")
    covariates = F.struct(
        "level_rate",
        (F.greatest(F.least("ascension_level", F.lit(20)), F.lit(0)) / 20).alias(
            "level"
        ),
        "skill",
        stage.alias("stage"),
        (stage * stage).alias("stage_squared"),
        F.log1p("earlier_picks").alias("deck_growth"),
        "earlier_value",
    )
    rewards = filter_contested_choices(
        extract_card_rewards(
            runs.withColumns(running_totals), *run_columns, along=list(running_totals)
        ).withColumns(no_card_columns)
    )
    return rewards.select("run", "won", "options", covariates.alias("known"))


def _exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements at each array position, in one pass regardless of array length."""

    @F.arrow_udf("array<double>")
    def compute_prefix_sums(lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        offsets = np.append(0, np.cumsum(sizes))
        totals = np.append(0.0, np.cumsum(lists.flatten().to_numpy()))
        return pa.ListArray.from_arrays(
            offsets, totals[:-1] - np.repeat(totals[offsets[:-1]], sizes)
        )

    return compute_prefix_sums.asNondeterministic()(numbers)


def _build_offer_observations(
    strengths: pd.Series, rewards: pa.RecordBatch
) -> Observations:
    """Build one observation per offered card, with the reward's covariates and the pick probability as controls."""
    options = rewards["options"].flatten().dictionary_encode()
    option_indices, reward_indices = (
        options.indices.to_numpy(),
        pc.list_parent_indices(rewards["options"]).to_numpy(),
    )
    names = options.dictionary.to_pylist()
    strength = strengths.reindex(names, fill_value=1.0).to_numpy()[option_indices]
    propensity = strength / np.bincount(reward_indices, strength)[reward_indices]
    is_pick = np.diff(reward_indices, prepend=-1) > 0
    is_card = np.array([name != NO_CARD for name in names])[option_indices]
    reward_controls = np.column_stack(
        [
            *[field.to_numpy() for field in rewards["known"].flatten()],
            np.zeros(len(rewards)),
        ]
    )
    controls = reward_controls[reward_indices := reward_indices[is_card]]
    controls[:, -1] = propensity[is_card]
    run_ids, outcomes = (
        rewards[name].to_numpy()[reward_indices] for name in ("run", "won")
    )
    return Observations(
        options.filter(is_card), run_ids, is_pick[is_card], controls, outcomes
    )
