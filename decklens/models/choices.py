"""Multinomial logit model of player choices: each option is picked with probability proportional to exp(score)."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.analytics.quality import get_latest_runs
from decklens.functions.cards import card_id, taken_card
from decklens.functions.lists import (
    distinct_non_null,
    evaluate_once,
    list_sum,
    options_with_pick_first,
)
from decklens.models.holdout import DEFAULT_CUTOFF, split_by_cutoff
from decklens.operators.cooccurrence import gram_matrix
from decklens.operators.graphs import Graph, page_rank
from decklens.operators.matrices import SymmetricMatrix
from decklens.operators.parameters import (
    collect_parameters,
    create_parameters_df,
    lookup_values,
)
from decklens.operators.scratch import checkpoint
from decklens.schemas import LINEAGE_COLUMNS

MAX_NEWTON_STEPS = 100


def estimate_choice_scores(choices: DataFrame) -> pd.DataFrame:
    """Return `offers, picks, score` by option, from rows of distinct `options` (pick first) weighted by `count`.

    Makes two passes: one for each option's log-odds of being picked, and one to correct for the strength of
    competing options. This predicts as well as the optimum, at a fraction of the cost for a large catalogue.
    """
    picks = F.sum(F.when(F.col("place") == 0, F.col("count")).otherwise(0))
    fitted = _aggregate_by_option(choices, offers=F.sum("count"), picks=picks)
    log_odds = np.log((fitted["picks"] + 1) / (fitted["offers"] - fitted["picks"] + 2))
    scores = log_odds - log_odds.mean()
    expected_picks = F.col("count") * option_probability()
    predicted = _aggregate_by_option(
        with_strengths(choices, scores),
        picks=F.sum(expected_picks),
        variance=F.sum(expected_picks * (1 - option_probability())),
    )
    correction = (fitted["picks"] - predicted["picks"] - scores) / (
        predicted["variance"] + 1
    )
    return fitted.assign(score=scores + correction.clip(-1, 1))


def optimise_choice_scores(choices: DataFrame, tolerance: float = 0.02) -> pd.DataFrame:
    """Refine `estimate_choice_scores` to maximise the log-likelihood minus half the sum of squared scores.

    Each Newton step takes one pass: the matrix of probability products is the Hessian's off-diagonal part, and its
    row sums give the gradient. The error remaining after a step below `tolerance` is about the square of that step.
    """
    fitted = estimate_choice_scores(choices).sort_values(
        "offers", ascending=False, kind="stable"
    )
    picks = fitted["picks"].to_numpy()
    scores = fitted["score"].to_numpy()
    step_limit = 1.0
    previous_step = np.zeros(len(picks))
    for _ in range(MAX_NEWTON_STEPS):
        products = _build_probability_product_matrix(
            choices, pd.Series(scores, fitted.index)
        )
        expected_picks = products @ np.ones(len(picks))
        step = products.solve(
            expected_picks + 1, picks - expected_picks - scores, factor=-1
        )
        step_norm = np.abs(step).max(initial=0)
        if step_norm < tolerance:
            return fitted.assign(score=scores + step)
        # A full step can overshoot far from the optimum, so cap it; halve the cap if an oversized step reverses.
        step_limit = (
            step_limit / 2
            if step @ previous_step < 0 and step_norm > step_limit
            else step_limit
        )
        scores = scores + step * min(1, step_limit / step_norm)
        previous_step = step
    raise ArithmeticError(
        f"the choice model did not settle in {MAX_NEWTON_STEPS} steps"
    )


def with_strengths(choices: DataFrame, scores: pd.Series) -> DataFrame:
    """Add the `strengths` of the `options` and their `total_strength`. Unknown options default to a score of 0."""
    strengths = choices.withColumn(
        "strengths", lookup_values("options", np.exp(scores), default=1.0)
    )
    return strengths.withColumn("total_strength", list_sum("strengths"))


def explode_options(choices: DataFrame, output_column: str) -> DataFrame:
    """Return one row per option, with its position in `place`. The pick is at position 0."""
    return choices.select("*", F.posexplode("options").alias("place", output_column))


def option_probability() -> Column:
    """Return the probability that an option is picked. Use after `with_strengths` and `explode_options`."""
    return F.get("strengths", F.col("place")) / F.col("total_strength")


def pack_draft_strength(runs: DataFrame) -> DataFrame:
    """Estimate each pack's draft strength, controlling for the packs it was offered against."""
    drafts = runs.select(F.inline("pack_choices")).groupBy(
        "picked", F.sort_array("not_picked").alias("not_picked")
    )
    fitted = optimise_choice_scores(
        checkpoint(filter_contested_choices(drafts.count()))
    )
    packs = fitted.assign(score=np.exp(fitted["score"])).reset_index()
    return create_parameters_df(
        runs, packs, "pack string, offers bigint, picks bigint, strength double"
    )


def extract_card_rewards(
    runs: DataFrame, *keep_columns: str, along: Sequence[str] = ()
) -> DataFrame:
    """Return `choice_no, picked, not_picked` for every reward, using card IDs. `picked` is null if no card was taken.

    `along` names array columns parallel to the rewards; each reward gets the element at its own index.
    """
    entries = runs.select(
        *keep_columns,
        F.posexplode(F.arrays_zip("card_choices", *along)).alias("index", "entry"),
    )
    return entries.withColumn("reward", F.col("entry.card_choices")).select(
        *keep_columns,
        *[f"entry.{name}" for name in along],
        (F.col("index") + 1).alias("choice_no"),
        taken_card(F.col("reward.picked")).alias("picked"),
        F.transform("reward.not_picked", card_id).alias("not_picked"),
    )


def filter_contested_choices(choices: DataFrame) -> DataFrame:
    """Keep choices with a pick and at least one alternative, and add their distinct `options`, pick first."""
    picked_choices = choices.dropna(subset="picked").withColumn(
        "options", evaluate_once(distinct_non_null(options_with_pick_first()))
    )
    return picked_choices.where(F.array_size("options") > 1).drop(
        "picked", "not_picked"
    )


def card_pick_prediction(runs: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the pick probability of each card offered on or after `cutoff`, training on earlier rewards.

    Every holdout record is scored, but resent runs are deduplicated for training.
    """
    training_runs, holdout_runs = split_by_cutoff(runs, cutoff)
    rewards = filter_contested_choices(
        extract_card_rewards(get_latest_runs(training_runs, "card_choices"))
    )
    fitted = estimate_choice_scores(
        checkpoint(rewards.select("options", F.lit(1).alias("count")))
    )
    offers = explode_options(
        with_strengths(
            filter_contested_choices(
                extract_card_rewards(holdout_runs, *LINEAGE_COLUMNS)
            ),
            fitted["score"],
        ),
        "card",
    )
    is_pick = F.col("place") == 0
    return offers.select(
        *LINEAGE_COLUMNS,
        "choice_no",
        "card",
        is_pick.alias("picked"),
        option_probability().alias("pick_chance"),
    )


def card_preference_rank(runs: DataFrame) -> DataFrame:
    """Score cards by PageRank on a graph with an edge from each unpicked card to the card picked instead."""
    rewards = filter_contested_choices(extract_card_rewards(runs))
    comparisons = rewards.select(
        F.explode("options").alias("source"), F.get("options", 0).alias("target")
    )
    edges = comparisons.where(F.col("source") != F.col("target")).groupBy(
        "source", "target"
    )
    graph = Graph.from_edges(edges.agg(F.count("*").alias("weight")))
    cards = graph.nodes.assign(score=page_rank(graph))
    return create_parameters_df(
        runs, cards, "card string, weight_in bigint, weight_out bigint, score double"
    )


def _aggregate_by_option(choices: DataFrame, **aggregates: Column) -> pd.DataFrame:
    by_option = explode_options(choices, "option").groupBy("option")
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        collect_parameters(by_option.agg(*agg_columns)).set_index("option").sort_index()
    )


def _build_probability_product_matrix(
    choices: DataFrame, scores: pd.Series
) -> SymmetricMatrix:
    weight = {"product": F.col("count") / F.col("total_strength") ** 2}
    cells = gram_matrix(
        with_strengths(choices, scores), F.col("options"), weight, F.col("strengths")
    )
    return SymmetricMatrix(cells, "product", scores.index)
