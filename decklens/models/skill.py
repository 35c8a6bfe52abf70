"""Linear model of a run's outcome: the mean win rate plus a host effect and one effect per trait.

There are too many hosts to hold their effects on one machine. Given the trait effects, however, each host effect
has a closed form, so hosts can be eliminated exactly from the ridge regression's normal equations (a Schur
complement). This leaves one equation per trait, which a single Spark job aggregates without iterating.
"""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.analytics.quality import get_latest_runs
from decklens.functions.lists import list_sum
from decklens.functions.packs import distinct_packs
from decklens.functions.statistics import sigmoid
from decklens.models.holdout import DEFAULT_CUTOFF, split_by_cutoff
from decklens.operators.cooccurrence import gram_matrix
from decklens.operators.joins import Lookup
from decklens.operators.matrices import SymmetricMatrix
from decklens.operators.parameters import (
    collect_parameters,
    create_parameters_df,
    lookup_values,
)
from decklens.operators.scratch import checkpoint
from decklens.schemas import LINEAGE_COLUMNS

RIDGE_PENALTY = 10.0

# Pack names never contain a comma, so a leading comma identifies non-pack traits and these two indicator columns.
EVERY_RUN = ",run"
WON_RUN = ",won"


@dataclass(frozen=True)
class TraitEffects:
    """Fitted model: the mean win rate and a table of `runs, wins, effect` indexed by trait."""

    mean: float
    traits: pd.DataFrame

    def expected(self, traits: Column) -> Column:
        """Return the predicted win rate for an average host. Unseen traits have zero effect."""
        return self.mean + list_sum(
            lookup_values(traits, self.traits["effect"], default=0.0)
        )


def run_traits(*setting_columns: str) -> Column:
    """Build a run's traits (categorical features): its packs plus the value of each setting column."""
    setting_traits = [
        F.concat_ws("=", F.lit(f",{name}"), F.col(name).cast("string"))
        for name in setting_columns
    ]
    return F.concat(distinct_packs("current_packs_csv"), F.array(*setting_traits))


def fit_trait_effects(
    runs: DataFrame, traits: Column, penalty: float = RIDGE_PENALTY
) -> TraitEffects:
    """Fit a ridge regression, minimising squared error plus `penalty` times the squared host and trait effects."""
    indicators = F.when(F.col("victory"), F.lit([EVERY_RUN, WON_RUN])).otherwise(
        F.lit([EVERY_RUN])
    )
    run_features = runs.select("host", F.concat(indicators, traits).alias("items"))
    host_counts = (
        run_features.where(F.col("host").isNotNull())
        .select("host", F.explode("items").alias("item"))
        .groupBy("host", "item")
        .count()
        .groupBy("host")
        .agg(
            F.collect_list(F.struct("item", "count")).alias("tally"),
            F.max("count").alias("runs"),
        )
    )
    run_gram = gram_matrix(run_features, F.col("items"), {"runs": F.lit(1)})
    host_gram = gram_matrix(
        host_counts,
        F.col("tally.item"),
        {"absorbed": 1 / (F.col("runs") + penalty)},
        F.col("tally.count"),
    )
    cells = run_gram.join(host_gram, ["item_a", "item_b"], "full").fillna(0.0)
    cells = checkpoint(cells.withColumn("reduced", F.col("runs") - F.col("absorbed")))

    has_indicator = F.arrays_overlap(
        F.array("item_a", "item_b"), F.lit([EVERY_RUN, WON_RUN])
    )
    marginals = collect_parameters(cells.where(has_indicator))
    run_totals = _extract_matrix_row(marginals, EVERY_RUN)
    win_totals = _extract_matrix_row(marginals, WON_RUN)
    mean = run_totals["runs"].get(WON_RUN, 0.0) / run_totals["runs"].get(EVERY_RUN, 1.0)
    by_frequency = run_totals.sort_index().sort_values(
        "runs", ascending=False, kind="stable"
    )
    trait_names = by_frequency.index.drop([EVERY_RUN, WON_RUN], errors="ignore")
    run_totals = run_totals.reindex(trait_names)
    win_totals = win_totals.reindex(trait_names, fill_value=0.0)
    rhs = (win_totals["reduced"] - mean * run_totals["reduced"]).to_numpy()
    effects = SymmetricMatrix(cells, "reduced", trait_names).solve(penalty, rhs)
    trait_stats = pd.DataFrame(
        {"runs": run_totals["runs"], "wins": win_totals["runs"], "effect": effects}
    )
    return TraitEffects(float(mean), trait_stats)


def skill_adjusted_packs(runs: DataFrame) -> DataFrame:
    """Return each pack's win rate, both raw and adjusted for host skill and ascension level."""
    model = fit_trait_effects(
        runs.where(F.col("host").isNotNull()), run_traits("ascension_level")
    )
    packs = model.traits.loc[
        [name for name in model.traits.index if not name.startswith(",")]
    ]
    rates = {
        "pack": packs.index,
        "runs": packs["runs"].astype(np.int64),
        "win_rate": packs["wins"] / packs["runs"],
        "adjusted_win_rate": model.mean + packs["effect"],
    }
    return create_parameters_df(
        runs,
        pd.DataFrame(rates),
        "pack string, runs bigint, win_rate double, adjusted_win_rate double",
    )


def win_prediction(runs: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict `win_chance` for each run on or after the cutoff, using features known at its start.

    The model is trained on earlier runs, with resubmitted runs deduplicated. Every holdout record is scored.
    """
    setting_columns = ("ascension_level", "character", "expansion_enabled")
    train_df, holdout_df = split_by_cutoff(runs, cutoff)
    train_df = checkpoint(
        get_latest_runs(
            train_df, "host", "victory", "current_packs_csv", *setting_columns
        )
    )
    traits = run_traits(*setting_columns)
    model = fit_trait_effects(train_df, traits)
    residual = F.col("victory").cast("int") - model.expected(traits)
    host_effects = (
        train_df.where(F.col("host").isNotNull())
        .select("host", residual.alias("surprise"))
        .groupBy("host")
        .agg((F.sum("surprise") / (F.count("*") + RIDGE_PENALTY)).alias("skill"))
    )
    scoring_df = Lookup(host_effects, "host").join(
        holdout_df.select(*LINEAGE_COLUMNS, "victory", "host", traits.alias("traits")),
        "left",
    )
    linear_estimate = model.expected(F.col("traits")) + F.coalesce("skill", F.lit(0.0))
    return scoring_df.select(
        *LINEAGE_COLUMNS,
        "victory",
        _to_probability(linear_estimate, model.mean).alias("win_chance"),
    )


def _extract_matrix_row(cells: pd.DataFrame, item: str) -> pd.DataFrame:
    row = cells[(cells["item_a"] == item) | (cells["item_b"] == item)]
    return row[["runs", "reduced"]].set_index(
        row["item_b"].where(row["item_a"] == item, row["item_a"])
    )


def _to_probability(linear_estimate: Column, mean: float) -> Column:
    """Map a linear estimate to (0, 1) using the logistic curve tangent to it at the mean."""
    mean = min(max(mean, 0.01), 0.99)
    return sigmoid(
        math.log(mean / (1 - mean)) + (linear_estimate - mean) / (mean * (1 - mean))
    )
