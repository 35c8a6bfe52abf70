"""Tests for the uplift model's per-reward control variables."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from decklens.models.card_effects import (
    NO_CARD,
    _build_offer_observations,
    _exclusive_prefix_sums,
)


def test_exclusive_prefix_sums_reset_for_each_run(spark):
    arrays_df = spark.createDataFrame(
        [([1.0, 2.0, 4.0],), ([],), ([8.0, 16.0],)], "numbers array<double>"
    ).coalesce(1)
    assert [
        sums
        for (sums,) in arrays_df.select(
            _exclusive_prefix_sums(F.col("numbers"))
        ).collect()
    ] == [[0, 1, 3], [], [0, 8]]


def test_rewards_expand_to_one_observation_per_offered_card():
    options = [["a", "b", NO_CARD], [NO_CARD, "b"]]
    controls = [{"skill": 0.25}, {"skill": 0.5}]
    rewards = pa.record_batch(
        {"run": [7, 9], "won": [1.0, 0.0], "options": options, "known": controls}
    )
    offers = _build_offer_observations(
        pd.Series({"a": 4.0, "b": 3.0, NO_CARD: 1.0}), rewards
    )
    assert offers.item.to_pylist() == ["a", "b", "b"] and offers.cluster.tolist() == [
        7,
        7,
        9,
    ]
    assert offers.terms().tolist() == [
        [1, 0.25, 4 / 8, 1, 1],
        [1, 0.25, 3 / 8, 0, 1],
        [1, 0.5, 3 / 4, 0, 0],
    ]
