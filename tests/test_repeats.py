"""Test that deduplication shuffles only candidate duplicate records."""

import pytest
from pyspark.sql import functions as F

from decklens.analytics.quality import latest_records
from decklens.operators import joins
from tests.support import assert_same_rows, record, make_records_df


def test_unique_keys_bypass_shuffle(spark):
    df = spark.range(1000).select(
        F.when(F.col("id") > 1, F.least("id", F.lit(997))).alias("key")
    )
    unique_df, candidates_df = joins.split_duplicate_candidates(df, ["key"])
    assert_same_rows(unique_df, [(key,) for key in range(2, 997)])
    assert_same_rows(candidates_df, [(None,)] * 2 + [(997,)] * 3)


@pytest.mark.parametrize("words", [1, joins.REPEAT_FILTER_WORDS])
def test_latest_records_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "REPEAT_FILTER_WORDS", words)
    records = [record(play_id=str(n % 70), victory=n >= 90) for n in range(100)] + [
        record(),
        record(),
    ]
    latest_df = latest_records(make_records_df(spark, records)).select(
        "line_no", "copies", "conflicting"
    )
    assert_same_rows(
        latest_df,
        [(n + 1, 2 if 70 <= n < 100 else 1, 90 <= n < 100) for n in range(30, 102)],
    )
    assert latest_df.dtypes[1] == ("copies", "bigint")
