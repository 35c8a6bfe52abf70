"""Test frequent itemset mining against a brute-force count of all subsets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from decklens.operators.itemsets import find_frequent_itemsets
from decklens.session import with_settings
from tests.support import assert_same_rows


@pytest.mark.parametrize("min_baskets", [1, 12, 1000])
def test_itemsets_and_counts_are_exact_across_tasks_and_arrow_batches(
    spark, min_baskets
):
    rng = random.Random(4)
    baskets = [rng.sample(range(-3, 30, 3), rng.randint(0, 8)) for _ in range(300)] + [
        [100, 0],
        [101],
    ]
    counts = Counter(
        subset
        for items in baskets
        for k in range(2, 9)
        for subset in combinations(sorted(items), k)
    )
    df = spark.createDataFrame(
        [(items,) for items in [*baskets, None]], "items array<int>"
    )
    actual = find_frequent_itemsets(
        with_settings(df, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}),
        min_baskets,
    )
    assert_same_rows(
        actual,
        [
            (list(items), count)
            for items, count in counts.items()
            if count >= min_baskets
        ],
    )
