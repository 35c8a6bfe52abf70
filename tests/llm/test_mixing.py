import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from decklens.llm import mixing, queries
from decklens.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from decklens.operators import scratch
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    frame,
    make_edge_case_rows,
    reference_tokenise,
)
from tests.support import assert_same_rows


def make_sized_doc(doc_id, num_words, source):
    return doc_id, "word " * num_words, None, source


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def reference_targets(sizes, weights, budget):
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        targets = {
            source: (budget - sum(capped.values())) * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped
    return capped


def assert_on_target(plan, weights, share=1):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    targets = reference_targets(sizes, weights, share * sum(sizes.values()))
    for source, rows in by_source.items():
        target = targets.get(source, 0)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size and row.copies <= 3
            assert (
                abs(row.copies - target / sizes[source]) < 1
                if row.size
                else row.copies == 0
            )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = frame(
        spark,
        [
            make_sized_doc(1, 1, source)
            for source in (None, "b", "😀", "￿", "B", "", "b")
        ],
    )
    expected = [("", 5.0), ("B", 2.0), ("b", 1.0), ("￿", 5.0), ("😀", 2.0), (None, 1.0)]
    assert_same_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_meets_capped_targets_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    sources = ["web"] * 12 + ["books", "small", "unweighted", None]
    rows = [make_sized_doc(i, i % 37, sources[i % 16]) for i in range(400)]
    rows += (
        make_edge_case_rows()
        + [make_sized_doc(1, 3, "web")] * 50
        + [make_sized_doc(2, 0, "wordless")]
    )
    weights = {"web": 1, "books": 3, "small": 9, None: 2, "": 1, "wordless": 4}
    weights_df = make_weights_df(spark, weights | {"absent": 5, "unweighted": None})
    plan = plan_mix(frame(spark, rows), weights_df).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(reference_tokenise(row[1]))) for row in rows],
    )
    assert_on_target(plan, weights)

    mix = mix_sources(frame(spark, rows[::-1], partitions=7), weights_df).collect()
    assert_extra_columns_preserved(mix)
    expected_copies = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mix) == expected_copies
    assert len({(row.doc_id, row.text, row.source, row.copy) for row in mix}) == len(
        mix
    )


def test_sampling_probability_is_independent_of_document_length(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    docs = frame(
        spark,
        [
            make_sized_doc(size, size, str(source))
            for source in range(3000)
            for size in (1, 2, 7, 40)
        ],
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), share=1.3).collect()
    for size in (1, 2, 7, 40):
        assert np.mean(
            [row.copies for row in plan if row.size == size]
        ) == pytest.approx(1.3, abs=0.03)


def test_budget_above_total_capacity_caps_every_source(spark):
    docs = frame(spark, [make_sized_doc(i, i, str(i % 2)) for i in range(1, 9)])
    assert {
        row.copies
        for row in plan_mix(
            docs, make_weights_df(spark, {"0": 1, "1": 7}), share=5
        ).collect()
    } == {3}


def test_empty_table(spark):
    docs = frame(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []


def test_query_meets_targets_without_python_workers(spark, landings, monkeypatch):
    written_dfs = []
    real_write_table = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path: written_dfs.append(df) or real_write_table(df, path),
    )
    result = queries.source_mix(spark, landings["sample"])
    plan = result.collect()
    sources = sorted({row.source for row in plan})
    assert_on_target(
        plan, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for df in [*written_dfs, result]:
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
