"""Test the generic operators on code paths normally reached only with large datasets."""

import random
import subprocess
import sys
import tempfile
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from decklens.analytics.queries import linked_hosts
from decklens.operators import cooccurrence, joins, matrices, parameters
from decklens.operators.components import connected_components
from decklens.operators.joins import Lookup, find_hot_keys, salted_join, upsert
from decklens.operators.ordering import (
    split_into_ordered_chunks,
    renumber_rows,
    add_running_totals,
)
from decklens.operators.partial_slopes import estimate_partial_slopes
from decklens.operators.scratch import (
    new_scratch_path,
    scratch_table,
    get_checkpoint_dir,
    temporary_tables,
)
from decklens.session import with_settings
from tests.plain_runs import read_reference_runs
from tests.support import assert_same_rows, collect_rows


def largest_partition_fraction(df):
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 20,000 rows, where half have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 3001
    )
    return spark.range(20_000, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 3001, 3).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = Lookup(lookup_df, "key").join(skewed, how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.2


def test_many_to_many_salted_join_spreads_hot_key_across_partitions(
    skewed, as_if_large
):
    totals_df = skewed.groupBy("key", (F.col("id") % 3).alias("colour")).count()
    joined_df = salted_join(skewed, totals_df, ["key"], find_hot_keys(skewed, ["key"]))
    assert_same_rows(joined_df, skewed.join(totals_df, "key"))
    assert largest_partition_fraction(joined_df) < 0.2


def test_detects_only_hot_keys(skewed):
    assert len(find_hot_keys(skewed.dropna(), ["key"])) == 1
    assert (
        find_hot_keys(skewed, ["id"]) == find_hot_keys(skewed.limit(0), ["key"]) == []
    )


def test_key_above_row_threshold_is_hot_despite_small_share(spark, monkeypatch):
    df = spark.range(4_000_000).withColumn(
        "key", F.when(F.col("id") < 3000, -1).otherwise(F.col("id"))
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    assert len(find_hot_keys(df, ["key"])) == 1


def test_ordered_chunks_split_hot_key(skewed, as_if_large):
    chunked_df = split_into_ordered_chunks(skewed.dropna(), ["key", "id"]).select(
        "key", "id", "chunk", "position"
    )
    rows = sorted(collect_rows(chunked_df))
    assert max(Counter(chunk for _, _, chunk, _ in rows).values()) < 0.2 * len(rows)
    for (*_, chunk, position), (*_, next_chunk, next_position) in zip(rows, rows[1:]):
        assert next_chunk > chunk or (next_chunk, next_position) == (
            chunk,
            position + 1,
        )


def test_row_numbers_are_consecutive_across_blocks_and_gaps(spark):
    positions = {"a": [1, 2, 5, 6, 7, 40, 41, 10**12], "b": [9]}
    df = spark.createDataFrame(
        [(key, pos) for key, group in positions.items() for pos in group],
        "key string, at long",
    )
    expected = [
        (key, pos, row_number)
        for key, group in positions.items()
        for row_number, pos in enumerate(group, 1)
    ]
    assert_same_rows(renumber_rows(df, "key", "at", "place", block_rows=3), expected)


def test_upsert_handles_null_keys_and_values(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 3)], "key string, value int"
    )
    updates_df = spark.createDataFrame(
        [("b", None), (None, 4), ("c", 5)], "key string, value int"
    )
    assert_same_rows(
        upsert(target_df, updates_df, ["key"]),
        [("a", 1), ("b", None), ("c", 5), (None, 4)],
    )


def test_gram_matrix_is_correct_when_buffer_fills(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "BUFFER_CELLS", 40)
    rng = random.Random(3)
    expected = defaultdict(float)
    item_lists = [
        rng.sample(["", "é", "Z", *"abcdefghijkl"], rng.randint(0, 9))
        for _ in range(200)
    ]
    rows = [
        (items, [float(rng.randint(1, 4)) for _ in items], rng.random())
        for items in item_lists
    ]
    for items, amounts, weight in rows:
        for (a, x), (b, y) in combinations_with_replacement(
            sorted(zip(items, amounts)), 2
        ):
            expected[a, b] += weight * x * y
    df = spark.createDataFrame(
        [*rows, (None, None, 1.0)],
        "items array<string>, amounts array<double>, w double",
    )
    gram_df = cooccurrence.gram_matrix(
        df, F.col("items"), {"total": F.col("w")}, F.col("amounts")
    )
    assert_same_rows(gram_df, [(*pair, total) for pair, total in expected.items()])


@pytest.mark.parametrize("leading_items", [3, 1000])
def test_solve_matches_dense_solution_regardless_of_leading_block_size(
    spark, monkeypatch, leading_items
):
    monkeypatch.setattr(matrices, "LEADING_ITEMS", leading_items)
    items = np.array(list("abcdefg"))
    indicators = np.random.default_rng(5).random((200, 7)) < 0.4
    df = spark.createDataFrame(
        [(items[row].tolist(),) for row in indicators], "items array<string>"
    )
    matrix = matrices.SymmetricMatrix(
        cooccurrence.gram_matrix(df, F.col("items"), {"n": F.lit(1)}), "n", items[:6]
    )
    dense = indicators[:, :6].T.astype(float) @ indicators[:, :6] + 2 * np.eye(6)
    rhs = np.arange(6.0)
    assert matrix.solve(2, rhs) == pytest.approx(np.linalg.solve(dense, rhs))


def test_matrix_inversion_does_not_deadlock_after_fork():
    """Run in a subprocess so that a deadlock times out and fails the test."""
    script = """
import subprocess, sys
import numpy as np
from decklens.operators.matrices import symmetric_inverse

matrix = 3 * np.eye(104) + 0.5
subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
assert np.allclose(symmetric_inverse(matrix) @ matrix, np.eye(104))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=60,
    )


def test_partial_slopes_and_clustered_standard_errors_match_dense_formulas(spark):
    rng, size = np.random.default_rng(6), 12_000
    cluster = np.arange(size) // 7
    control = rng.normal(size=size)
    treated = control + rng.normal(size=size)[cluster] > 0
    outcome = 0.5 * treated + control + rng.normal(size=size)[cluster]
    columns = {
        "item": ["a"] * size,
        "cluster": cluster,
        "treated": treated,
        "controls": list(control[:, None]),
    }
    df = spark.createDataFrame(pa.table(columns | {"outcome": outcome})).coalesce(1)
    design = np.column_stack([treated, control, np.ones(size)])
    influence = np.linalg.pinv(design)
    std_err = np.linalg.norm(
        np.bincount(cluster, influence[0] * (outcome - design @ (influence @ outcome)))
    )
    raw_diff = outcome[treated].mean() - outcome[~treated].mean()
    assert_same_rows(
        estimate_partial_slopes(df),
        [("a", size, treated.sum(), raw_diff, influence[0] @ outcome, std_err)],
    )


def test_running_totals_accumulate_across_chunks(spark, as_if_large):
    totals_df = add_running_totals(
        spark.range(1000).repartition(5), ["id"], place=F.lit(1), total=F.col("id")
    )
    assert_same_rows(totals_df, [(n, n + 1, n * (n + 1) // 2) for n in range(1000)])


def test_temporary_tables_deletes_only_its_own_tables_on_exit(spark):
    with temporary_tables(spark) as materialize:
        temp_df = materialize(spark.range(5))
        scratch_df = scratch_table(temp_df)
    assert (
        not Path(temp_df.inputFiles()[0].removeprefix("file://")).parents[1].exists()
        and scratch_df.count() == 5
    )


def test_with_settings_does_not_modify_original_session(spark):
    assert spark.builder.config("spark.executor.memory", "3g").getOrCreate() is spark
    df = with_settings(spark.range(3), {"spark.sql.shuffle.partitions": "3"})
    assert (
        df.count() == 3
        and df.sparkSession.conf.get("spark.sql.session.timeZone")
        == "America/Los_Angeles"
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (df.sparkSession, spark)
    ] == ["3", "8"]


def assert_components(spark, edges):
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "node string, other string"))
    ):
        members[component].add(node)
    expected = reference_components([(a, b) for a, b in edges if a != b])
    assert {node: nodes for nodes in members.values() for node in nodes} == expected
    assert sum(map(len, members.values())) == len(expected) and all(
        root in nodes for root, nodes in members.items()
    )


def test_connected_components_on_long_chain(spark):
    assert_components(
        spark,
        [(f"{n:04d}", f"{n + 1:04d}") for n in range(1500) if n != 700] + [("x", "x")],
    )


def test_connected_components_with_hub_node_without_broadcast(spark, as_if_large):
    edges = [("hub", f"s{n}") for n in range(300)] + [
        (f"s{n}", f"t{n}") for n in range(290, 310)
    ]
    assert_components(spark, edges + [(b, a) for a, b in edges])


def test_linked_hosts(spark, data_dir):
    hosts_by_play_id = defaultdict(set)
    runs = [run for run in read_reference_runs(data_dir) if run.host is not None]
    for run in runs:
        if run.event.get("play_id"):
            hosts_by_play_id[run.event["play_id"]].add(run.host)
    components = reference_components(
        pair for hosts in hosts_by_play_id.values() for pair in combinations(hosts, 2)
    )
    groups = {run.host: components.get(run.host, {run.host}) for run in runs}
    expected = [
        (
            host,
            min(group),
            len(group),
            sum(hosts <= group for hosts in hosts_by_play_id.values()),
        )
        for host, group in groups.items()
    ]
    assert_same_rows(linked_hosts(spark, data_dir), expected)


def test_collect_parameters_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(parameters, "MAX_PARAMETER_ROWS", 10)
    assert len(parameters.collect_parameters(spark.range(10))) == 10
    with pytest.raises(ValueError, match="cannot hold"):
        parameters.collect_parameters(spark.range(11))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_session_defaults_to_temporary_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    recorded_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    assert [
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    ] == recorded_dirs
    assert recorded_dirs == [str(folder) for folder in tmp_path.iterdir()]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
