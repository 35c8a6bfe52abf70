"""Test that estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from decklens.analytics import estimates, queries
from decklens.warehouse.tables import read_landed_runs
from tests.plain_runs import read_reference_runs
from tests.support import assert_same_rows, record, collect_rows, make_runs_df


def test_pack_hosts(spark, data_dir):
    hosts = defaultdict(list)
    for run in read_reference_runs(data_dir):
        for pack in run.packs if run.host is not None else ():
            hosts[pack, "all"].append(run.host)
            hosts[pack, run.origin[0][:7]].append(run.host)
    actual = collect_rows(queries.approx_pack_hosts(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(host_ids)) for key, host_ids in hosts.items()],
    )
    assert all(
        row[3] == pytest.approx(len(set(hosts[row[:2]])), rel=0.03) for row in actual
    )


def test_host_sketches_merge_across_month_range(spark):
    months = {
        "2023/12": range(0, 9000),
        "2024/01": range(6000, 15000),
        "2024/02": range(50000, 50010),
    }
    records = [
        record(f"h{n}", path=f"{month}/01", current_packs="P")
        for month, ids in months.items()
        for n in ids
    ]
    sketches_df = estimates.build_monthly_host_sketches(make_runs_df(spark, records))
    [(_, run_count, host_count)] = collect_rows(
        estimates.estimate_hosts_between(sketches_df, "2023/12", "2024/01")
    )
    assert run_count == 18000 and host_count == pytest.approx(15000, rel=0.03)


def test_run_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for run in read_reference_runs(data_dir):
        groups[run.level, run.won, "deck_size"].append(len(run.copies))
        for measure in ("playtime", "floor_reached"):
            groups[run.level, run.won, measure].append(run.event.get(measure) or 0)
    actual = collect_rows(queries.approx_run_quantiles(spark, data_dir))
    expected = [
        (*key, percentile, len(group))
        for key, group in groups.items()
        for percentile in estimates.PERCENTILES
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    for *key, percentile, _, estimate in actual:
        values = np.array(groups[tuple(key)])
        assert estimate in values
        assert (
            np.mean(values < estimate) * 100
            <= percentile + 1
            <= np.mean(values <= estimate) * 100 + 2
        )


def assert_frequent_loadouts(result_df, exact_counts):
    total = exact_counts.total()
    actual = {row[0]: row[1:] for row in collect_rows(result_df)}
    assert {
        loadout
        for loadout, run_count in exact_counts.items()
        if run_count >= 0.0025 * total
    } <= actual.keys()
    for loadout, (run_count, total_runs) in actual.items():
        assert total_runs == total and exact_counts[loadout] >= 0.0015 * total
        assert 0 <= exact_counts[loadout] - run_count <= 0.0005 * total


def test_frequent_loadouts(spark, data_dir):
    loadouts = Counter(
        ",".join(sorted(run.packs))
        for run in read_reference_runs(data_dir)
        if run.packs
    )
    assert_frequent_loadouts(
        queries.approx_frequent_loadouts(spark, data_dir), loadouts
    )


def test_frequent_loadouts_with_long_tail(spark):
    loadouts = Counter(
        {"A,B": 50, "A,C": 29, "D": 7000} | {f"A,X{n}": 1 for n in range(12921)}
    )
    runs_df = make_runs_df(
        spark,
        [record(current_packs=loadout) for loadout in loadouts.elements()],
        partitions=7,
    )
    assert_frequent_loadouts(estimates.frequent_loadouts(runs_df), loadouts)


def test_bootstrap_matches_multinomial_host_resampling(spark, data_dir):
    outcomes = defaultdict(lambda: defaultdict(list))
    for run in read_reference_runs(data_dir):
        for pack in run.packs if run.host is not None else ():
            outcomes[pack][run.host].append(run.won)
    actual = collect_rows(queries.pack_win_bootstrap(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        pack for pack, hosts in outcomes.items() if len(hosts) >= 20
    )
    total_hosts = max(len(set().union(*outcomes.values())), 1)
    weights = np.random.default_rng(0).multinomial(
        total_hosts, [1 / total_hosts] * total_hosts, 20_000
    )
    for pack, hosts, runs, rate, std_error, ci_low, ci_high in actual:
        run_counts, wins = np.array(
            [(len(results), sum(results)) for results in outcomes[pack].values()]
        ).T
        assert (hosts, runs, rate) == (
            len(run_counts),
            run_counts.sum(),
            wins.sum() / run_counts.sum(),
        )
        rates = weights[:, :hosts] @ wins / (weights[:, :hosts] @ run_counts)
        assert std_error == pytest.approx(rates.std(), rel=0.12)
        assert [ci_low, ci_high] == pytest.approx(
            np.percentile(rates, [2.5, 97.5]), abs=std_error / 2
        )
        assert ci_low < rate < ci_high
        if run_counts.max() <= runs / 4:
            assert std_error * runs == pytest.approx(
                math.sqrt(((wins - rate * run_counts) ** 2).sum()), rel=0.3
            )


def test_bootstrap_does_not_depend_on_partitioning(spark, landings, as_if_large):
    runs_df = read_landed_runs(spark, landings["odd"])
    first, second = (
        collect_rows(estimates.pack_win_bootstrap(runs_df.repartition(n)))
        for n in (1, 5)
    )
    assert sorted(first) == sorted(second)
