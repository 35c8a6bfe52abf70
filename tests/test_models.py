"""Validate models against dense reference implementations and evaluate predictions on held-out runs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from decklens.models import card_effects, choices, decks, players, queries, skill
from decklens.schemas import LINEAGE_COLUMNS
from decklens.warehouse.tables import read_landed_runs
from tests.plain_runs import (
    area_under_roc,
    indicator_matrix,
    log_loss,
    modularity,
    packs_by_card,
    read_reference_runs,
)
from tests.support import (
    DAY,
    JULY_1,
    assert_same_rows,
    make_catalogue_df,
    choice,
    record,
    collect_rows,
    make_runs_df,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def all_telemetry(request, data_root):
    data_dir = str(data_root / request.param)
    return data_dir, list(read_reference_runs(data_dir))


@pytest.fixture(scope="module")
def telemetry(all_telemetry):
    data_dir, runs = all_telemetry
    return data_dir, [run for run in runs if run.time is not None]


def assert_last_column_close(result, expected, tolerance):
    rows, expected = sorted(collect_rows(result)), sorted(expected)
    assert_same_rows([row[:-1] for row in rows], [row[:-1] for row in expected])
    assert [row[-1] for row in rows] == pytest.approx(
        [row[-1] for row in expected], rel=tolerance
    )


def reference_strengths(drafts):
    packs = sorted({pack for pick, others in drafts for pack in (pick, *others)})
    offered = indicator_matrix([{pick, *others} for pick, others in drafts], packs)
    picks = indicator_matrix([{pick} for pick, _ in drafts], packs).sum(axis=0)
    scores = np.zeros(len(packs))
    for _ in range(80):
        probs = offered * np.exp(scores) / (offered @ np.exp(scores))[:, None]
        hessian = np.diag(probs.sum(axis=0) + 1) - probs.T @ probs
        scores += np.linalg.solve(hessian, picks - probs.sum(axis=0) - scores) / 2
    return list(
        zip(packs, map(int, offered.sum(axis=0)), map(int, picks), np.exp(scores))
    )


def test_draft_strengths_match_reference_optimum(spark, data_dir):
    drafts = [
        draft
        for run in read_reference_runs(data_dir)
        for draft in run.drafts
        if draft[1]
    ]
    assert_last_column_close(
        queries.pack_draft_strength(spark, data_dir), reference_strengths(drafts), 1e-3
    )


def test_draft_strengths_handle_always_picked_and_disconnected_packs(spark):
    drafts = (
        [("A", {"B"})] * 3000
        + [("B", {"C"})] * 3000
        + [("C", {"D"})] * 500
        + [("X", {"Y", "Z"})] * 2
    )
    runs = make_runs_df(
        spark, [record(pack_choices=[choice(pick, *others) for pick, others in drafts])]
    )
    assert_last_column_close(
        choices.pack_draft_strength(runs), reference_strengths(drafts), 1e-3
    )


def test_preference_rank_matches_exact_pagerank(spark, data_dir):
    rewards = [
        reward
        for run in read_reference_runs(data_dir)
        for reward in run.rewards.values()
    ]
    edges = Counter((other, pick) for pick, others in rewards for other in others)
    cards = sorted({card for edge in edges for card in edge})
    weights = np.array([edges[a, b] for a in cards for b in cards], float).reshape(
        len(cards), len(cards)
    )
    out_degree = weights.sum(axis=1, keepdims=True)
    teleport = np.ones(len(cards)) / max(len(cards), 1)
    transitions = np.where(
        out_degree > 0, weights / np.maximum(out_degree, 1), teleport
    )
    scores = np.linalg.solve(np.eye(len(cards)) - 0.85 * transitions.T, 0.15 * teleport)
    expected = zip(
        cards, map(int, weights.sum(axis=0)), map(int, weights.sum(axis=1)), scores
    )
    assert_last_column_close(
        queries.card_preference_rank(spark, data_dir), expected, 3e-4
    )


def test_skill_adjustment_matches_ridge_regression_with_one_hot_hosts(spark, data_dir):
    runs = [run for run in read_reference_runs(data_dir) if run.host is not None]
    features = [
        {
            ("host", run.host),
            ("level", str(run.level)),
            *[("pack", p) for p in run.packs],
        }
        for run in runs
    ]
    columns = sorted(set().union(*features))
    design = indicator_matrix(features, columns)
    won = np.array([run.won for run in runs], float)
    mean = won.sum() / max(len(runs), 1)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(columns)), design.T @ (won - mean)
    )
    expected = [
        (name, int(indicator.sum()), indicator @ won / indicator.sum(), mean + effect)
        for (kind, name), indicator, effect in zip(columns, design.T, effects)
        if kind == "pack"
    ]
    assert_last_column_close(
        queries.skill_adjusted_packs(spark, data_dir), expected, 1e-7
    )


def test_card_win_effects_match_reference_logistic_regression(spark, data_dir):
    runs = read_reference_runs(data_dir)
    cards = sorted(set().union(*[run.cards for run in runs]))
    indicators = indicator_matrix([run.cards for run in runs], cards)
    controls = np.array(
        [(run.level / 20, math.log1p(len(run.copies)), 1) for run in runs]
    ).reshape(-1, 3)
    design = np.hstack([indicators, controls])
    won = np.array([run.won for run in runs], float)
    penalty = np.append(np.full(len(cards) + 2, 10.0), 1e-12)
    weights = np.zeros(len(cards) + 3)
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + np.diag(penalty)
        weights += np.linalg.solve(
            hessian, design.T @ (won - probs) - penalty * weights
        )
    expected = zip(cards, map(int, indicators.sum(axis=0)), np.exp(weights))
    assert_last_column_close(queries.card_win_effects(spark, data_dir), expected, 0.01)


@pytest.mark.parametrize("victory", [True, False])
def test_cards_have_no_effect_when_outcome_is_constant(spark, victory):
    runs = make_runs_df(
        spark,
        [
            record(victory=victory, master_deck=deck)
            for deck in (["A"], ["A", "B"], None)
        ],
    )
    assert_same_rows(
        card_effects.card_win_effects(runs), [("A", 2, 1.0), ("B", 1, 1.0)]
    )


def test_frequent_card_sets_are_complete(spark, data_dir):
    card_to_pack = packs_by_card(spark, data_dir)
    winning_decks = [
        run.cards & card_to_pack.keys()
        for run in read_reference_runs(data_dir)
        if run.won
    ]

    def mine_itemsets(prefix, matching_decks):
        for card, count in Counter(
            card for deck in matching_decks for card in deck if [card] > prefix[-1:]
        ).items():
            if count >= 10 and count * 500 >= len(winning_decks):
                yield [*prefix, card], len(prefix) + 1, count, count / len(
                    winning_decks
                )
                yield from mine_itemsets(
                    [*prefix, card], [deck for deck in matching_decks if card in deck]
                )

    expected = [row for row in mine_itemsets([], winning_decks) if row[1] > 1]
    assert_same_rows(queries.frequent_card_sets(spark, data_dir), expected)


def test_card_community_modularity_is_comparable_to_pack_baseline(spark, all_telemetry):
    data_dir, runs = all_telemetry
    card_sets = [run.cards for run in runs if run.cards]
    cards, card_to_pack = np.array(sorted(set().union(*card_sets))), packs_by_card(
        spark, data_dir
    )
    indicators = indicator_matrix(card_sets, cards)
    gram = indicators.T @ indicators
    adjacency = (
        gram
        * (gram >= 5)
        * (gram * len(card_sets) >= 2 * np.outer(gram.diagonal(), gram.diagonal()))
    )
    np.fill_diagonal(adjacency, 0)
    has_edges = adjacency.any(axis=0)
    cards, adjacency = cards[has_edges].tolist(), adjacency[has_edges][:, has_edges]

    actual = sorted(collect_rows(queries.card_communities(spark, data_dir)))
    assert [row[:3] for row in actual] == list(
        zip(cards, map(card_to_pack.get, cards), adjacency.sum(axis=0))
    )
    labels = [row[3] for row in actual]
    assert all(cards[labels.index(label)] == label for label in labels)
    assert modularity(adjacency, labels) >= 0.95 * modularity(
        adjacency, [card_to_pack.get(c, c) for c in cards]
    )


def test_two_card_community_labels_do_not_oscillate(spark):
    pairs = [
        record(master_deck=[f"{group}1", f"{group}2+1", None])
        for group in "abc"
        for _ in range(5)
    ]
    actual = decks.card_communities(
        make_runs_df(spark, [*pairs, record()]), make_catalogue_df(spark, {"P": ["a1"]})
    )
    expected = [
        (f"{g}{n}", "P" if (g, n) == ("a", 1) else None, 5, f"{g}1")
        for g in "abc"
        for n in (1, 2)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("landing", ["sample", "odd"])
def test_archetype_clustering_converges(spark, landings, landing):
    card_to_pack = packs_by_card(spark, landings[landing])
    wins = [
        run
        for run in read_reference_runs(landings[landing])
        if run.won and run.cards & card_to_pack.keys()
    ]
    copies = {
        run.origin: Counter(
            card_to_pack[card] for card in run.copies if card in card_to_pack
        )
        for run in wins
    }
    actual = collect_rows(queries.deck_archetypes(spark, landings[landing]))
    assert sorted(row[:3] for row in actual) == sorted(
        (*origin, counts.total()) for origin, counts in copies.items()
    )

    profiles = np.array(
        [
            [copies[row[:2]][pack] / row[2] for pack in set(card_to_pack.values())]
            for row in actual
        ]
    )
    cluster_ids, labels = np.unique([row[3] for row in actual], return_inverse=True)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), labels]
    assert set(cluster_ids) <= set(range(12))
    assert [row[4] for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert (assigned_distances**2).sum() <= 0.87 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_archetype_profiles_with_fewer_distinct_decks_than_clusters(spark):
    runs = make_runs_df(
        spark,
        [
            record(victory=True, master_deck=deck)
            for deck in (["a"], ["a+1"], ["b", "?"], ["?"])
        ],
    )
    actual = decks.deck_archetypes(
        runs, make_catalogue_df(spark, {"A": ["a"], "B": ["b"]})
    )
    assert {row.decks: row.pack_shares for row in actual.profiles.collect()} == {
        2: {"A": 1.0, "B": 0.0},
        1: {"A": 0.0, "B": 1.0},
    }


def test_win_prediction_beats_mean_and_level_baselines(spark, telemetry):
    data_dir, runs = telemetry
    holdout = [run for run in runs if run.time >= JULY_1]
    predictions = {
        row[:2]: row[2:]
        for row in collect_rows(queries.win_prediction(spark, data_dir))
    }
    won, probs = zip(*[predictions[run.origin] for run in holdout])
    assert len(predictions) == len(holdout) and list(won) == [
        run.won for run in holdout
    ]
    assert log_loss(probs, won) < log_loss(
        np.mean([run.won for run in runs if run.time < JULY_1]), won
    )
    assert (
        area_under_roc(probs, won)
        >= area_under_roc([-run.level for run in holdout], won) + 0.02
    )


def test_pick_prediction_beats_uniform_baseline(spark, telemetry):
    data_dir, runs = telemetry
    holdout = [run for run in runs if run.time >= JULY_1]
    rewards = {
        (*run.origin, n): (pick, rest)
        for run in holdout
        for n, (pick, rest) in run.rewards.items()
        if rest
    }
    probs = defaultdict(dict)
    for *reward_key, card, picked, prob in collect_rows(
        queries.card_pick_prediction(spark, data_dir)
    ):
        assert picked == (card == rewards[tuple(reward_key)][0]) and prob > 0
        probs[tuple(reward_key)][card] = prob
    assert {key: set(dist) for key, dist in probs.items()} == {
        key: {p, *rest} for key, (p, rest) in rewards.items()
    }
    assert all(math.isclose(sum(dist.values()), 1) for dist in probs.values())
    loss = -sum(math.log(probs[key][pick]) for key, (pick, _) in rewards.items())
    assert loss <= 0.9 * sum(math.log(len(dist)) for dist in probs.values())


def test_recommendations_exclude_previous_picks_and_beat_popularity_baseline(
    spark, telemetry
):
    data_dir, runs = telemetry
    picks = [
        (run.host, pick, run.time < JULY_1)
        for run in runs
        if run.host is not None
        for pick, _ in run.drafts
    ]
    seen = set(picks)
    popularity = Counter(pack for _, pack, is_train in picks if is_train)
    hosts = {h for h, _, is_train in picks if is_train}
    ranked = sorted(popularity, key=lambda p: (-popularity[p], p))
    candidates = {
        host: [pack for pack in ranked if (host, pack, True) not in seen]
        for host in hosts
    }
    actual = defaultdict(list)
    for host, rank, pack, score, hit in sorted(
        collect_rows(queries.pack_recommendations(spark, data_dir))
    ):
        assert (
            rank == len(actual[host]) + 1
            and pack in candidates[host]
            and hit == ((host, pack, False) in seen)
        )
        actual[host].append((score, pack, hit))
    for host in hosts:
        scores = [score for score, _, _ in actual[host]]
        assert (
            len({pack for _, pack, _ in actual[host]})
            == len(scores)
            == len(candidates[host][:5])
        )
        assert scores == sorted(scores, reverse=True)
    baseline_hits = sum(
        (host, pack, False) in seen for host in hosts for pack in candidates[host][:5]
    )
    if len(hosts) >= 1000:
        assert (
            sum(
                hit
                for recommendations in actual.values()
                for _, _, hit in recommendations
            )
            > baseline_hits
        )


def test_recommendations_favour_host_preferences_over_popularity(spark):
    segments = {
        "calm": (["C1", "C2", "C3", "C4"], 120),
        "wild": (["W1", "W2", "W3", "W4"], 200),
    }
    holdout = {
        f"{name}{n}": (packs, packs[n % 4])
        for name, (packs, size) in segments.items()
        for n in range(size)
    }
    records = [
        record(
            host,
            pack_choices=[
                None,
                choice(None),
                *[choice(pack) for pack in packs if pack != unseen_pack],
            ],
        )
        for host, (packs, unseen_pack) in holdout.items()
    ]
    records.append(
        record(
            "tried all",
            pack_choices=[
                choice(pack) for packs, _ in segments.values() for pack in packs
            ],
        )
    )
    top_df = (
        players.pack_recommendations(make_runs_df(spark, records))
        .where(F.col("place") == 1)
        .select("host", "pack")
    )
    assert dict(collect_rows(top_df)) == {
        host: unseen_pack for host, (_, unseen_pack) in holdout.items()
    }


def test_return_prediction_ranks_returning_hosts_first(spark, telemetry):
    data_dir, runs = telemetry
    recent = Counter(
        run.host
        for run in runs
        if run.host is not None and JULY_1 - 90 * DAY <= run.time < JULY_1
    )
    returned = {run.host for run in runs if JULY_1 <= run.time < JULY_1 + 31 * DAY}
    actual = collect_rows(queries.host_return_prediction(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(host, count, host in returned) for host, count in recent.items()],
    )
    assert area_under_roc([row[3] for row in actual], [row[2] for row in actual]) >= 0.7


def test_predictions_have_no_target_leakage(spark, landings):
    runs = read_landed_runs(spark, landings["sample"])
    is_holdout = F.col("epoch_time") >= JULY_1
    flipped_df = runs.withColumn("victory", F.col("victory") != is_holdout)
    assert_same_rows(
        skill.win_prediction(flipped_df).drop("victory"),
        skill.win_prediction(runs).drop("victory"),
    )
    for model, target in (
        (players.host_return_prediction, "returned"),
        (players.pack_recommendations, "later_picked"),
    ):
        assert_same_rows(
            model(runs.where(~is_holdout)).drop(target), model(runs).drop(target)
        )


@pytest.mark.parametrize("model", [skill.win_prediction, choices.card_pick_prediction])
def test_duplicate_training_runs_do_not_change_predictions(spark, landings, model):
    runs = read_landed_runs(spark, landings["sample"])
    run = (
        runs.where(F.col("play_id").isNotNull() & (F.col("epoch_time") < JULY_1))
        .orderBy(*LINEAGE_COLUMNS)
        .limit(1)
    )
    duplicates_df = run.withColumn(
        "line_no", F.explode(F.sequence(F.lit(-3000), F.lit(-1)))
    )
    assert_same_rows(model(runs.unionByName(duplicates_df)), model(runs))


@pytest.mark.parametrize(
    "model",
    [
        skill.win_prediction,
        choices.card_pick_prediction,
        players.host_return_prediction,
    ],
)
def test_probabilities_stay_in_range_on_edge_cases_and_without_training_data(
    spark, landings, model
):
    df = read_landed_runs(spark, landings["odd"])
    for runs in (
        df,
        df.where(
            F.col("epoch_time") >= JULY_1 - (DAY if "host" in model.__name__ else 0)
        ),
    ):
        probs = [row[-1] for row in collect_rows(model(runs))]
        assert probs and all(0 < prob < 1 for prob in probs)


def test_uplift_recovers_known_effect_and_adjusts_for_confounder(spark):
    rng, records = random.Random(1), []
    for n in range(8000):
        level = rng.choice([0, 20])
        picked_boon = rng.random() < 0.5
        picked_fad = rng.random() < (0.8 if level == 0 else 0.2)
        rewards = [choice(*(("Fad",) if picked_fad else ("SKIP", "Fad"))), None]
        rewards.append(choice(*(("Boon+1", None) if picked_boon else (None, "Boon"))))
        won = rng.random() < (0.6 if level == 0 else 0.1) + 0.2 * picked_boon
        host = f"h{n % 50}" if n % 9 else None
        records.append(
            record(host, victory=won, ascension_level=level, card_choices=rewards)
        )
    actual = {
        row.card: row
        for row in card_effects.card_pick_uplift(make_runs_df(spark, records)).collect()
    }
    assert set(actual) == {"Boon", "Fad"} and actual["Fad"].offers == 8000
    assert actual["Boon"].uplift == pytest.approx(0.2, abs=0.03)
    assert (
        actual["Fad"].uplift == pytest.approx(0, abs=0.03)
        and actual["Fad"].raw_difference > 0.25
    )
    assert actual["Boon"].std_error == pytest.approx(0.0092, rel=0.2)


def test_uplift_controls_for_earlier_picks_and_level(spark):
    rng, records = random.Random(2), []
    for n in range(16_000):
        level = rng.choice([0, 20])
        picked_strong = rng.random() < 0.5
        picks = {
            "Strong": picked_strong,
            "Useless": rng.random() < (0.9 if picked_strong else 0.1),
        }
        picks["Easy"] = rng.random() < (0.9 if level == 0 else 0.1)
        won = (
            rng.random()
            < (0.3 if level == 0 else 0.05) + 0.3 * picked_strong + 0.3 * picks["Easy"]
        )
        rewards = [
            choice(card) if picked else choice("SKIP", card)
            for card, picked in picks.items()
        ]
        records.append(
            record(
                f"h{n % 50}",
                JULY_1 + n * 900,
                victory=won,
                ascension_level=level,
                card_choices=rewards,
            )
        )
    actual = dict(
        collect_rows(
            card_effects.card_pick_uplift(make_runs_df(spark, records)).select(
                "card", "uplift"
            )
        )
    )
    assert actual == pytest.approx({"Strong": 0.3, "Useless": 0, "Easy": 0.3}, abs=0.03)


def test_models_handle_record_with_thousands_of_packs(spark):
    # The corrupt pack list is synthetic test data.
    junk_packs = [f"junk{n}" for n in range(2100)]
    base_fields = {"current_packs": "A", "pack_choices": [choice("A")]}
    records = [
        record(f"h{n % 7}", victory=n % 3 == 0, **base_fields) for n in range(60)
    ]
    records.append(
        record(
            "h0",
            current_packs=",".join(["A", *junk_packs]),
            pack_choices=[*map(choice, junk_packs)],
        )
    )
    runs = make_runs_df(spark, records)
    assert skill.skill_adjusted_packs(runs).count() == 1 + len(junk_packs)
    assert players.pack_recommendations(runs).count() == 6 * 5


@pytest.mark.parametrize(
    "module, limit, query",
    [
        (card_effects, "MAX_STEPS", "card_win_effects"),
        (decks, "MAX_K_MEANS_STEPS", "deck_archetypes"),
    ],
)
def test_model_raises_on_non_convergence(
    spark, landings, monkeypatch, module, limit, query
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        getattr(queries, query)(spark, landings["sample"])


@pytest.mark.parametrize(
    "query",
    [
        queries.card_communities,
        queries.deck_archetypes,
        queries.win_prediction,
        queries.card_pick_prediction,
        queries.card_pick_uplift,
        queries.pack_recommendations,
        queries.host_return_prediction,
    ],
)
def test_empty_input_returns_no_rows(spark, landings, query):
    assert query(spark, landings["empty"]).collect() == []
