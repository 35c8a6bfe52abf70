"""Test each analysis on a few runs against hand-computed results derived independently of its SQL."""

from datetime import date
from math import sqrt

import pytest

from decklens.analytics import cards, difficulty, hosts, packs, quality
from tests.support import (
    DAY,
    JANUARY_15,
    JULY_1,
    assert_same_rows,
    make_catalogue_df,
    choice,
    record,
    collect_rows,
    make_runs_df,
)


def won(*args, **event):
    return record(*args, victory=True, **event)


lost = record

DECKS = [
    won(
        master_deck=["A", "A+1", "B", None],
        card_choices=[choice("A+1", "B"), choice("skip", "A", "C")],
    ),
    won(
        master_deck=["A+12", "C+x"],
        card_choices=[None] * 4 + [choice("B")] * 2 + [None] * 5 + [choice("B")] * 2,
    ),
    lost(
        master_deck=["A", "B", "B+0"], card_choices=[choice("Singing Bowl", "A", None)]
    ),
    lost(master_deck=[None]),
]
PACK_RUNS = [
    won(
        "x",
        current_packs="P, Q,P",
        ascension_level=1,
        pack_choices=[choice("P", "Q", "Q", "P"), choice(None, "Q")],
    ),
    won("x", current_packs="P", pack_choices=[choice("Q", "P", "R"), choice("P", "Q")]),
    lost("x", current_packs="P,Q", ascension_level=1),
    lost("y", current_packs="P,"),
    won(None, current_packs="Q", ascension_level=1),
    lost("y", current_packs=None, ascension_level=1),
]


@pytest.fixture
def check(spark):
    return lambda analysis, records, expected, **options: assert_same_rows(
        analysis(make_runs_df(spark, records), **options), expected
    )


@pytest.fixture
def catalogue(spark):
    return make_catalogue_df(
        spark, {"Old": ["A"], "P": ["A", "B"], "": ["C"]}, {"A": "Rare", "C": "Common"}
    )


def test_card_deck_win_rate(spark):
    rows = sorted(collect_rows(cards.card_deck_win_rate(make_runs_df(spark, DECKS))))
    assert [row[:5] for row in rows] == [
        ("A", 3, 2, 2 / 3, 4 / 3),
        ("B", 2, 1, 0.5, 1.5),
        ("C+x", 1, 1, 1, 1),
    ]
    wilson_bounds = [0.2077, 0.9385, 0.0945, 0.9055, 0.2065, 1]
    assert [bound for row in rows for bound in row[5:]] == pytest.approx(
        wilson_bounds, abs=1e-4
    )


def test_card_copy_curve(check):
    records = [won(master_deck=["A", "A+1"]), won(master_deck=["A", None])]
    records += [lost(master_deck=["A"]), lost(master_deck=["A"] * 4)]
    expected = [
        ("A", 1, 2, 1, 0.5, None),
        ("A", 2, 1, 1, 1.0, 0.5),
        ("A", 4, 1, 0, 0.0, None),
    ]
    check(cards.card_copy_curve, records, expected)


def test_card_pair_synergy(check):
    records = [*DECKS, lost(master_deck=["D"])]
    check(
        cards.card_pair_synergy,
        records,
        [("A", "B", 2, 1, 0.5, 2 * 4 / (3 * 2), 2 / 3, 0.5)],
        min_decks=2,
    )


def test_card_pick_impact(check):
    check(
        cards.card_pick_impact,
        DECKS,
        [("A", 1, 1.0, 1, 0.0), ("B", 1, 1.0, 1, 1.0), ("C", 0, None, 1, 1.0)],
    )


def test_card_pick_by_stage(check):
    early = [
        ("A", "early", 3, 1, 2, 1 / 3),
        ("B", "early", 2, 1, 0, 0.5),
        ("C", "early", 1, 0, 1, 0.0),
    ]
    check(
        cards.card_pick_by_stage,
        DECKS,
        [*early, ("B", "middle", 2, 2, 0, 1.0), ("B", "late", 1, 1, 0, 1.0)],
    )


def test_card_upgrade_effect(check):
    never_upgraded = [
        ("B", 3, 0.0, 0, 0, None, 2, 0.5),
        ("C+x", 1, 0.0, 0, 0, None, 1, 1.0),
    ]
    check(
        cards.card_upgrade_effect,
        DECKS,
        [("A", 4, 0.5, 12, 2, 1.0, 1, 0.0), *never_upgraded],
    )


def test_top_cards_per_pack(check, catalogue):
    expected = [("P", "best", 1, "A", 3, 2 / 3), ("P", "worst", 1, "B", 2, 0.5)]
    check(
        cards.top_cards_per_pack,
        DECKS,
        expected,
        catalogue=catalogue,
        places=1,
        min_decks=2,
    )
    tied_records = [won(master_deck=["A", "B"]), won(master_deck=["B"])]
    tie_winner = (1, "B", 2, 1.0)
    expected = [("P", "best", *tie_winner), ("P", "worst", *tie_winner)]
    check(
        cards.top_cards_per_pack,
        tied_records,
        expected,
        catalogue=catalogue,
        places=1,
        min_decks=1,
    )


def test_pack_rarity_rollup(check, catalogue):
    total = 8, 5, 5 / 8, 7, 4 / 7
    by_rarity = [
        ("P", "Rare", 3, 1, 1 / 3, 4, 0.75),
        ("P", "Unknown", 5, 4, 0.8, 3, 1 / 3),
    ]
    check(
        cards.pack_rarity_rollup,
        DECKS,
        [*by_rarity, ("P", None, *total), (None, None, *total)],
        catalogue=catalogue,
    )


def test_unmapped_cards(check, catalogue):
    expected = [
        ("B", False, True, 5, 3),
        ("C", True, False, 1, 0),
        ("C+x", True, True, 0, 1),
    ]
    check(quality.unmapped_cards, DECKS, expected, catalogue=catalogue)


def test_infer_card_packs(check, catalogue):
    offers = {"P,Wide": ["A"], "Q,Wide": ["B+1", "C"], "Wide": [], "": ["A", "Never"]}
    records = [
        lost(current_packs=loadout, card_choices=[choice("SKIP", *ids)])
        for loadout, ids in offers.items()
    ] * 2
    records.append(lost(current_packs="Z,Y", card_choices=[choice("Once", "Once")]))
    sure = [
        ("A", 2, "P", 1.0, "P", "agrees"),
        ("B", 2, "Q", 1.0, "P", "differs"),
        ("C", 2, "Q", 1.0, None, "missing"),
    ]
    unsure = ("Once", 1, "Y", 1.0, None, "unsure")
    check(
        quality.infer_card_packs,
        records,
        [*sure, unsure],
        catalogue=catalogue,
        min_runs=2,
    )


def test_duplicate_bias(check):
    duplicates = [
        lost("h", 1.0, play_id="r", current_packs="P,Gone"),
        won("h", 2.0, play_id="r", current_packs="P,P"),
    ]
    records = [
        *duplicates,
        lost(play_id="s", current_packs="P"),
        won(current_packs="P"),
    ]
    check(
        quality.duplicate_bias,
        records,
        [("P", 7, 3 / 7, 2, 0.5), ("Gone", 2, 0.5, 0, None)],
    )


def test_late_arrivals(check):
    records = [
        lost("h", time, "2024/07/01") for time in (JULY_1, JULY_1, JULY_1 - 0.5, None)
    ]
    by_event_month = [
        (date(2024, 7, 1), 0, 2, 0.5),
        (date(2024, 6, 1), 1, 1, 0.25),
        (None, None, 1, 0.25),
    ]
    check(quality.late_arrivals, records, [(2024, 7, *row) for row in by_event_month])


def test_win_rate_cube(spark):
    records = [
        won(pmversion="1", playtime=10),
        lost(pmversion="1", playtime=-5),
        lost(playtime=30, ascension_level=2),
    ]
    rows = collect_rows(difficulty.win_rate_cube(make_runs_df(spark, records)))
    assert len(rows) == 12 * 2 + 4
    assert (15, None, None, None, None, 3, 1, 1 / 3, 20.0) in rows and (
        0,
        "1",
        None,
        0,
        False,
        2,
        1,
        0.5,
        10.0,
    ) in rows
    assert (7, None, None, None, None, 1, 0, 0.0, 30.0) in rows


def test_floor_survival(check):
    deaths = [lost(floor_reached=floor, killed_by="Slime") for floor in (-1, None, 5)]
    records = [*deaths, lost(floor_reached=5), won(floor_reached=9, killed_by="Slime")]
    check(
        difficulty.floor_survival,
        records,
        [(0, 0, 4, 1, 0.75), (0, 5, 3, 1, 0.5), (0, 9, 1, 0, 0.5)],
    )


def test_deadliest_enemies(check):
    deaths = [
        lost(killed_by=enemy, floor_reached=floor)
        for enemy, floor in (("z", 2), ("z", 5), ("b", 1), ("B", 7))
    ]
    expected = [(0, 1, "z", 2, 0.5, 3.5), (0, 2, "B", 1, 0.25, 7.0)]
    check(
        difficulty.deadliest_enemies,
        [*deaths, won(killed_by="b"), lost()],
        expected,
        places=2,
    )


def test_host_win_streaks(check):
    history = [
        record("x", n, victory=result == "W", ascension_level=9 - n)
        for n, result in enumerate("LWWWLW")
    ]
    duplicates = [won("x", time, play_id="last") for time in (7.0, 8.0)]
    records = [*duplicates, *history, lost("x", None), won(None), lost("y")]
    check(
        hosts.host_win_streaks, records, [("x", 7, 5, 3, 2, 8), ("y", 1, 0, 0, 0, None)]
    )


def test_level_progression(check):
    histories = {"a": "LLLLLWW", "b": "W", "c": "LWL", "d": "LL"}
    records = [
        record(host, n, victory=result == "W")
        for host in histories
        for n, result in enumerate(histories[host])
    ]
    records.append(lost("a", ascension_level=1))
    check(
        hosts.level_progression, records, [(0, 4, 3, 3.0, 2.0), (1, 1, 0, None, None)]
    )


def test_host_retention(check):
    times = {
        "a": [0.0, JANUARY_15, JANUARY_15 + DAY, JULY_1],
        "b": [JANUARY_15, None],
        "c": [JULY_1],
        None: [JULY_1],
    }
    expected = [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 6, 1, 2, 0.5),
        (date(2024, 7, 1), 0, 1, 1, 1.0),
    ]
    check(
        hosts.host_retention,
        [lost(host, time) for host in times for time in times[host]],
        expected,
    )


def test_hat_popularity(check):
    host_hats = [
        ("a", "Cap"),
        ("a", "Cap"),
        ("a", "Fez"),
        ("b", "Cap"),
        ("b", "Fez"),
        ("b", None),
        ("b", None),
    ]
    records = [
        *[lost(host, picked_hat=hat) for host, hat in host_hats],
        won(None, picked_hat="Cap"),
    ]
    check(
        hosts.hat_popularity, records, [("Cap", 4, 0.25, 2, 2), ("Fez", 2, 0.0, 2, 1)]
    )


def test_monthly_pack_trend(check):
    runs = [
        ("2023/12/1", True, "P"),
        ("2024/01/1", False, "P,P"),
        ("2024/01/2", True, ""),
        ("2024/03/1", True, "P"),
    ]
    records = [
        record(path=path, victory=victory, current_packs=loadout)
        for path, victory, loadout in runs
    ]
    months = [
        (2023, 12, 1, 1.0, 1.0, 1.0, None),
        (2024, 1, 1, 0.0, 0.5, 0.5, 1.0),
        (2024, 3, 1, 1.0, 1.0, 0.5, None),
    ]
    check(packs.monthly_pack_trend, records, [("P", *month) for month in months])


def test_version_balance_shift(check):
    results = {"1.10.0": "WWWL", "1.9.0": "WLLL", "1.9.5": "W", "1.11.0-beta": "WWWW"}
    records = [
        record(pmversion=v, victory=result == "W", current_packs="P")
        for v in results
        for result in results[v]
    ]
    expected = [
        ("P", "1.9.0", 4, 1, None, None, None),
        ("P", "1.10.0", 4, 3, "1.9.0", 0.5, sqrt(2)),
    ]
    check(packs.version_balance_shift, records, expected, min_runs=4)


def test_pack_level_adjusted(check):
    check(
        packs.pack_level_adjusted,
        PACK_RUNS,
        [("P", 4, 2, 2.0, 1.0), ("Q", 3, 2, 1.5, 4 / 3)],
    )


def test_host_weighted_pack_win(check):
    check(
        packs.host_weighted_pack_win,
        PACK_RUNS,
        [("P", 4, 2, 0.5, 1 / 3, 0.75), ("Q", 2, 1, 0.5, 0.5, 1.0)],
    )


def test_pack_pair_synergy(check):
    check(
        packs.pack_pair_synergy,
        PACK_RUNS,
        [("P", "Q", 2, 1, 0.5, 0.5, 2 / 3, 6 / 7)],
        min_runs=2,
    )


def test_pack_head_to_head(check):
    check(
        packs.pack_head_to_head,
        PACK_RUNS,
        [("P", "Q", 2, 1, 2 / 3), ("Q", "R", 1, 0, 1.0)],
    )


def test_pack_drafted_vs_dealt(check):
    check(
        packs.pack_drafted_vs_dealt,
        PACK_RUNS,
        [("P", 2, 1.0, 2, 0.0, 2.0), ("Q", 0, None, 3, 2 / 3, None)],
    )
