"""Card analytics: pick rates, upgrades, co-occurrence and deck win rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.cards import card_id, distinct_cards, taken_card, upgrade_level
from decklens.functions.lists import distinct_non_null, evaluate_once
from decklens.functions.statistics import outcome_counts, sum_columns, wilson_interval
from decklens.insights.rates import compute_pick_rates
from decklens.operators.cooccurrence import count_pairs
from decklens.sources.mappings import get_mapped_cards
from decklens.warehouse.tables import card_offers

LAST_EARLY_REWARD = 5
LAST_MIDDLE_REWARD = 12


def aggregate_deck_outcomes(runs: DataFrame) -> DataFrame:
    """Count the final decks containing each card and their wins, returning `card, decks, wins`."""
    deck_cards = runs.select(
        F.explode(distinct_cards(F.col("master_deck"))).alias("card"), "victory"
    )
    return deck_cards.groupBy("card").agg(*outcome_counts("decks"))


def aggregate_card_usage(runs: DataFrame) -> DataFrame:
    """Return `card, seen, picked, copies, won_copies` for each card that was offered or is in a final deck."""
    offers = compute_pick_rates(card_offers(runs), "card").drop("pick_rate")
    copies = (
        _count_copies_by_text(runs)
        .withColumn("card", card_id(F.col("text")))
        .drop("text")
    )
    usage = offers.unionByName(copies, allowMissingColumns=True).dropna(subset="card")
    return (
        usage.groupBy("card")
        .agg(*sum_columns("seen", "picked", "copies", "won_copies"))
        .fillna(0)
    )


def card_deck_win_rate(runs: DataFrame) -> DataFrame:
    """Compute each card's win rate and 95% Wilson interval, counting each deck once."""
    copies = (
        _count_copies_by_text(runs)
        .groupBy(card_id(F.col("text")).alias("card"))
        .agg(*sum_columns("copies"))
    )
    lower_bound, upper_bound = wilson_interval(F.col("wins"), F.col("decks"))
    return (
        aggregate_deck_outcomes(runs)
        .join(copies, "card")
        .select(
            "card",
            "decks",
            "wins",
            F.try_divide("wins", "decks").alias("win_rate"),
            F.try_divide("copies", "decks").alias("mean_copies"),
            lower_bound.alias("rate_low"),
            upper_bound.alias("rate_high"),
        )
    )


def card_copy_curve(runs: DataFrame) -> DataFrame:
    """Compute each card's win rate by copy count, and the change relative to decks with one fewer copy."""
    cards, position = F.col("cards"), F.col("place")
    sorted_deck = F.sort_array(F.transform("master_deck", card_id))
    last_occurrences = (
        runs.select("victory", evaluate_once(sorted_deck).alias("cards"))
        .select("*", F.posexplode(cards).alias("place", "card"))
        .where(
            F.col("card").isNotNull()
            & ~F.get(cards, position + 1).eqNullSafe(F.col("card"))
        )
    )
    copy_count = position + 2 - F.array_position(cards, F.col("card"))
    curve = last_occurrences.groupBy("card", copy_count.alias("copies")).agg(
        *outcome_counts("decks")
    )
    rate = F.try_divide("wins", "decks")
    prev_window = Window.partitionBy("card").orderBy("copies").rangeBetween(-1, -1)
    return curve.withColumns(
        {"win_rate": rate, "rate_change": rate - F.max(rate).over(prev_window)}
    )


def count_decks(runs: DataFrame) -> int:
    """Count the runs whose final deck contains at least one non-null card."""
    return runs.where(F.exists("master_deck", lambda card: card.isNotNull())).count()


def card_pair_synergy(runs: DataFrame, min_decks: int = 20) -> DataFrame:
    """Compute the win rate and `lift` (observed over expected co-occurrence) of card pairs in the same deck."""
    conditions = {"decks": F.lit(True), "wins": F.col("victory")}
    pairs = count_pairs(runs, distinct_cards(F.col("master_deck")), conditions)
    lift = (
        F.col("decks")
        * float(count_decks(runs))
        / (F.col("decks_a").cast("double") * F.col("decks_b"))
    )
    return pairs.where(F.col("decks") >= min_decks).select(
        F.col("item_a").alias("card_a"),
        F.col("item_b").alias("card_b"),
        "decks",
        "wins",
        F.try_divide("wins", "decks").alias("win_rate"),
        lift.alias("lift"),
        F.try_divide("wins_a", "decks_a").alias("rate_a"),
        F.try_divide("wins_b", "decks_b").alias("rate_b"),
    )


def card_pick_impact(runs: DataFrame) -> DataFrame:
    """Compare win rates between runs that picked a card and runs that were offered it but never picked it."""
    picked = distinct_non_null(F.transform("card_choices.picked", taken_card))
    not_picked = distinct_cards(F.flatten(F.array_compact("card_choices.not_picked")))
    return _compare_group_win_rates(runs, picked, not_picked).toDF(
        "card", "taken_runs", "taken_win_rate", "passed_runs", "passed_win_rate"
    )


def card_pick_by_stage(runs: DataFrame) -> DataFrame:
    """Aggregate each card's offers, picks, skipped rewards and pick rate by run stage (early, middle or late)."""
    choice_no = F.col("choice_no")
    stage = F.when(choice_no <= LAST_EARLY_REWARD, "early").when(
        choice_no <= LAST_MIDDLE_REWARD, "middle"
    )
    return (
        card_offers(runs)
        .dropna(subset="card")
        .groupBy("card", stage.otherwise("late").alias("stage"))
        .agg(
            F.count("*").alias("seen"),
            F.count_if("picked").alias("picked"),
            F.count_if(~F.col("taken")).alias("skipped"),
        )
        .withColumn("pick_rate", F.try_divide("picked", "seen"))
    )


def card_upgrade_effect(runs: DataFrame) -> DataFrame:
    """Compute each card's upgrade rate and the win rates of its decks with and without an upgraded copy."""
    level = upgrade_level(F.col("text"))
    copy_stats = (
        _count_copies_by_text(runs)
        .groupBy(card_id(F.col("text")).alias("card"))
        .agg(
            F.sum("copies").alias("copies"),
            (
                F.sum(F.when(level > 0, F.col("copies")).otherwise(0)) / F.sum("copies")
            ).alias("upgraded_share"),
            F.max(level).alias("max_upgrade"),
        )
    )
    upgraded = distinct_cards(
        F.filter("master_deck", lambda text: upgrade_level(text) > 0)
    )
    deck_stats = _compare_group_win_rates(
        runs, upgraded, distinct_cards(F.col("master_deck"))
    ).toDF(
        "card", "upgraded_decks", "upgraded_win_rate", "plain_decks", "plain_win_rate"
    )
    return copy_stats.join(deck_stats, "card")


def top_cards_per_pack(
    runs: DataFrame, catalogue: DataFrame, places: int = 3, min_decks: int = 20
) -> DataFrame:
    """Return the top and bottom `places` cards per pack by win rate, breaking ties by highest deck count."""
    cards = (
        aggregate_deck_outcomes(runs)
        .where(F.col("decks") >= min_decks)
        .join(get_mapped_cards(catalogue), "card")
        .withColumn("win_rate", F.try_divide("wins", "decks"))
        .withColumn("side", F.explode(F.lit(["best", "worst"])))
    )
    sort_key = F.when(F.col("side") == "best", -F.col("win_rate")).otherwise(
        F.col("win_rate")
    )
    rank = F.row_number().over(
        Window.partitionBy("pack", "side").orderBy(sort_key, F.desc("decks"), "card")
    )
    ranked = cards.select(
        "pack", "side", rank.alias("place"), "card", "decks", "win_rate"
    )
    return ranked.where(F.col("place") <= places)


def pack_rarity_rollup(runs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up pick and win rates of mapped cards by pack and rarity, with pack subtotals and a grand total."""
    totals = (
        aggregate_card_usage(runs)
        .join(get_mapped_cards(catalogue), "card")
        .rollup("pack", "rarity")
        .agg(*sum_columns("seen", "picked", "copies", "won_copies"))
    )
    return totals.select(
        "pack",
        "rarity",
        "seen",
        "picked",
        F.try_divide("picked", "seen").alias("pick_rate"),
        "copies",
        F.try_divide("won_copies", "copies").alias("win_rate"),
    )


def _count_copies_by_text(runs: DataFrame) -> DataFrame:
    """Count deck copies by raw card text, so suffixes are parsed once per distinct value rather than per copy."""
    card_texts = runs.select(F.explode("master_deck").alias("text"), "victory").dropna(
        subset="text"
    )
    return card_texts.groupBy("text").agg(*outcome_counts("copies", "won_copies"))


def _compare_group_win_rates(
    runs: DataFrame, group_a: Column, group_b: Column
) -> DataFrame:
    """Return each card's run count and win rate when it is in `group_a`, then when it is only in `group_b`."""
    card_sets = runs.select("victory", group_a.alias("first"), group_b.alias("second"))
    exploded = card_sets.select(
        "victory",
        F.array_size("first").alias("first_size"),
        F.posexplode(F.array_union("first", "second")).alias("place", "card"),
    )
    in_group_a = F.col("place") < F.col("first_size")
    win = F.col("victory").cast("int")
    return exploded.groupBy("card").agg(
        F.count_if(in_group_a),
        F.avg(F.when(in_group_a, win)),
        F.count_if(~in_group_a),
        F.avg(F.when(~in_group_a, win)),
    )
