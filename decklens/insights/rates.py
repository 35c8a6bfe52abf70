"""The eight insight aggregations: win rates, pick rates, deck sizes and expansion usage.

Inputs are not deduplicated. Pack and card win rates join every held item to every run with the same
play id, so a run that was logged twice is counted four times; `analytics.quality` measures that bias.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions.statistics import outcome_counts, sum_columns
from decklens.operators.joins import salted_join
from decklens.warehouse.tables import NestedItems, RunTables

DEFAULT_MIN_SUPPORT = 100
LEVELS = range(20, -1, -1)


def win_rate_by_level(tables: RunTables) -> DataFrame:
    """Compute wins, total runs and win rate per difficulty level."""
    return level_win_rates(tables.table("runs"))


def level_win_rates(runs: DataFrame) -> DataFrame:
    """Compute `win_rate_by_level` from a batch or streaming DataFrame of runs."""
    counts = runs.groupBy("ascension_level").agg(*outcome_counts("total", "won"))
    return counts.select(
        "ascension_level",
        "won",
        "total",
        F.try_divide("won", "total").alias("win_rate"),
    )


def median_deck_size(tables: RunTables) -> DataFrame:
    """Compute the exact median deck size of winning runs per level, rounding half to even.

    Spark's `median` keeps one count per distinct size, so aggregation state does not grow with the number of runs.
    """
    median = F.bround(F.median("master_deck_size")).cast("int")
    wins_by_level = tables.table("runs").where("victory").groupBy("ascension_level")
    return wins_by_level.agg(
        median.alias("median_deck_size"), F.count("*").alias("winning_runs")
    )


def pack_pick_rate(tables: RunTables) -> DataFrame:
    """Compute the pick rate (picks / offers) per pack. Missing picks and options count as offers of a null pack."""
    offers = tables.table("pack_choices").select(
        F.coalesce("picked_pack", "not_picked_pack").alias("pack"),
        F.col("picked_pack").isNotNull().alias("picked"),
    )
    return compute_pick_rates(offers, "pack")


def card_pick_rate(
    tables: RunTables, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute the pick rate (picks / offers) of each card offered at least `min_support` times."""
    return compute_pick_rates(filter_card_offers(tables.table("cards")), "card").where(
        F.col("seen") >= min_support
    )


def filter_card_offers(cards: DataFrame) -> DataFrame:
    """Filter the `cards` table to card offers and rename `card_id` to `card`."""
    return cards.where(F.col("context") == "choice").withColumnRenamed(
        "card_id", "card"
    )


def compute_pick_rates(offers: DataFrame, *keys: str) -> DataFrame:
    """Aggregate offers with a `picked` flag into `picked`, `seen` and `pick_rate` per key."""
    counts = offers.groupBy(*keys).agg(
        F.count_if("picked").alias("picked"), F.count("*").alias("seen")
    )
    return counts.withColumn("pick_rate", F.try_divide("picked", "seen"))


def pack_level_outcomes(tables: RunTables) -> DataFrame:
    """Count `wins` and `total` per pack and level."""
    return _join_run_outcomes(tables, tables.packs_held(), "pack", "ascension_level")


def pack_win_rate(
    tables: RunTables,
    min_support: int = DEFAULT_MIN_SUPPORT,
    level_outcomes: DataFrame | None = None,
) -> DataFrame:
    """Compute the win rate of runs containing each pack. Pass precomputed `pack_level_outcomes` to skip the join."""
    if level_outcomes is None:
        return _compute_supported_win_rates(
            _join_run_outcomes(tables, tables.packs_held(), "pack"), min_support
        )
    return _compute_supported_win_rates(
        level_outcomes.groupBy("pack").agg(*sum_columns("wins", "total")), min_support
    )


def card_win_rate(
    tables: RunTables, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute the win rate per card, weighted by the number of copies in final decks."""
    return _compute_supported_win_rates(
        _join_run_outcomes(tables, tables.cards_held(), "card"), min_support
    )


def pack_level_pivot(
    tables: RunTables, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Pivot pack win rates by level, with an overall rate. Levels outside `LEVELS` only affect the overall rate."""
    level_col = F.col("ascension_level")
    rate = F.try_divide("wins", "total")
    level_rates = [
        F.max(F.when(level_col == level, rate)).alias(f"a{level}") for level in LEVELS
    ]
    overall_rate = F.try_divide(F.sum("wins"), F.sum("total")).alias("overall_win_rate")
    pivot = (
        pack_level_outcomes(tables)
        .groupBy("pack")
        .agg(*sum_columns("total"), overall_rate, *level_rates)
    )
    return pivot.where(F.col("total") >= min_support).drop("total")


def expansion_rate(tables: RunTables) -> DataFrame:
    """Return a single row with the fraction of runs that have expansion packs enabled."""
    counts = tables.table("runs").agg(
        F.count("*").alias("total_runs"),
        F.sum(F.col("expansion_enabled").cast("int")).alias("with_expansion"),
    )
    return counts.withColumn("rate", F.try_divide("with_expansion", "total_runs"))


def ranking_order(rate_column: str, key: str) -> list[Column]:
    """Return a deterministic sort order: rate descending, with ties broken by id."""
    return [F.desc(rate_column), F.asc_nulls_last(key)]


INSIGHTS: dict[str, Callable[[RunTables, int], DataFrame]] = {
    "win_by_asc": lambda tables, _: win_rate_by_level(tables).orderBy(
        "ascension_level"
    ),
    "median_deck": lambda tables, _: median_deck_size(tables).orderBy(
        "ascension_level"
    ),
    "pack_pick": lambda tables, _: pack_pick_rate(tables).orderBy(
        ranking_order("pick_rate", "pack")
    ),
    "pack_win": lambda tables, n: pack_win_rate(tables, n).orderBy(
        ranking_order("win_rate", "pack")
    ),
    "card_pick": lambda tables, n: card_pick_rate(tables, n).orderBy(
        ranking_order("pick_rate", "card")
    ),
    "card_win": lambda tables, n: card_win_rate(tables, n).orderBy(
        ranking_order("win_rate", "card")
    ),
    "win_by_asc_and_pack": lambda tables, n: pack_level_pivot(tables, n).orderBy(
        ranking_order("overall_win_rate", "pack")
    ),
    "expansion_enabled": lambda tables, _: expansion_rate(tables),
}
KIND_ALIASES = {"median_deck_size": "median_deck"}


def resolve_kind(name: str) -> str:
    """Resolve a name or alias to an insight or report kind. Raise ValueError if it is unknown."""
    kind = KIND_ALIASES.get(name, name)
    if kind not in INSIGHTS:
        raise ValueError(f"unknown kind {name!r}; choose from {', '.join(INSIGHTS)}")
    return kind


def run_insight(
    kind: str, tables: RunTables, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute the named insight, sorted for display. `min_support` only applies to pack win rates and card rates."""
    return INSIGHTS[resolve_kind(kind)](tables, min_support)


def _join_run_outcomes(
    tables: RunTables, held_items: NestedItems, item_column: str, *group_keys: str
) -> DataFrame:
    """Join items to run outcomes and sum per item. Pre-aggregating by play id counts duplicate runs without fan-out."""
    outcomes = (
        tables.table("runs")
        .groupBy("play_id", *group_keys)
        .agg(*outcome_counts("total"))
    )
    joined = salted_join(held_items.rows, outcomes, ["play_id"], tables.hot_play_ids)
    return (
        held_items.unpack(joined)
        .groupBy(item_column, *group_keys)
        .agg(*sum_columns("wins", "total"))
    )


def _compute_supported_win_rates(outcomes: DataFrame, min_support: int) -> DataFrame:
    return outcomes.where(F.col("total") >= min_support).withColumn(
        "win_rate", F.try_divide("wins", "total")
    )
