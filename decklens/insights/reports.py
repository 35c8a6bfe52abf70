"""Format insights as reports, with row numbers, labels instead of ids and percentages instead of rates."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.labels import (
    DEFAULT_NAMESPACE,
    card_label,
    pack_label,
    format_percent,
)
from decklens.functions.statistics import sum_columns
from decklens.insights import rates
from decklens.operators.ordering import add_summary_row_numbers
from decklens.sources.mappings import get_mapped_cards
from decklens.warehouse.tables import RunTables

ZERO_PERCENT = "0.00"


@dataclass(frozen=True)
class ReportOptions:
    """Report settings. `min_support` filters out rows with small samples; `namespace` is stripped from labels."""

    min_support: int = 1
    include_overall: bool = True
    namespace: str = DEFAULT_NAMESPACE


@dataclass(frozen=True)
class ReportInputs:
    """Inputs to the report builders. Only the two card reports require the card `catalogue`."""

    tables: RunTables
    catalogue: DataFrame | None = None
    options: ReportOptions = ReportOptions()
    pack_level_outcomes: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.tables.table("runs").sparkSession


def win_by_level_report(inputs: ReportInputs) -> DataFrame:
    """Report win rates for levels with over `min_support` runs. The optional overall row covers all levels."""
    level_rates = rates.win_rate_by_level(inputs.tables)
    df = level_rates.where(F.col("total") > inputs.options.min_support)
    if inputs.options.include_overall:
        df = df.unionByName(
            level_rates.agg(*sum_columns("won", "total")).fillna(0),
            allowMissingColumns=True,
        )
    return add_summary_row_numbers(df, F.asc_nulls_first("ascension_level")).select(
        "row_no",
        F.coalesce(F.col("ascension_level").cast("string"), F.lit("Overall")).alias(
            "ascension_level"
        ),
        "won",
        "total",
        format_percent(F.try_divide("won", "total"), ZERO_PERCENT).alias("win_rate"),
    )


def median_deck_report(inputs: ReportInputs) -> DataFrame:
    """Report the median deck size for levels with over `min_support` winning runs."""
    df = rates.median_deck_size(inputs.tables).where(
        F.col("winning_runs") > inputs.options.min_support
    )
    return add_summary_row_numbers(df, "ascension_level").select(
        "row_no", "ascension_level", "median_deck_size"
    )


def pack_pick_report(inputs: ReportInputs) -> DataFrame:
    """Rank all offered packs by pick rate."""
    return _build_ranking(
        rates.pack_pick_rate(inputs.tables), "pack", ["pick_rate"], inputs
    )


def pack_win_report(inputs: ReportInputs) -> DataFrame:
    """Rank packs by win rate."""
    df = rates.pack_win_rate(
        inputs.tables, inputs.options.min_support, inputs.pack_level_outcomes
    )
    return _build_ranking(df, "pack", ["win_rate"], inputs)


def card_pick_report(inputs: ReportInputs) -> DataFrame:
    """Rank mapped cards by pick rate, including their pack and rarity."""
    return _build_card_ranking(
        rates.card_pick_rate(inputs.tables, inputs.options.min_support),
        "pick_rate",
        inputs,
    )


def card_win_report(inputs: ReportInputs) -> DataFrame:
    """Rank mapped cards by win rate, including their pack and rarity."""
    return _build_card_ranking(
        rates.card_win_rate(inputs.tables, inputs.options.min_support),
        "win_rate",
        inputs,
    )


def pack_level_report(inputs: ReportInputs) -> DataFrame:
    """Rank packs by overall win rate, with a win percentage column for each level."""
    df = rates.pack_level_pivot(inputs.tables, inputs.options.min_support)
    return _build_ranking(df, "pack", df.columns[1:], inputs)


def expansion_report(inputs: ReportInputs) -> DataFrame:
    """Report the percentage of runs with expansions enabled, or zeros if there are no runs."""
    df = (
        rates.expansion_rate(inputs.tables)
        .fillna(0)
        .withColumn("rate", format_percent(F.col("rate")))
    )
    return df.select(F.lit(1).cast("bigint").alias("row_no"), "*")


@dataclass(frozen=True)
class Report:
    """A report definition. `build` returns `row_no` followed by one column per header."""

    kind: str
    title: str
    description: str
    headers: tuple[str, ...]
    build: Callable[[ReportInputs], DataFrame]


# User-facing titles, descriptions and headers, in publication order.
REPORTS = (
    Report(
        "win_by_asc",
        "Win Rate by Ascension Level",
        "Win rate for each ascension level",
        ("Ascension Level", "Won", "Total", "Win Rate"),
        win_by_level_report,
    ),
    Report(
        "pack_pick",
        "Pack Pick Rate",
        "How often a pack is picked",
        ("Pack", "Picked", "Seen", "Pick Rate"),
        pack_pick_report,
    ),
    Report(
        "pack_win",
        "Pack Win Rate",
        "Win rate for each pack",
        ("Pack", "Wins", "Total", "Win Rate"),
        pack_win_report,
    ),
    Report(
        "card_pick",
        "Card Pick Rate",
        "How often a card is picked when offered as a card reward",
        ("Rarity", "Pack", "Card", "Picked", "Seen", "Pick Rate"),
        card_pick_report,
    ),
    Report(
        "card_win",
        "Win Rate by Card",
        "Win rate for each card",
        ("Rarity", "Pack", "Card", "Wins", "Total", "Win Rate"),
        card_win_report,
    ),
    Report(
        "win_by_asc_and_pack",
        "Win Rate by Pack and Asc",
        "Pack win rates across ascension levels",
        ("Pack", "Overall Win Rate", *[f"A{level}" for level in rates.LEVELS]),
        pack_level_report,
    ),
    Report(
        "median_deck",
        "Median Deck Sizes",
        "Median deck size of winning runs for each ascension level",
        ("Ascension Level", "Median Deck Size"),
        median_deck_report,
    ),
    Report(
        "expansion_enabled",
        "Expansion Pack Usage",
        "Percentage of runs with expansion packs enabled",
        ("Total Runs", "With Expansion", "Rate"),
        expansion_report,
    ),
)


def select_reports(kinds: Iterable[str] | None = None) -> list[Report]:
    """Return the reports of the given kinds, or all eight by default. Raise ValueError for an unknown kind."""
    selected_kinds = set(
        rates.INSIGHTS if kinds is None else map(rates.resolve_kind, kinds)
    )
    return [report for report in REPORTS if report.kind in selected_kinds]


def _build_ranking(
    df: DataFrame, key: str, rate_columns: list[str], inputs: ReportInputs
) -> DataFrame:
    """Rank by the first rate column, then format for display. Ids that share a label remain separate rows."""
    display_columns = {name: format_percent(F.col(name)) for name in rate_columns}
    display_columns["pack"] = pack_label("pack", inputs.options.namespace)
    ranked = add_summary_row_numbers(df, *rates.ranking_order(rate_columns[0], key))
    return ranked.withColumns(display_columns).select("row_no", *df.columns)


def _build_card_ranking(
    df: DataFrame, rate_column: str, inputs: ReportInputs
) -> DataFrame:
    if inputs.catalogue is None:
        raise ValueError("the card reports need the mapping files")
    mapped = df.join(get_mapped_cards(inputs.catalogue), "card").select(
        "rarity", "pack", *df.columns
    )
    ranking = _build_ranking(mapped, "card", [rate_column], inputs)
    return ranking.withColumn("card", card_label("card", inputs.options.namespace))
