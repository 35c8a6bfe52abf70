"""Insight and report view queries that run against a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from decklens.insights import rates, views
from decklens.insights.rates import run_insight
from decklens.insights.reports import ReportInputs, pack_win_report
from decklens.warehouse.tables import read_landed_tables


def win_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate at each difficulty level."""
    return run_insight("win_by_asc", read_landed_tables(spark, data_dir))


def median_deck_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median final deck size of winning runs at each difficulty level."""
    return run_insight("median_deck", read_landed_tables(spark, data_dir))


def pack_pick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pack's pick rate when offered."""
    return run_insight("pack_pick", read_landed_tables(spark, data_dir))


def pack_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the runs that include each pack."""
    return run_insight("pack_win", read_landed_tables(spark, data_dir))


def card_pick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's pick rate when offered as a reward, grouping upgrades under the base card."""
    return run_insight("card_pick", read_landed_tables(spark, data_dir))


def card_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's win rate, weighted by its number of copies in final decks."""
    return run_insight("card_win", read_landed_tables(spark, data_dir))


def pack_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each pack's win rate by difficulty level, alongside its overall win rate."""
    return run_insight("win_by_asc_and_pack", read_landed_tables(spark, data_dir))


def expansion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of runs played with expansion packs enabled."""
    return run_insight("expansion_enabled", read_landed_tables(spark, data_dir))


def pack_level_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pack's win rate at each level with its overall win rate."""
    return views.compare_levels_to_overall(
        rates.pack_level_pivot(read_landed_tables(spark, data_dir), min_support=1)
    )


def report_own_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pack win report, excluding packs from other namespaces."""
    return views.filter_own_packs(
        pack_win_report(ReportInputs(read_landed_tables(spark, data_dir)))
    )
