"""Analytics queries that run against a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from decklens.analytics import cards, difficulty, estimates, hosts, packs, quality
from decklens.operators.scratch import new_scratch_path
from decklens.sources.mappings import read_landed_catalogue
from decklens.sources.table_folder import TableFolder
from decklens.warehouse.tables import read_landed_runs


def duplicate_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate records and duplicate pack entries bias each pack's published win rate."""
    return quality.duplicate_bias(read_landed_runs(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs whose partition month differs from the month in which they were played."""
    return quality.late_arrivals(read_landed_runs(spark, data_dir))


def unmapped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played cards that are missing from the mapping files and measure their usage."""
    return quality.unmapped_cards(
        read_landed_runs(spark, data_dir), read_landed_catalogue(spark, data_dir)
    )


def win_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate win rate and playtime by version, character, level and expansion setting, with all subtotals."""
    return difficulty.win_rate_cube(read_landed_runs(spark, data_dir))


def floor_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of surviving past each floor at each difficulty level."""
    return difficulty.floor_survival(read_landed_runs(spark, data_dir))


def deadliest_enemies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five enemies that end the most runs at each difficulty level."""
    return difficulty.deadliest_enemies(read_landed_runs(spark, data_dir))


def monthly_pack_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pack's popularity and win rate by month."""
    return packs.monthly_pack_trend(read_landed_runs(spark, data_dir))


def version_balance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pack's win rate change between game versions and its statistical significance."""
    return packs.version_balance_shift(read_landed_runs(spark, data_dir))


def pack_level_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pack's actual wins with the expected wins for the levels at which it was played."""
    return packs.pack_level_adjusted(read_landed_runs(spark, data_dir))


def host_weighted_pack_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pack win rates weighted so that a few high-volume hosts cannot dominate."""
    return packs.host_weighted_pack_win(read_landed_runs(spark, data_dir))


def pack_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of packs that win more or less often together than apart."""
    return packs.pack_pair_synergy(read_landed_runs(spark, data_dir))


def pack_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which of two packs players prefer when both are offered."""
    return packs.pack_head_to_head(read_landed_runs(spark, data_dir))


def pack_drafted_vs_dealt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pack's win rate when drafted with its win rate when dealt."""
    return packs.pack_drafted_vs_dealt(read_landed_runs(spark, data_dir))


def card_copy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's win rate by the number of copies in the deck."""
    return cards.card_copy_curve(read_landed_runs(spark, data_dir))


def card_deck_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card win rates with confidence intervals, counting each deck once."""
    return cards.card_deck_win_rate(read_landed_runs(spark, data_dir))


def card_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card pairs that co-occur in decks and compute the win rate of those decks."""
    return cards.card_pair_synergy(read_landed_runs(spark, data_dir))


def card_pick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the win rates of runs that picked an offered card and runs that did not."""
    return cards.card_pick_impact(read_landed_runs(spark, data_dir))


def card_pick_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's pick rate across the stages of a run."""
    return cards.card_pick_by_stage(read_landed_runs(spark, data_dir))


def card_upgrade_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's upgrade rate and the win rate of decks with the upgrade."""
    return cards.card_upgrade_effect(read_landed_runs(spark, data_dir))


def top_cards_per_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three cards per pack as candidates for rebalancing."""
    return cards.top_cards_per_pack(
        read_landed_runs(spark, data_dir), read_landed_catalogue(spark, data_dir)
    )


def pack_rarity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card pick and win rates by pack and rarity, with subtotals."""
    return cards.pack_rarity_rollup(
        read_landed_runs(spark, data_dir), read_landed_catalogue(spark, data_dir)
    )


def host_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's win-loss record and its longest and current win streaks."""
    return hosts.host_win_streaks(read_landed_runs(spark, data_dir))


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each monthly cohort of new hosts."""
    return hosts.host_retention(read_landed_runs(spark, data_dir))


def level_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts that try and clear each level, and their attempts, to show where players get stuck."""
    return hosts.level_progression(read_landed_runs(spark, data_dir))


def hat_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each cosmetic hat's usage, including the hosts that wear it and have it as their favourite."""
    return hosts.hat_popularity(read_landed_runs(spark, data_dir))


def linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that submitted the same runs and therefore likely belong to one player."""
    return hosts.linked_hosts(read_landed_runs(spark, data_dir))


def approx_run_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of deck size, playtime and final floor by level and outcome."""
    return estimates.run_quantiles(read_landed_runs(spark, data_dir))


def approx_frequent_loadouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently used pack combinations."""
    return estimates.frequent_loadouts(read_landed_runs(spark, data_dir))


def pack_win_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for pack win rates, accounting for correlation among a host's runs."""
    return estimates.pack_win_bootstrap(read_landed_runs(spark, data_dir))


def approx_pack_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of each pack's hosts and return distinct host estimates per month and overall."""
    output = TableFolder(spark, new_scratch_path(spark, "sketches"))
    sketches = estimates.build_monthly_host_sketches(read_landed_runs(spark, data_dir))
    return estimates.estimate_hosts_per_period(
        output.store("pack_host_sketches", sketches)
    )
