"""Entry points that fit each model on the data in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from decklens.models import card_effects, choices, decks, players, skill
from decklens.operators.scratch import new_scratch_path
from decklens.sources.mappings import read_landed_catalogue
from decklens.sources.table_folder import TableFolder
from decklens.warehouse.tables import read_landed_runs


def pack_draft_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pack's draft strength, controlling for the packs offered alongside it."""
    return choices.pack_draft_strength(read_landed_runs(spark, data_dir))


def card_preference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cards by preference, giving more weight to being picked over a highly ranked card."""
    return choices.card_preference_rank(read_landed_runs(spark, data_dir))


def card_pick_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the offered cards a player will pick."""
    return choices.card_pick_prediction(read_landed_runs(spark, data_dir))


def skill_adjusted_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pack's effect on win rate, controlling for player skill and ascension level."""
    return skill.skill_adjusted_packs(read_landed_runs(spark, data_dir))


def win_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's win probability from features known at its start."""
    return skill.win_prediction(read_landed_runs(spark, data_dir))


def card_win_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's effect on the odds of winning, controlling for the rest of the deck and ascension level."""
    return card_effects.card_win_effects(read_landed_runs(spark, data_dir))


def card_pick_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift in win probability from picking an offered card."""
    return card_effects.card_pick_uplift(read_landed_runs(spark, data_dir))


def frequent_card_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card combinations that occur frequently in winning decks."""
    return decks.frequent_card_sets(
        read_landed_runs(spark, data_dir), read_landed_catalogue(spark, data_dir)
    )


def card_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of co-occurring cards, along with the pack each card belongs to."""
    return decks.card_communities(
        read_landed_runs(spark, data_dir), read_landed_catalogue(spark, data_dir)
    )


def pack_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five previously undrafted packs for each host."""
    return players.pack_recommendations(read_landed_runs(spark, data_dir))


def host_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which recently active hosts will play again in the next month."""
    return players.host_return_prediction(read_landed_runs(spark, data_dir))


def deck_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster winning decks into twelve archetypes and store their profiles; return each deck's archetype."""
    archetypes = decks.deck_archetypes(
        read_landed_runs(spark, data_dir), read_landed_catalogue(spark, data_dir)
    )
    TableFolder(spark, new_scratch_path(spark, "archetypes")).store(
        "archetype_profiles", archetypes.profiles
    )
    return archetypes.decks
