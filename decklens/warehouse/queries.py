"""Queries that derive the warehouse tables and card dimension from a landing folder without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from decklens.schemas import LINEAGE_COLUMNS
from decklens.sources.mappings import add_card_labels, read_landed_catalogue
from decklens.warehouse import tables
from decklens.warehouse.tables import read_landed_runs


def runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's scalar fields, with defaults applied, and its deck size."""
    return tables.run_rows(read_landed_runs(spark, data_dir)).drop(*LINEAGE_COLUMNS)


def master_deck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card copy in a final deck, split into card id and upgrade level."""
    return tables.deck_rows(read_landed_runs(spark, data_dir)).drop(*LINEAGE_COLUMNS)


def packs_present_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packs present in each run."""
    return tables.present_pack_rows(read_landed_runs(spark, data_dir)).drop(
        *LINEAGE_COLUMNS
    )


def pack_choices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offered packs, whether picked or not."""
    return tables.pack_choice_rows(read_landed_runs(spark, data_dir)).drop(
        *LINEAGE_COLUMNS
    )


def cards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picked, unpicked and final-deck cards."""
    return tables.card_rows(read_landed_runs(spark, data_dir)).drop(*LINEAGE_COLUMNS)


def card_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the two mapping files into a lookup table of pack, rarity and display labels by card."""
    return add_card_labels(read_landed_catalogue(spark, data_dir))
