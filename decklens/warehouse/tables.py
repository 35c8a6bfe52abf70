"""Shuffle-free transformations from run records to runs, and from runs to the five warehouse tables.

Every table includes lineage columns with each row's source file and line number.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.cards import card_id, is_real_pick, upgrade_level
from decklens.functions.lists import list_size, options_with_pick_first
from decklens.functions.packs import pack_pieces
from decklens.functions.paths import parse_partition_columns
from decklens.functions.times import epoch_to_timestamp
from decklens.operators.joins import find_hot_keys
from decklens.schemas import MONTH_COLUMNS, LINEAGE_COLUMNS
from decklens.sources.landing import read_table

RUN_KEY = ("play_id", *MONTH_COLUMNS)


def normalise_runs(records: DataFrame) -> DataFrame:
    """Return one run per record, with defaults applied and arrays still nested. This is the input to all analyses."""

    def event_field(name: str, default: bool | int) -> Column:
        return F.coalesce(f"event.{name}", F.lit(default))

    return records.withColumns(parse_partition_columns()).select(
        *LINEAGE_COLUMNS,
        "event.play_id",
        epoch_to_timestamp(F.col("epoch_time")).alias("ts"),
        *MONTH_COLUMNS,
        "host",
        event_field("victory", False).alias("victory"),
        event_field("ascension_level", 0).alias("ascension_level"),
        F.col("event.character_chosen").alias("character"),
        F.col("event.current_packs").alias("current_packs_csv"),
        "event.pmversion",
        "event.picked_hat",
        event_field("enabled_expansion_packs", False).alias("expansion_enabled"),
        event_field("playtime", 0).alias("playtime"),
        event_field("floor_reached", 0).alias("floor_reached"),
        "event.killed_by",
        "epoch_time",
        "event.master_deck",
        "event.pack_choices",
        "event.card_choices",
    )


def read_landed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalise the run records in a landing folder."""
    return normalise_runs(read_table(spark, data_dir, "run_records"))


def flatten_runs(records: DataFrame) -> DataFrame:
    """Return one run per record, with array columns replaced by their sizes."""
    size_columns = {
        "master_deck_size": list_size("master_deck"),
        "pack_choice_count": list_size("pack_choices"),
        "card_choice_count": list_size("card_choices"),
    }
    runs = normalise_runs(records).withColumns(size_columns)
    return runs.drop("epoch_time", "master_deck", "pack_choices", "card_choices")


def card_offers(runs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per offered card: 1-based `choice_no`, `card`, `picked`, and whether any card was `taken`.

    Unpicked cards count as offers even when the reward was skipped.
    """
    rewards = runs.select(
        *keep_cols, F.posexplode("card_choices").alias("index", "reward")
    )
    rewards = rewards.select(*keep_cols, "index", "reward.*").withColumn(
        "taken", is_real_pick(F.col("picked"))
    )
    return (
        rewards.select(
            *keep_cols,
            "index",
            "taken",
            F.posexplode(options_with_pick_first()).alias("place", "text"),
        )
        .where(F.col("taken") | (F.col("place") > 0))
        .select(
            *keep_cols,
            (F.col("index") + 1).alias("choice_no"),
            card_id(F.col("text")).alias("card"),
            (F.col("place") == 0).alias("picked"),
            "taken",
        )
    )


def run_rows(runs: DataFrame) -> DataFrame:
    """Build the `runs` table: each run's scalar fields and final deck size."""
    return runs.select(
        "play_id",
        "ts",
        *MONTH_COLUMNS,
        "host",
        "victory",
        "ascension_level",
        "character",
        "pmversion",
        "expansion_enabled",
        "picked_hat",
        "floor_reached",
        "playtime",
        "killed_by",
        list_size("master_deck").alias("master_deck_size"),
        *LINEAGE_COLUMNS,
    )


def deck_rows(runs: DataFrame) -> DataFrame:
    """Build the `master_deck` table: one row per card copy in a final deck, split into card id and upgrade level."""
    raw_card = F.col("raw_card")
    return runs.withColumn("raw_card", F.explode("master_deck")).select(
        *RUN_KEY,
        raw_card,
        card_id(raw_card).alias("card_id"),
        upgrade_level(raw_card).alias("upgrade_level"),
        *LINEAGE_COLUMNS,
    )


def present_pack_rows(runs: DataFrame) -> DataFrame:
    """Build the `packs_present` table: one row per entry in a run's pack list."""
    return runs.select(
        *RUN_KEY,
        F.explode(pack_pieces("current_packs_csv")).alias("pack"),
        *LINEAGE_COLUMNS,
    )


def pack_choice_rows(runs: DataFrame) -> DataFrame:
    """Build the `pack_choices` table: per choice, one row for the pick (even if missing) and one per unpicked pack."""
    position, pack = F.col("place"), F.col("pack")
    return (
        runs.select(*RUN_KEY, *LINEAGE_COLUMNS, F.inline("pack_choices"))
        .select(
            *RUN_KEY,
            *LINEAGE_COLUMNS,
            F.posexplode(options_with_pick_first()).alias("place", "pack"),
        )
        .select(
            *RUN_KEY,
            F.when(position == 0, pack).alias("picked_pack"),
            F.when(position > 0, pack).alias("not_picked_pack"),
            *LINEAGE_COLUMNS,
        )
    )


def card_rows(runs: DataFrame) -> DataFrame:
    """Build the `cards` table: offered cards with context `choice` and final-deck copies with context `final`."""
    offered_cards = card_offers(runs, *RUN_KEY, *LINEAGE_COLUMNS).select(
        *RUN_KEY,
        F.lit("choice").alias("context"),
        F.col("card").alias("card_id"),
        "picked",
        *LINEAGE_COLUMNS,
    )
    deck_cards = deck_rows(runs).select(
        *RUN_KEY, F.lit("final").alias("context"), "card_id", *LINEAGE_COLUMNS
    )
    return offered_cards.unionByName(deck_cards, allowMissingColumns=True)


TABLE_BUILDERS = {
    "runs": run_rows,
    "master_deck": deck_rows,
    "packs_present": present_pack_rows,
    "pack_choices": pack_choice_rows,
    "cards": card_rows,
}


class NestedItems(NamedTuple):
    """`rows` with a play id, and an `unpack` function that explodes them into one row per pack or card."""

    rows: DataFrame
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df


class RunTables(ABC):
    """The interface through which insights read the warehouse tables, whether stored or derived on the fly."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return one of the five tables by name."""

    def packs_held(self) -> NestedItems:
        """Return each `pack` present in each run."""
        return NestedItems(self.table("packs_present"))

    def cards_held(self) -> NestedItems:
        """Return each copy of a `card` in each run's final deck."""
        return NestedItems(
            self.table("cards")
            .where(F.col("context") == "final")
            .withColumnRenamed("card_id", "card")
        )

    def row_counts(self) -> DataFrame:
        """Return `table_name, year, month, row_count` for the five tables."""
        dfs = [
            self.table(name).select(F.lit(name).alias("table_name"), *MONTH_COLUMNS)
            for name in TABLE_BUILDERS
        ]
        combined = reduce(DataFrame.unionByName, dfs)
        return combined.groupBy("table_name", *MONTH_COLUMNS).agg(
            F.count("*").alias("row_count")
        )

    @cached_property
    def hot_play_ids(self) -> list[int]:
        """The skewed play ids that must be salted in every join on `play_id`."""
        return find_hot_keys(self.table("runs").dropna(subset="play_id"), ["play_id"])


class DerivedTables(RunTables):
    """The tables as views over runs. Arrays stay nested through shuffles and are exploded afterwards."""

    def __init__(self, runs: DataFrame):
        self.runs = runs

    def table(self, name: str) -> DataFrame:
        return TABLE_BUILDERS[name](self.runs)

    def packs_held(self) -> NestedItems:
        def explode_packs(df: DataFrame) -> DataFrame:
            return df.withColumn("pack", F.explode(pack_pieces("current_packs_csv")))

        return NestedItems(
            self.runs.select("play_id", *LINEAGE_COLUMNS, "current_packs_csv"),
            explode_packs,
        )

    def cards_held(self) -> NestedItems:
        def explode_cards(df: DataFrame) -> DataFrame:
            return df.withColumn("text", F.explode("master_deck")).withColumn(
                "card", card_id(F.col("text"))
            )

        return NestedItems(
            self.runs.select("play_id", *LINEAGE_COLUMNS, "master_deck"), explode_cards
        )


class ParquetTables(RunTables):
    """The five tables as plain Parquet folders from an external loader. `{table}` in the path is the table name."""

    def __init__(self, spark: SparkSession, path_pattern: str):
        self.spark = spark
        self.path_pattern = path_pattern

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path_pattern.replace("{table}", name))
        # Use the Parquet file path and row index as surrogate lineage, to distinguish duplicates of a hot play id.
        return df.withColumns(
            {
                "file_path": F.col("_metadata.file_path"),
                "line_no": F.col("_metadata.row_index"),
            }
        )


def read_landed_tables(spark: SparkSession, data_dir: str) -> DerivedTables:
    """Derive the warehouse tables from the run records in a landing folder."""
    return DerivedTables(read_landed_runs(spark, data_dir))
