"""Read the two manually maintained JSON files that map cards to packs and rarities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.labels import DEFAULT_NAMESPACE, card_label, pack_label
from decklens.sources.landing import read_table

PACK_CARDS_FILE = "packCards.json"
RARITIES_FILE = "rarities.json"
UNKNOWN_RARITY = "Unknown"


def read_mapping_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each of the two mapping files in a folder as a single `file_name, json_text` row."""
    files_df = spark.read.text(
        [f"{folder}/{PACK_CARDS_FILE}", f"{folder}/{RARITIES_FILE}"], wholetext=True
    )
    return files_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("json_text"),
    )


def build_card_catalogue(mapping_files_df: DataFrame) -> DataFrame:
    """Return `card, pack, rarity` for every card in either file, with null for missing values.

    A card in several packs is assigned to the last. A duplicate JSON key keeps its first position and last value.
    A file that is not a JSON object raises an error, since it would otherwise silently empty the card reports.
    """
    entries_df = (
        # There are only two documents, so use a single partition to avoid a shuffle.
        mapping_files_df.coalesce(1)
        .select(
            "file_name",
            F.posexplode(
                F.from_json("json_text", "map<string,string>", {"mode": "FAILFAST"})
            ),
        )
        .groupBy("file_name", "key")
        .agg(F.min("pos").alias("place"), F.max_by("value", "pos").alias("value"))
    )
    is_pack_entry = F.col("file_name") == PACK_CARDS_FILE
    is_rarity_entry = F.col("file_name") == RARITIES_FILE
    cards = F.when(is_pack_entry, F.from_json("value", "array<string>")).when(
        is_rarity_entry, F.array("key")
    )
    return (
        entries_df.withColumn("card", F.explode(cards))
        .where(F.col("card").isNotNull())
        .groupBy("card")
        .agg(
            F.max_by("key", F.when(is_pack_entry, F.col("place"))).alias("pack"),
            F.max(F.when(is_rarity_entry, F.col("value"))).alias("rarity"),
        )
    )


def read_landed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card catalogue from a landing folder's `mapping_files` table."""
    return build_card_catalogue(read_table(spark, data_dir, "mapping_files"))


def get_mapped_cards(catalogue: DataFrame) -> DataFrame:
    """Return the cards with a non-empty pack id, filling null rarities with `UNKNOWN_RARITY`."""
    return catalogue.where(F.col("pack") != "").fillna({"rarity": UNKNOWN_RARITY})


def add_card_labels(
    catalogue: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Fill null rarities and add the card and pack labels shown in reports."""
    return catalogue.fillna({"rarity": UNKNOWN_RARITY}).withColumns(
        {
            "card_label": card_label("card", namespace),
            "pack_label": pack_label("pack", namespace),
        }
    )
