"""Proposal job: infer missing mappings from the runs. The manually maintained mapping files are never modified."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.analytics.quality import infer_card_packs
from decklens.operators.parameters import collect_parameters
from decklens.operators.scratch import checkpoint
from decklens.sources.files import Folder
from decklens.sources.mappings import PACK_CARDS_FILE, build_card_catalogue


def propose_pack_cards(
    runs: DataFrame, mapping_files: DataFrame, output_dir: str
) -> DataFrame:
    """Write a new pack mapping file to `output_dir`, adding each unmapped card to its most likely pack.

    Returns the inference results for all cards.
    """
    inferred_df = checkpoint(
        infer_card_packs(runs, build_card_catalogue(mapping_files))
    )
    cards_by_pack = json.loads(
        mapping_files.where(F.col("file_name") == PACK_CARDS_FILE).first().json_text
    )
    unmapped_cards = collect_parameters(
        inferred_df.where("status = 'missing'").select("likely_pack", "card")
    )
    for pack, cards in unmapped_cards.groupby("likely_pack")["card"]:
        cards_by_pack[pack] = [*(cards_by_pack.get(pack) or []), *sorted(cards)]
    Folder(runs.sparkSession, output_dir).create_text(
        PACK_CARDS_FILE, json.dumps(cards_by_pack, indent=2)
    )
    return inferred_df
