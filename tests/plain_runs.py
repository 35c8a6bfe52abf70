"""Pure-Python reference run records and model evaluation metrics."""

import numpy as np
import pandas as pd

from decklens.sources.mappings import read_landed_catalogue, get_mapped_cards
from tests.plain_logs import card_of, is_real_pick, split_pack_list
from tests.support import read_landing


class ReferenceRun:
    def __init__(self, record):
        self.event = event = record["event"] or {}
        self.origin = record["file_path"], record["line_no"]
        self.host = record["host"]
        self.time = record["epoch_time"]
        self.won = bool(event.get("victory"))
        self.level = event.get("ascension_level") or 0
        self.packs = set(split_pack_list(event.get("current_packs")))
        self.copies = [card_of(text) for text in event.get("master_deck") or []]
        self.cards = set(self.copies) - {None}
        self.drafts = [
            (draft["picked"], set(draft["not_picked"] or []) - {None, draft["picked"]})
            for draft in event.get("pack_choices") or []
            if draft and draft["picked"] is not None
        ]
        self.rewards = {
            reward_no: (
                pick,
                set(map(card_of, reward["not_picked"] or [])) - {None, pick},
            )
            for reward_no, reward in enumerate(event.get("card_choices") or [], 1)
            if reward and is_real_pick(reward["picked"])
            for pick in [card_of(reward["picked"])]
        }


def read_reference_runs(data_dir):
    return [ReferenceRun(record) for record in read_landing(data_dir, "run_records")]


def packs_by_card(spark, data_dir):
    return {
        row.card: row.pack
        for row in get_mapped_cards(read_landed_catalogue(spark, data_dir)).collect()
    }


def indicator_matrix(sets, columns):
    column_index = {column: i for i, column in enumerate(columns)}
    matrix = np.zeros((len(sets), len(columns)))
    for row, members in enumerate(sets):
        matrix[row, [column_index[member] for member in members]] = 1
    return matrix


def area_under_roc(scores, labels):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(probabilities, labels):
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def modularity(weights, labels):
    same_community = np.equal.outer(*[pd.factorize(pd.Series(labels))[0]] * 2)
    degree = weights.sum(axis=0)
    return (
        (weights - np.outer(degree, degree) / degree.sum()) * same_community
    ).sum() / degree.sum()
