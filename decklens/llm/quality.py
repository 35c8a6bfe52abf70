"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Tokenisation preserves case, treats punctuation runs as tokens, and replaces consecutive repeats with a `DITTO` token,
because all caps, menus, symbols and keyword stuffing signal low-quality text. Count vectors are L2-normalised.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.llm.tokens import (
    WORDS_AND_PUNCTUATION,
    Lists,
    ngrams,
    batched_text_udf,
    concat_ranges,
    slice_by_bytes,
    words,
)
from decklens.operators.joins import Lookup
from decklens.operators.parameters import collect_parameters
from decklens.operators.scratch import checkpoint
from decklens.schemas import Batches

EXAMPLES_PER_TASK = 4096
INTERCEPT_SLOT = -1
DITTO = 1


@dataclass(frozen=True)
class HashedNgrams:
    """A feature hasher that counts word n-grams of up to `longest` words in `2 ** bits` slots."""

    longest: int = 2
    bits: int = 18

    def vectors(self, texts: pa.Array) -> tuple[Lists, np.ndarray]:
        """Return a sparse feature vector for each text, as slot indices and L2-normalised counts."""
        tokens = words(texts, WORDS_AND_PUNCTUATION, lower=False)
        tokens.values[
            (tokens.values == np.roll(tokens.values, 1)) & (tokens.places() > 0)
        ] = DITTO
        ngrams_by_length = [
            ngrams(tokens, length) for length in range(1, self.longest + 1)
        ]
        offsets = sum(grams.offsets for grams in ngrams_by_length)
        hashes = np.empty(offsets[-1], np.uint32)
        write_offsets = offsets[:-1]
        for grams in ngrams_by_length:
            hashes[concat_ranges(write_offsets, grams.sizes())] = (
                grams.values >> 64 - self.bits
            )
            write_offsets = write_offsets + grams.sizes()
        slots, counts = Lists(hashes, offsets).counted()
        rows = slots.rows()
        return (
            slots,
            counts / np.sqrt(np.bincount(rows, counts.astype(float) ** 2))[rows],
        )


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal optimiser with per-slot learning rate `alpha / (beta + sqrt(n))` and L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums `z` and the squared gradient sums `n`."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update `z` and `n` in place from one example."""
        active_z, active_n = z[slots], n[slots]
        weights = self.weights(active_z, active_n)
        gradient = (_logistic(weights @ values) - label) * values
        n[slots] = updated_n = active_n + gradient**2
        z[slots] = (
            active_z
            + gradient
            - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per slot of `features`, followed by the intercept."""

    features: HashedNgrams
    weights: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    epochs: int = 4,
    features: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a binary classifier on `docs` joined to `labels` on `doc_id`, with `label_col` as the target.

    At most `max_examples` labels are sampled, by lowest id hash. Null ids and labels other than 0 or 1 are
    ignored. Duplicate labels count once, and conflicting labels are both kept. In each epoch, every task runs
    online updates over its partition, then Spark averages the tasks' fixed-size optimiser states.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    valid_labels = valid_labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).distinct()
    sampled = (
        valid_labels.withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn", "label")
        .limit(max_examples)
    )
    label_lookup = Lookup(
        sampled.groupBy("doc_id", "turn").agg(F.collect_list("label").alias("labels")),
        "doc_id",
    )
    examples = label_lookup.join(docs.select("doc_id", "text")).select(
        "turn", F.explode("labels").alias("label"), "text"
    )
    n_tasks = max(ceil(label_lookup.rows / EXAMPLES_PER_TASK), 1)
    partitioned = examples.repartitionById(
        n_tasks, F.pmod("turn", F.lit(n_tasks)).cast("int")
    )
    examples = checkpoint(partitioned.sortWithinPartitions("turn", "label", "text"))

    state = np.zeros((2, 2**features.bits + 1))
    for _ in range(epochs):
        deltas = examples.mapInArrow(
            partial(_train_epoch, features, learner, state),
            "slot bigint, z double, n double",
        )
        delta_sums = collect_parameters(
            deltas.groupBy("slot").agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        )
        state[:, delta_sums["slot"]] += delta_sums[["z", "n"]].to_numpy().T / n_tasks
    return QualityModel(features, learner.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add or replace `score` (probability of label 1 given the full `text`) and `predicted` (1 if `score >= threshold`).

    Null or empty text is scored by the intercept alone, and a model trained on no examples returns 0.5. Rows are
    scored independently without a shuffle, so duplicates get the same score. Other columns are preserved, and
    empty input gives empty output.
    """
    scored = docs.withColumn(
        "score", batched_text_udf(partial(_score_texts, model), "double")("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _train_epoch(
    features: HashedNgrams, learner: Ftrl, start: np.ndarray, batches: Batches
) -> Batches:
    z, n = state = start.copy()
    for block in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        slots, values = features.vectors(block["text"])
        for row_slots, row_values, label in zip(
            slots.each(),
            Lists(values, slots.offsets).each(),
            block["label"].to_pylist(),
        ):
            learner.learn(
                z,
                n,
                np.append(row_slots, INTERCEPT_SLOT),
                np.append(row_values, 1),
                label,
            )
    changed_slots = np.flatnonzero((delta := state - start).any(axis=0))
    yield pa.record_batch(
        {
            "slot": changed_slots,
            "z": delta[0, changed_slots],
            "n": delta[1, changed_slots],
        }
    )


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    slots, values = model.features.vectors(texts)
    dot_products = np.bincount(
        slots.rows(), model.weights[slots.values] * values, len(texts)
    )
    return pa.array(_logistic(dot_products + model.weights[INTERCEPT_SLOT]))


def _logistic(margin: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
