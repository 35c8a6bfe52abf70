"""A word n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(w | h) = discounted(count(h w)) / count(h)      if h w was seen
             = backoff(h) * P(w | h without its first word)      otherwise

`backoff(h)` is the probability mass freed by discounting, divided by the mass that the lower-order model assigns
to unseen continuations, so every context's probabilities sum to 1. Leftover unigram mass goes to the unknown word.
Text is lowercased, split on ASCII whitespace and terminated with an end token, which also precedes the first word.
N-grams are keyed by 64-bit hashes and are never pruned, collected or broadcast.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm import tallies
from decklens.llm.tallies import (
    Totals,
    factorise_keys,
    pack,
    message_schema,
    build_shard_messages,
    tally,
    unpack,
    map_blocks_with_totals,
)
from decklens.llm.tokens import (
    Lists,
    concat_ranges,
    find_run_boundaries,
    slice_by_bytes,
    rolling_hashes,
    words,
)
from decklens.operators.scratch import (
    new_scratch_path,
    scratch_table,
    temporary_tables,
    write_table,
)
from decklens.schemas import Batches

END_TOKEN = np.uint64(1)
MAX_DISCOUNTED_COUNT = 5
FALLBACK_DISCOUNT = 0.5
# Discount for counts above MAX_DISCOUNTED_COUNT. Without it, a context with only frequent continuations
# would assign zero probability to all others.
RESERVED_MASS = 0.1
# Probabilities are summed as integer multiples of this unit, so the sums do not depend on the order of addition.
MASS_UNIT = 2.0**-62

BLOCK_SCHEMA = "block bigint, n_tokens bigint, doc_ids array<bigint>, words array<bigint>, tokens binary"
NGRAM_SCHEMA = "ngram bigint, count bigint, log_backoff double"
SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class CountSummary:
    """Token count and n-gram frequency spectra of the training corpus.

    `spectrum[n - 1][r]` is the number of n-grams seen `r` times; the last entry also includes all larger counts.
    """

    tokens: int
    spectrum: list[list[int]]

    @property
    def order(self) -> int:
        return len(self.spectrum)

    @property
    def vocabulary(self) -> int:
        return sum(self.spectrum[0])

    def discounts(self, length: int) -> np.ndarray:
        """Return discounts indexed by n-gram count, using FALLBACK_DISCOUNT where Good-Turing is out of range."""
        spectrum = np.array(self.spectrum[length - 1], float)
        counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(all="ignore"):
            correction = (
                (MAX_DISCOUNTED_COUNT + 1)
                * spectrum[MAX_DISCOUNTED_COUNT + 1]
                / spectrum[1]
            )
            ratios = (
                (counts + 1) * spectrum[counts + 1] / (counts * spectrum[counts])
                - correction
            ) / (1 - correction)
        discounts = np.where(
            (ratios > 0) & (ratios < 1), counts * (1 - ratios), FALLBACK_DISCOUNT
        )
        return np.concatenate([[0], discounts, [RESERVED_MASS, RESERVED_MASS]])

    def unknown_mass(self) -> float:
        return (
            self.discounts(1) @ self.spectrum[0] / self.tokens if self.tokens else 1.0
        )


@dataclass(frozen=True)
class KatzModel:
    """A persisted model: an `ngram, count, log_backoff` table partitioned by n-gram `length`, and its summary."""

    ngrams: DataFrame
    summary: CountSummary

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        ngrams = spark.read.schema(f"{NGRAM_SCHEMA}, length int").parquet(
            f"{path}/ngrams"
        )
        return cls(ngrams, CountSummary(*spark.read.parquet(f"{path}/summary").first()))


def fit_katz(docs: DataFrame, order: int = 2, path: str | None = None) -> KatzModel:
    """Fit a model on the full `text` of every row and write it to a new `path` (default: the shared scratch folder).

    Null text is treated as empty, and duplicate rows are counted each time. With empty input, every word is unknown.
    """
    spark = docs.sparkSession
    lengths = range(1, order + 1)
    path = path or new_scratch_path(spark, "katz")
    with temporary_tables(spark) as store:
        blocks = store(_build_token_blocks(docs))
        n_tokens = _count_tokens(blocks)
        shards = tallies.choose_shard_count(spark, n_tokens)
        counts = [
            store(tally(_build_count_messages(blocks, length, shards), count=np.add))
            for length in lengths
        ]
        summary = CountSummary(
            n_tokens,
            [_compute_frequency_spectrum(ngram_counts) for ngram_counts in counts],
        )
        for length in lengths:
            aggregates = [counts[length - 1]]
            if length < order:
                compute_masses = partial(_compute_continuation_masses, summary, shards)
                messages = map_blocks_with_totals(
                    blocks,
                    counts[: length + 1],
                    compute_masses,
                    message_schema("seen", "shorter"),
                )
                aggregates.append(store(tally(messages, seen=np.add, shorter=np.add)))
            ngram_rows = map_blocks_with_totals(
                blocks, aggregates, partial(_build_ngram_rows, length), NGRAM_SCHEMA
            )
            write_table(ngram_rows, f"{path}/ngrams/length={length}")
    summary_row = pa.table({"tokens": [summary.tokens], "spectrum": [summary.spectrum]})
    spark.createDataFrame(summary_row).write.parquet(f"{path}/summary")
    return KatzModel.load(spark, path)


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score the full text of each row, returning `doc_id` and its metrics. Other input columns are ignored.

    `score` is the text's log10 probability, and `base_score` is the same under an add-one unigram baseline.
    `n_known` is how many of the `n_tokens` tokens occur in the training data. Null or empty text consists of just
    the end token. Scores are finite, and a model fitted on empty input scores 0. Null and duplicate ids pass
    through, and empty input returns no rows.
    """
    with temporary_tables(docs.sparkSession) as store:
        blocks = store(_build_token_blocks(docs))
        # Look up the largest table first, before the other lookup results take up storage.
        lookups = [
            store(_look_up_ngrams(blocks, model, length))
            for length in range(model.summary.order, 0, -1)
        ]
        return scratch_table(
            map_blocks_with_totals(
                blocks,
                lookups[::-1],
                partial(_score_block, model.summary),
                SCORE_SCHEMA,
            )
        )


class _NgramLevel(NamedTuple):
    """A block's distinct n-grams of one length.

    `ending` maps each token to the index of the n-gram ending at it, or -1 if it is too close to the document start.
    """

    keys: np.ndarray
    ending: np.ndarray

    def per_token(self, values: np.ndarray) -> np.ndarray:
        return np.append(values, 0)[self.ending]


class _TokenBlock:
    """A decoded BLOCK_SCHEMA row, holding each document's `tokens` as indices into the `words` dictionary."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.words = Lists.of_arrow(row["words"]).values.view(np.uint64)
        token_ids = unpack(row["tokens"]).values.view(np.int64)
        self.tokens = Lists(
            token_ids,
            np.append(
                0, np.flatnonzero(token_ids == np.argmax(self.words == END_TOKEN)) + 1
            ),
        )

    def counts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and their counts."""
        if length == 1:
            sort_indices = np.argsort(self.words)
            return (
                self.words[sort_indices],
                np.bincount(self.tokens.values)[sort_indices],
            )
        boundaries = find_run_boundaries(
            sorted_hashes := np.sort(self._ngrams(length)[1])
        )
        return sorted_hashes[boundaries[:-1]], np.diff(boundaries)

    def level(self, length: int) -> _NgramLevel:
        if length == 1:
            keys, key_indices = factorise_keys(self.words)
            return _NgramLevel(keys, key_indices[self.tokens.values])
        valid_mask, hashes = self._ngrams(length)
        ending = np.full(len(valid_mask), -1, np.int32)
        keys, ending[valid_mask] = factorise_keys(hashes)
        return _NgramLevel(keys, ending)

    def _ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        valid_mask = np.ones(len(self.tokens.values), bool)
        valid_mask[
            concat_ranges(
                self.tokens.offsets[:-1], self.tokens.sizes().clip(max=length - 2)
            )
        ] = False
        stream = np.append(
            np.full(length - 1, END_TOKEN), self.words[self.tokens.values]
        )
        return valid_mask, rolling_hashes(stream, length)[valid_mask]


def _build_token_blocks(docs: DataFrame) -> DataFrame:
    def encode_blocks(block_bytes: int, batches: Batches) -> Batches:
        for block_id, block in tallies.split_into_blocks(batches, block_bytes):
            chunks = (
                words(block["text"][rows]) for rows in slice_by_bytes(block["text"])
            )
            encoded = pc.dictionary_encode(
                np.concatenate(
                    [
                        np.insert(hashes, offsets[1:], END_TOKEN)
                        for hashes, offsets in chunks
                    ]
                )
            )
            list_columns = {
                "doc_ids": block["doc_id"],
                "words": encoded.dictionary.view(pa.int64()),
            }
            yield pa.record_batch(
                {"block": [block_id], "n_tokens": [len(encoded)]}
                | {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in list_columns.items()
                }
                | {"tokens": pack(encoded.indices.to_numpy().astype(np.int64))}
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(partial(encode_blocks, tallies.BLOCK_BYTES), BLOCK_SCHEMA)


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_tokens")).first()[0] or 0


def _build_count_messages(blocks: DataFrame, length: int, shards: int) -> DataFrame:
    def count_ngrams(batches: Batches) -> Batches:
        for block in (
            _TokenBlock(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            keys, counts = block.counts(length)
            yield build_shard_messages(block.number, shards, keys, count=counts)

    return blocks.drop("doc_ids").mapInArrow(count_ngrams, message_schema("count"))


def _compute_frequency_spectrum(ngram_counts: DataFrame) -> list[int]:
    max_count = MAX_DISCOUNTED_COUNT + 2

    def build_histograms(batches: Batches) -> Batches:
        for batch in batches:
            counts = unpack(batch["count"]).values.view(np.int64)[
                unpack(batch["owner"]).values == 1
            ]
            histogram = np.bincount(counts.clip(max=max_count))
            yield pa.record_batch(
                {"count": np.arange(len(histogram)), "ngrams": histogram}
            )

    partial_counts = ngram_counts.select("count", "owner").mapInArrow(
        build_histograms, "count bigint, ngrams bigint"
    )
    spectrum = dict(partial_counts.groupBy("count").sum("ngrams").collect())
    return [spectrum.get(count, 0) for count in range(max_count + 1)]


def _compute_discounted_probabilities(
    summary: CountSummary, levels: list[_NgramLevel], totals: list[Totals]
) -> list[np.ndarray]:
    """Return each token's discounted conditional probability per n-gram length, or 0 for unseen n-grams."""
    probabilities, context_counts = [], summary.tokens
    for length, (level, level_totals) in enumerate(zip(levels, totals), 1):
        counts = level.per_token(level_totals["count"].view(np.int64))
        discounted = counts - summary.discounts(length).take(counts, mode="clip")
        probabilities.append(discounted / np.maximum(context_counts, 1))
        context_counts = np.roll(counts, 1)
    return probabilities


def _compute_continuation_masses(
    summary: CountSummary, shards: int, row: pa.Table, totals: list[Totals]
) -> pa.Table:
    """Sum, per context, the probabilities of the highest-order n-grams this block owns and those of their suffixes."""
    block = _TokenBlock(row)
    levels = [block.level(length) for length in range(1, len(totals) + 1)]
    *_, suffix_probs, ngram_probs = _compute_discounted_probabilities(
        summary, levels, totals
    )
    *_, contexts, ngrams = levels
    ngram_positions = np.empty(len(ngrams.keys) + 1, np.int64)
    ngram_positions[ngrams.ending] = np.arange(len(ngrams.ending))
    owned_positions = ngram_positions[:-1][totals[-1]["owner"] == 1]

    def sum_by_context(probabilities: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            contexts.ending[owned_positions - 1],
            probabilities[owned_positions],
            len(contexts.keys),
        )
        return (sums / MASS_UNIT).astype(np.int64)

    masses = {
        "seen": sum_by_context(ngram_probs),
        "shorter": sum_by_context(suffix_probs),
    }
    return pa.table(build_shard_messages(block.number, shards, contexts.keys, **masses))


def _build_ngram_rows(length: int, row: pa.Table, totals: list[Totals]) -> pa.Table:
    count_totals, *continuation_totals = totals
    keys, _ = _TokenBlock(row).counts(length)
    backoff = np.ones(len(keys))
    for masses in continuation_totals:
        backoff = (1 - masses["seen"] * MASS_UNIT) / (1 - masses["shorter"] * MASS_UNIT)
    columns = {
        "ngram": keys.view(np.int64),
        "count": count_totals["count"].view(np.int64),
        "log_backoff": np.log10(backoff),
    }
    return pa.table(columns).filter(count_totals["owner"] == 1)


def _look_up_ngrams(blocks: DataFrame, model: KatzModel, length: int) -> DataFrame:
    """Look up the stored values of each block's n-grams, using a tally in which only the model contributes values."""
    shards = tallies.choose_shard_count(
        blocks.sparkSession,
        _count_tokens(blocks) + sum(model.summary.spectrum[length - 1]),
    )
    ngrams = model.ngrams.where(F.col("length") == length).drop("length")
    model_messages = ngrams.mapInArrow(
        partial(_build_model_messages, shards), message_schema("count", "log_backoff")
    )
    messages = model_messages.unionByName(
        _build_count_messages(blocks, length, shards).drop("count"),
        allowMissingColumns=True,
    )
    return tally(messages, count=np.add, log_backoff=np.add).drop("owner")


def _build_model_messages(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        sort_indices = np.argsort(
            keys := batch["ngram"].to_numpy().view(np.uint64), kind="stable"
        )
        values = {
            name: batch[name].to_numpy()[sort_indices]
            for name in ("count", "log_backoff")
        }
        yield build_shard_messages(
            tallies.NO_REPLY, shards, keys[sort_indices], **values
        )


def _score_block(
    summary: CountSummary, row: pa.Table, totals: list[Totals]
) -> pa.Table:
    block = _TokenBlock(row)
    tokens = block.tokens
    levels = [block.level(length) for length in range(1, summary.order + 1)]
    probabilities = _compute_discounted_probabilities(summary, levels, totals)

    def compute_log_probs(length: int) -> np.ndarray:
        if length == 1:
            backoff_log_probs = np.full(
                len(tokens.values), np.log10(summary.unknown_mass())
            )
        else:
            log_weights = np.roll(
                levels[length - 2].per_token(
                    totals[length - 2]["log_backoff"].view(float)
                ),
                1,
            )
            backoff_log_probs = compute_log_probs(length - 1) + log_weights * (
                levels[length - 1].ending >= 0
            )
        return np.log10(
            probabilities[length - 1],
            out=backoff_log_probs,
            where=probabilities[length - 1] > 0,
        )

    counts = levels[0].per_token(totals[0]["count"].view(np.int64))
    token_metrics = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10(
            (counts + 1) / (summary.tokens + summary.vocabulary + 1)
        ),
        "score": compute_log_probs(summary.order),
    }
    doc_metrics = {
        name: np.add.reduceat(values, tokens.offsets[:-1])
        for name, values in token_metrics.items()
    }
    return pa.table(
        {"doc_id": pc.list_flatten(row["doc_ids"]), "n_tokens": tokens.sizes()}
        | doc_metrics
    )
