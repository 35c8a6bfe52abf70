import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from decklens.llm import katz, queries, tallies
from decklens.llm.katz import CountSummary, KatzModel, fit_katz, score_documents
from tests.llm.corpus import frame, make_edge_case_rows, reference_tokenise
from tests.support import assert_same_rows, read_landing

END = " end "


class ReferenceKatz:
    """Reference implementation of the textbook Katz backoff model, using dictionaries of word counts."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        self.seen = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.backoff = cache(self.backoff)

    def events(self, text):
        tokens = [END, *reference_tokenise(text), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def discounted(self, context_length, count):
        if count > 5:
            return count - katz.RESERVED_MASS
        n = [self.seen[context_length, frequency] for frequency in range(7)]
        is_defined = n[1] not in (0, 6 * n[6])
        ratio = is_defined and (
            (count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]
        ) / (1 - 6 * n[6] / n[1])
        return count * ratio if 0 < ratio < 1 else count - katz.FALLBACK_DISCOUNT

    def backoff(self, context):
        counts = self.followers[context]
        unseen_mass = 1 - sum(self.probability(context, word) for word in counts)
        return (
            unseen_mass
            / (1 - sum(self.probability(context[1:], word) for word in counts))
            if context
            else unseen_mass
        )

    def probability(self, context, word):
        counts = self.followers[context]
        if word in counts:
            return self.discounted(len(context), counts[word]) / self.total(context)
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    @cache
    def total(self, context):
        return self.followers[context].total()

    def row(self, doc_id, text):
        ngrams = self.events(text)
        counts = self.followers[()]
        base_score = sum(
            math.log10((counts[word] + 1) / (self.total(()) + len(counts) + 1))
            for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(word in counts for _, word in ngrams),
            base_score,
            score,
        )


def generate_pareto_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 40))
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order, monkeypatch, tmp_path):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 2000)
    train_rows = [
        (i, generate_pareto_text(i)) for i in range(150)
    ] + make_edge_case_rows()
    eval_rows = train_rows[100:] + [
        (i, f"{generate_pareto_text(-i)} unseen w1") for i in range(1, 50)
    ]
    fit_katz(frame(spark, train_rows), order, str(tmp_path))
    reference = ReferenceKatz([row[1] for row in train_rows], order)
    scores = score_documents(
        frame(spark, eval_rows), KatzModel.load(spark, str(tmp_path))
    )
    expected = [reference.row(*row[:2]) for row in eval_rows]
    assert_same_rows(
        *[
            sorted(rows, key=lambda row: row[-1])
            for rows in (scores.collect(), expected)
        ]
    )
    for context in [(END,), ("w1", "w1", "w1"), (END, "w1", "w2"), ("unseen",)]:
        probs = [
            reference.probability(context[: order - 1], word)
            for word in [*reference.followers[()], "unknown word"]
        ]
        assert sum(probs) == pytest.approx(1, abs=1e-9) and min(probs) > 0


def test_good_turing_discounted_mass_equals_singleton_count():
    count_of_counts = [0, 1000, 400, 220, 140, 100, 75, 500]
    assert CountSummary(10_000, [count_of_counts]).discounts(1)[:6] @ count_of_counts[
        :6
    ] == pytest.approx(count_of_counts[1])


def test_empty_tables(spark):
    untrained = fit_katz(frame(spark, []))
    assert score_documents(frame(spark, []), untrained).collect() == []
    assert score_documents(frame(spark, [(1, "two words")]), untrained).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_query_excludes_held_out_documents_from_training(spark, landings):
    docs = {
        row["doc_id"]: row["text"]
        for row in read_landing(landings["sample"], "documents")
    }
    held_out = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKatz(
        [text for doc_id, text in docs.items() if doc_id not in held_out], 2
    )
    rows = queries.language_model_scores(spark, landings["sample"]).collect()
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in rows
    ]
    assert_same_rows(actual, [reference.row(*document) for document in docs.items()])
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert {row.train_tokens for row in rows} == {reference.total(())}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
