import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from decklens.llm import quality, queries
from decklens.llm.documents import read_corpus_table
from decklens.llm.quality import Ftrl, HashedNgrams, score_quality, train_quality
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    frame,
    make_edge_case_rows,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def make_labelled_examples(doc_ids):
    """Return (doc_id, text) rows: good text for odd IDs, synthetic symbol spam or one repeated word for even IDs."""
    transforms = [
        lambda text: text.replace(" ", "### "),
        str,
        lambda text: f"{text.split()[0]} " * 30,
        str,
    ]
    return [
        (doc_id, transforms[doc_id % 4](generate_text(doc_id, 30)))
        for doc_id in doc_ids
    ]


def test_single_task_weights_match_reference_ftrl(spark):
    features = HashedNgrams(bits=8)
    learner = Ftrl(0.3, 1.0, 0.2, 0.5)
    docs_df = frame(spark, make_labelled_examples(range(40)))
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(40)])
    z, n = Counter(), Counter()

    def compute_weight(index):
        if abs(z[index]) <= learner.l1:
            return 0.0
        learning_rate = learner.alpha / (learner.beta + math.sqrt(n[index]))
        return -(z[index] - math.copysign(learner.l1, z[index])) / (
            1 / learning_rate + learner.l2
        )

    for row in docs_df.orderBy(F.xxhash64("doc_id")).collect() * 2:
        indices, values = features.vectors(pa.array([row.text]))
        vector = dict(zip(indices.values.tolist(), values)) | {256: 1.0}
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(index) * value for index, value in vector.items()
                    )
                )
            )
            - row.doc_id % 2
        )
        for index, value in vector.items():
            sigma = (
                math.sqrt(n[index] + (error * value) ** 2) - math.sqrt(n[index])
            ) / learner.alpha
            z[index] += error * value - sigma * compute_weight(index)
            n[index] += (error * value) ** 2
    model = train_quality(
        docs_df, labels_df, epochs=2, features=features, learner=learner
    )
    assert model.weights == pytest.approx(
        [compute_weight(index) for index in range(257)], abs=1e-9
    )
    assert 0 < np.count_nonzero(model.weights) < 257


def test_model_averaged_across_tasks_classifies_unseen_and_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 100)
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, None),
        (903, 7),
        (904, 0),
        (904, 1),
        (905, 1),
        (905, 1),
        (5000, 0),
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)] + edge_case_labels
    )
    model = train_quality(
        frame(spark, make_labelled_examples(range(400)) + make_edge_case_rows()),
        labels_df,
        max_examples=350,
    )
    unseen_rows = score_quality(
        frame(spark, make_labelled_examples(range(500, 600))), model
    ).collect()
    assert all(row.predicted == row.doc_id % 2 for row in unseen_rows)

    scored_rows = score_quality(
        frame(spark, make_edge_case_rows()).withColumn("score", F.lit("old")), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert_extra_columns_preserved(scored_rows)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in scored_rows
    )
    [blank_text_score] = {
        row.score for row in scored_rows if not (row.text or "").strip()
    }
    assert blank_text_score == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))


def test_empty_tables(spark):
    untrained_model = train_quality(
        frame(spark, []), make_labels_df(spark, []), epochs=1
    )
    assert score_quality(frame(spark, []), untrained_model).collect() == []
    assert score_quality(frame(spark, [(1, "text")]), untrained_model).select(
        "score", "predicted"
    ).first() == (0.5, 0)


def test_held_out_accuracy(spark, landings):
    scored_df = queries.quality_scores(spark, landings["sample"]).where("held_out")
    rows = scored_df.join(
        read_corpus_table(spark, landings["sample"], "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.85
        )
