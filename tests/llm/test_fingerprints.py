import pytest
from pyspark.sql import functions as F

from decklens.llm.fingerprints import (
    containment,
    estimate_corpus_containment,
    merge,
    merge_corpus_sketches,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    frame,
    make_edge_case_rows,
    reference_tokenise,
    generate_text,
)


def compute_sketches(spark, fraction=1 / 8, **texts):
    df = spark.createDataFrame(
        [tuple(texts.values())], ", ".join(f"{name} string" for name in texts)
    )
    return df.select(*[sketch(name, fraction).alias(name) for name in texts])


def test_sketch_keeps_all_hashes_below_threshold(spark):
    text = generate_text(1, 2000)
    [all_hashes], [sampled_hashes] = (
        compute_sketches(spark, 1.0, text=text).first(),
        compute_sketches(spark, text=text).first(),
    )
    assert len(all_hashes) == 1996 and all_hashes == sorted(all_hashes)
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]
    assert len(sampled_hashes) == pytest.approx(250, rel=0.2)


def test_containment_detects_excerpt_in_longer_document(spark):
    page = generate_text("page", 1500)
    sketches = compute_sketches(
        spark,
        page=page,
        half=f"{page} {generate_text(2, 1500)}",
        book=f"{generate_text(3, 60_000)} {page}",
        none=None,
    )
    scores = sketches.select(
        *[containment(name, "book") for name in ("page", "half", "none")],
        estimate_jaccard("page", "book"),
    )
    assert scores.first() == (
        1,
        pytest.approx(0.5, abs=0.08),
        None,
        pytest.approx(0.025, abs=0.01),
    )
    assert sketches.select(
        estimate_jaccard("none", "none"), estimate_jaccard("none", "page")
    ).first() == (1, 0)


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = generate_text(1, 1000).split()
    sketches = compute_sketches(
        spark,
        head=" ".join(words[:604]),
        tail=" ".join(words[600:]),
        whole=" ".join(words),
    )
    assert sketches.select(merge("head", "tail") == F.col("whole")).first()[0]


def test_corpus_containment_detects_concatenated_excerpts(spark):
    corpus = merge_corpus_sketches(
        with_fingerprints(frame(spark, [(i, generate_text(i, 500)) for i in range(20)]))
    )
    rows = [
        (1, f"{generate_text(3, 400)} {generate_text(7, 400)}"),
        (2, generate_text("new", 400)),
        (None, None),
    ] * 2
    scores = estimate_corpus_containment(
        with_fingerprints(frame(spark, rows)), corpus
    ).collect()
    assert len(scores) == 3 and dict(scores) == {
        1: pytest.approx(1, abs=0.04),
        2: 0,
        None: None,
    }


def test_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200).upper().replace(" ", "\t\n")),
    ]
    fingerprinted = with_fingerprints(
        frame(spark, rows).withColumn("sketch", F.lit("old"))
    ).collect()
    assert len(fingerprinted) == len(rows)
    assert_extra_columns_preserved(fingerprinted)
    fingerprint_by_tokens = {}
    for row in fingerprinted:
        assert row.fingerprint == "".join(f"{value:016x}" for value in row.sketch)
        assert (
            fingerprint_by_tokens.setdefault(
                tuple(reference_tokenise(row.text)), row.fingerprint
            )
            == row.fingerprint
        )
    assert fingerprint_by_tokens[()] == ""


def test_empty_table_and_invalid_fraction(spark):
    assert with_fingerprints(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fraction"):
        sketch("text", 0)
