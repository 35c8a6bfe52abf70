import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from decklens.llm import language, queries
from decklens.llm.documents import read_corpus_table
from decklens.llm.language import (
    identify_language,
    filter_by_language,
    fit_prototypes,
    generate_letter_vectors,
    profiles,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    frame,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        (i, generate_text(i, 80, lang), lang) for lang in SYLLABLES for i in range(10)
    ]
    return fit_prototypes(
        frame(
            spark,
            [*rows, (1, "1234", "digits"), (2, None, "none"), (3, "unnamed", None)],
        )
    )


def reference_profile(text, dimensions):
    normalised = " ".join(
        "".join(char.lower() if char.isalpha() else " " for char in text or "").split()
    )
    profile = np.zeros(dimensions)
    for start in range(len(normalised)):
        code_points = np.array(
            [ord(char) for char in f" {normalised} "[start : start + 3]]
        )
        signs = 1 - 2 * np.unpackbits(
            generate_letter_vectors(code_points, dimensions, 0).view(np.uint8), axis=1
        ).astype(int)
        profile += np.roll(signs[0], 128) * np.roll(signs[1], 64) * signs[2]
    return profile


def test_profile_is_sum_of_bound_and_rotated_letter_vectors(monkeypatch):
    monkeypatch.setattr(language, "TRIGRAMS_AT_ONCE", 16)
    texts = [
        None,
        "a",
        "",
        "Abc,  cba 12 ÉÑ",
        "?!",
        generate_text(1, 30, "east"),
        "ab ab ab",
        "",
    ]
    actual = profiles(pa.array(texts), np.arange(len(texts)), 256)
    assert np.array_equal(actual, [reference_profile(text, 256) for text in texts])


def test_identifies_short_unseen_texts_regardless_of_lang_label(spark, prototypes):
    rows = [
        (i, generate_text(f"new {i}", 4, lang), "north", lang)
        for lang in SYLLABLES
        for i in range(30)
    ]
    assert prototypes.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.source
        for row in identify_language(frame(spark, rows), prototypes).collect()
    )


def test_edge_case_rows(spark, prototypes):
    rows = identify_language(
        frame(spark, make_edge_case_rows()).withColumn("SCORE", F.lit("old")),
        prototypes,
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_extra_columns_preserved(rows)
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0 <= row.score <= has_letters


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, prototypes):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.range(1).select(F.unhex(F.lit("FFFE")).cast("string").alias("text"))
    assert identify_language(docs, prototypes).select("lang_pred").first() == ("und",)


def test_filters_out_unknown_scripts_and_unselected_languages(spark, prototypes):
    docs = frame(
        spark,
        list(
            enumerate(
                [
                    generate_text(1, 50),
                    generate_text(2, 50, "south"),
                    "αβγ δεζηθ ικλ μνξοπ " * 9,
                    "42",
                    None,
                ]
            )
        ),
    )
    assert sorted(
        row.doc_id for row in filter_by_language(docs, prototypes).collect()
    ) == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, prototypes, ["south"]).collect()
    ] == [1]


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs = frame(spark, [(1, "same text", "second"), (2, "same text", "first")])
    assert {
        row.lang_pred for row in identify_language(docs, fit_prototypes(docs)).collect()
    } == {"first"}


def test_empty_tables(spark, prototypes):
    assert identify_language(frame(spark, []), prototypes).collect() == []
    untrained = fit_prototypes(frame(spark, []))
    assert identify_language(frame(spark, [(1, "text")]), untrained).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_held_out_accuracy(spark, landings):
    predictions = queries.document_languages(spark, landings["sample"]).where(
        "held_out"
    )
    rows = predictions.join(
        read_corpus_table(spark, landings["sample"]), "doc_id"
    ).collect()
    assert (
        len(rows) > 100 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    )
