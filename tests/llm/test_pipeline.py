from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    frame,
    make_edge_case_rows,
    generate_text,
)

FOOTER = generate_text("footer", 15)
ITEM = generate_text("item", 30)


def write_tables(spark, data_dir, rows, benchmark_text=ITEM):
    docs_df = frame(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 80)}\n{FOOTER}",
            "north",
            ["web", "books"][doc_id % 2],
        )
        for doc_id in range(40)
    ]
    texts = [
        "αβγ δεζηθ ικλ " * 9,
        clean_rows[3][1],
        replace_random_words(generate_text(4, 80), 1, 1),
        f"{generate_text(103, 50)} {ITEM}",
    ]
    bad_rows = [(doc_id, text, None, "web") for doc_id, text in enumerate(texts, 100)]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] in (None, *range(900, 907))
    ]
    docs_df = write_tables(spark, tmp_path, clean_rows + edge_case_rows + bad_rows)
    expected_dtypes = docs_df.dtypes
    id_counts = Counter(row.doc_id for row in docs_df.collect())
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == expected_dtypes
        previous_counts = id_counts
        id_counts = Counter(row.doc_id for row in docs_df.collect())
        dropped_by_stage[name] = set(previous_counts - id_counts)
    assert dropped_by_stage == {
        "language_id": {100, 900, 901, 902, 903, None},
        "line_dedup": {101, None},
        "near_dedup": {102, 904},
        "decontamination": {103},
    }
    assert [row.doc_id for row in docs_df.collect() if FOOTER in row.text] == [0]

    mix_rows = corpus_pipeline.weighted_mix(spark, docs_df, str(tmp_path)).collect()
    assert_extra_columns_preserved(mix_rows)
    assert all(row.n_chars == len(row.text) for row in mix_rows)
    assert Counter(
        row.doc_id for row in mix_rows if row.source == "web"
    ) == dict.fromkeys([*range(0, 40, 2), 904], 3)


def test_drops_contaminated_documents_even_after_line_dedup_removes_inner_lines(
    spark, tmp_path
):
    first_line = generate_text("opening", 5)
    last_line = generate_text("closing", 2)
    benchmark_text = f"{first_line}\n{ITEM}\n{last_line}"
    excerpts = {1: benchmark_text, 2: benchmark_text, 3: first_line, 4: f"\n{ITEM}\n"}
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} {excerpt} {generate_text(-doc_id, 60)}",
            "north",
            "web",
        )
        for doc_id, excerpt in excerpts.items()
    ]
    write_tables(spark, tmp_path, rows, benchmark_text)
    text_by_id = {
        row.doc_id: row.text
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert text_by_id.keys() == {3, 4} and ITEM not in text_by_id[4]


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 20), "north", "web")]])
def test_empty_and_single_row_tables_pass_through(spark, tmp_path, rows):
    docs_df = write_tables(spark, tmp_path, rows)
    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mix_df.columns == [*docs_df.columns, "copy"]
        and [row[:4] for row in mix_df.collect()] == rows
    )
