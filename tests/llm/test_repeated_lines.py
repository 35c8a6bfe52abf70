import random
from collections import Counter
from itertools import accumulate, pairwise, takewhile

from decklens.llm import suffix_array
from decklens.llm.repeated_lines import drop_repeated_lines, remove_repeated_lines
from decklens.operators.scratch import scratch_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    frame,
    sorted_distinct_docs,
    make_edge_case_rows,
    reference_tokenise,
    generate_text,
)
from tests.support import assert_same_rows


def common_prefix(left, right):
    return [
        item for item, _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right))
    ]


def reference_remove_lines(documents, min_chars, min_lines):
    lines_by_doc = {
        document: [] if document[1] is None else document[1].split("\n")
        for document in documents
    }
    suffixes = [
        (document, start, lines[start:])
        for document, lines in lines_by_doc.items()
        for start in range(len(lines))
    ]
    removed_lines = {document: set() for document in documents}
    longest_repeat = dict.fromkeys(documents, 0)
    line_counts = Counter(suffix[0] for _, _, suffix in suffixes)

    def is_significant_repeat(span):
        word_counts = [
            sum(any(map(str.isalnum, word)) for word in reference_tokenise(line))
            for line in span
        ]
        has_boilerplate = any(
            count and line_counts[line] >= 3 for line, count in zip(span, word_counts)
        )
        return (
            sum(len(line) + 1 for line in span) >= min_chars
            or sum(word_counts) >= 5
            or has_boilerplate
        )

    for i, (document, start, suffix) in enumerate(suffixes):
        for _, _, earlier_suffix in suffixes[:i]:
            span = common_prefix(suffix, earlier_suffix)
            if len(span) >= min_lines and is_significant_repeat(span):
                removed_lines[document].update(range(start, start + len(span)))
                longest_repeat[document] = max(longest_repeat[document], len(span))

    def build_row(document):
        cleaned_text = "\n".join(
            line
            for i, line in enumerate(lines_by_doc[document])
            if i not in removed_lines[document]
        )
        return (
            document[0],
            document[1] and cleaned_text,
            sorted(removed_lines[document]),
            longest_repeat[document],
        )

    return {document: build_row(document) for document in documents}


def test_suffix_array_and_lcp_match_naive_sort(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "LEAF_PLACES", 7)
    monkeypatch.setattr(suffix_array, "FAN_IN", 6)
    rng = random.Random(1)
    base = rng.choices([-5, 0, 7], k=40)
    sequences = [
        base,
        base,
        [*base[:35], 9, *base[36:]],
        base[:16],
        base[8:40],
        [0] * 33,
        [0] * 8,
        [7],
        [0, 7] * 12,
    ]
    ends = list(accumulate(len(sequence) for sequence in sequences))
    suffixes = [
        (sequence[start:], end - len(sequence) + start, len(sequence), end)
        for sequence, end in zip(sequences, ends)
        for start in range(len(sequence))
    ]
    rows = [
        (offset, suffix[0], length, end) for suffix, offset, length, end in suffixes
    ]
    sorted_suffixes = sorted(suffixes)
    expected = [(1, sorted_suffixes[0][1], sorted_suffixes[0][1], 0)] + [
        (rank, current[1], previous[1], len(common_prefix(current[0], previous[0])))
        for rank, (previous, current) in enumerate(pairwise(sorted_suffixes), 2)
    ]
    symbols_df = spark.createDataFrame(
        rows, "at long, symbol long, length long, end long"
    )
    suffix_array_df = scratch_table(
        suffix_array.build_suffix_array(symbols_df, scratch_table)
    )
    assert_same_rows(suffix_array_df, expected)
    expected_lpf = [
        (
            offset,
            max(
                [
                    0,
                    *(
                        len(common_prefix(suffix, earlier[0]))
                        for earlier in suffixes[:offset]
                    ),
                ]
            ),
        )
        for suffix, offset, _, _ in suffixes
    ]
    assert_same_rows(
        suffix_array.find_longest_previous_factors(suffix_array_df, scratch_table),
        expected_lpf,
    )


def test_removal_matches_brute_force_reference(spark, as_if_large):
    rng = random.Random(2)
    line_pool = ["", "Yes.", "é" * 9, *[generate_text(i, i) for i in range(1, 9)]]
    texts = [
        "\n".join(
            rng.choices(
                [*line_pool, generate_text(f"own {n}", 5)], k=rng.randint(1, 14)
            )
        )
        for n in range(60)
    ]
    rows = [
        (i * 7 % 101, text) for i, text in enumerate([*texts, *texts[:5], "ab\n" * 20])
    ] + make_edge_case_rows()
    docs_df = frame(spark, rows)
    expected = reference_remove_lines(sorted_distinct_docs(docs_df), 40, 2)
    result_rows = remove_repeated_lines(docs_df, 40, 2).collect()
    assert_extra_columns_preserved(result_rows)
    actual = [
        (row.doc_id, row.text, row.removed_lines, row.longest_repeat)
        for row in result_rows
    ]
    assert_same_rows(actual, [expected[row[:2]] for row in rows])


def test_drops_emptied_documents_and_keeps_short_lines(spark):
    long_line, short_line = "n" * 49, "s" * 48
    texts = [
        f"{long_line}\none\n{short_line}",
        f"{short_line}\ntwo\n{long_line}",
        f"{long_line}\n ",
        "",
        None,
    ]
    docs_df = frame(spark, list(enumerate(texts)))
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(0, texts[0]), (1, f"{short_line}\ntwo"), (3, ""), (4, None)],
    )


def test_removes_short_repeats_with_five_words_or_high_frequency(spark):
    cases = [
        ("we sat by the sea", 2, [1]),
        ("up we go\n\nand down", 2, [1, 2, 3]),
        ("Меню", 3, [1]),
        ("so it is - then", 2, []),
        ("", 9, []),
        ("}", 9, []),
        ("* * * * *", 9, []),
    ]
    spans = [
        (span, removed if copy_index else [])
        for span, num_copies, removed in cases
        for copy_index in range(num_copies)
    ]
    docs_df = frame(
        spark,
        [(n, f"before {n}\n{span}\nafter {n}") for n, (span, _) in enumerate(spans)],
    )
    actual = {
        row.doc_id: row.removed_lines
        for row in remove_repeated_lines(docs_df).collect()
    }
    assert actual == {n: removed for n, (_, removed) in enumerate(spans)}


def test_empty_table(spark):
    assert remove_repeated_lines(frame(spark, [])).collect() == []
