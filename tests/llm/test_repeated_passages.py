import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decklens.llm import repeated_passages, tallies
from decklens.llm.repeated_passages import remove_repeated_passages
from decklens.llm.run_length_index import RunLengthIndex
from decklens.llm.tokens import Lists
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    frame,
    sorted_distinct_docs,
    make_edge_case_rows,
    generate_text,
)

PASSAGES = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def build_index(passages):
    return RunLengthIndex.build(Lists.of_bytes(pa.array(passages, pa.binary())))


def reference_remove_passages(documents, min_bytes):
    seen, results = set(), {}
    for doc_id, text in documents:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id, text] = (
            list(map(tuple, spans.tolist())),
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


@settings(deadline=None, max_examples=200)
@given(PASSAGES, st.integers(1, 12))
def test_index_reports_exact_match_lengths_and_first_occurrences(passages, length):
    passages += passages[:1]
    index = build_index(passages)
    suffixes = [data[start:] for data in passages for start in range(len(data) + 1)]
    for suffix, match_offset, match_length in zip(
        suffixes, *index.matching_statistics(), strict=True
    ):
        assert match_length == len(commonprefix([suffix, suffixes[match_offset]]))
    windows = [suffix[:length] for suffix in suffixes]
    expected = [
        len(window) == length and windows.index(window) == offset
        for offset, window in enumerate(windows)
    ]
    assert index.first_occurrences(length).tolist() == expected


def test_duplicate_passages_add_few_runs_to_index():
    text = generate_text(1, 200).encode()
    assert (
        len(build_index([text] * 50).run_starts)
        <= len(build_index([text]).run_starts) + 5
    )


def make_repetitive_texts():
    rng = random.Random(1)
    base = generate_text("base", 600, "south")
    boilerplate = generate_text("notice", 20, "east")
    return [
        *[replace_random_words(base, seed, seed * 4) for seed in range(8)],
        *[
            f"{generate_text(seed, 30)} {boilerplate} {generate_text(-seed, 30)}"
            for seed in range(80)
        ],
        *[generate_text("edge", 50)[:size] for size in (99, 99, 100, 100, 101)],
        *[
            "".join(rng.choices(["a", "ab", "aab ", "é"], k=rng.randint(0, 200)))
            for _ in range(20)
        ],
        "z" * 101,
        "ping pong " * 900,
        generate_text("halves", 20) * 2,
        # These would contain a repeat if concatenated, but matches do not cross document boundaries.
        *[
            generate_text("cut", 40)[start:end]
            for start, end in ((0, 60), (60, 120), (0, 120))
        ],
    ]


@pytest.mark.parametrize(
    "min_bytes, max_home_bytes", [(100, 1 << 20), (100, 3000), (13, 50_000)]
)
def test_removal_matches_sliding_window_reference(
    spark, monkeypatch, min_bytes, max_home_bytes
):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(repeated_passages, "MAX_HOME_BYTES", max_home_bytes)
    rows = list(enumerate(make_repetitive_texts())) + make_edge_case_rows()
    docs_df = frame(spark, rows)
    expected = reference_remove_passages(sorted_distinct_docs(docs_df), min_bytes)
    result_rows = remove_repeated_passages(docs_df, min_bytes).collect()
    assert len(result_rows) == len(rows)
    assert_extra_columns_preserved(result_rows)
    for row in result_rows:
        assert (row.removed, row.kept) == expected[row.doc_id, row.text]


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_removes_nothing_when_no_text_is_indexable(spark, texts):
    result_rows = (
        remove_repeated_passages(frame(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept) for row in result_rows] == [
        ([], (text or "").encode()) for text in texts
    ]
