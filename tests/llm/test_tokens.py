"""Check token hashing and distributed counts against plain Python strings and counters."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from decklens.llm.documents import in_fold
from decklens.llm.tallies import (
    pack,
    message_schema,
    build_shard_messages,
    tally,
    unpack,
    map_blocks_with_totals,
)
from decklens.llm.tokens import Lists, shingles, slice_by_bytes, word_count
from tests.llm.corpus import (
    frame,
    sorted_distinct_docs,
    make_edge_case_rows,
    reference_tokenise,
)

TEXTS = st.lists(
    st.none() | st.text("aAbé \t\n\x00 ", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, length):
    pairs = set()
    for text, hashes in zip(
        texts, shingles(pa.array(["skipped", *texts], pa.string())[1:], length).each()
    ):
        words = reference_tokenise(text)
        expected = [
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, bool(words)))
        ]
        pairs |= set(zip(expected, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_every_row_once(texts):
    assert [
        text
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), 20, 1)
        for text in texts[row_slice]
    ] == texts


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=6), max_size=5))
def test_packing_round_trip(rows):
    numbers = Lists.of_sizes(
        np.array([number for row in rows for number in row], np.uint64),
        list(map(len, rows)),
    )
    assert [row.tolist() for row in unpack(pack(*numbers)).each()] == rows


def test_every_block_receives_global_totals_and_each_key_has_one_owner(spark):
    rng = np.random.default_rng(1)
    key_pool = np.append(
        rng.integers(0, 2**64, 200, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    blocks = [
        np.unique(rng.choice(key_pool, size), return_counts=True)
        for size in (900, 300, 1, 0)
    ]
    messages = pa.Table.from_batches(
        [
            build_shard_messages(block_id, 7, keys, count=counts)
            for block_id, (keys, counts) in enumerate(blocks)
        ]
    )

    def build_totals_table(block, totals):
        keys = blocks[block["block"][0].as_py()][0]
        return pa.table(
            {
                name: values.view(np.int64)
                for name, values in ({"key": keys} | totals[0]).items()
            }
        )

    totals_df = tally(
        spark.createDataFrame(messages, message_schema("count")), count=np.add
    )
    rows = map_blocks_with_totals(
        spark.range(4).toDF("block"),
        [totals_df],
        build_totals_table,
        "key long, count long, owner long",
    ).collect()
    expected = sum(
        (
            Counter(dict(zip(keys.view(np.int64).tolist(), counts.tolist())))
            for keys, counts in blocks
        ),
        Counter(),
    )
    assert {(key, count) for key, count, _ in rows} == set(expected.items())
    assert sorted(key for key, _, is_owner in rows if is_owner) == sorted(expected)


def test_null_ids_sort_last_and_are_excluded_from_folds(spark):
    docs_df = frame(spark, make_edge_case_rows())
    ids = [doc_id for doc_id, _ in sorted_distinct_docs(docs_df)]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    result_df = docs_df.select(
        "doc_id", "text", word_count(), in_fold(2, 0), in_fold(2, 1)
    )
    for doc_id, text, num_words, *fold_flags in result_df.collect():
        assert num_words == len(reference_tokenise(text))
        assert sum(fold_flags) == (doc_id is not None)
