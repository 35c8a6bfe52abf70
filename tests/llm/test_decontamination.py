from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decklens.llm.decontamination import (
    decontaminate,
    flag_contamination,
    find_greedy_tiles,
)
from decklens.llm.tokens import mix64
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    frame,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 40, "south").split()
TEMPLATE = "choose the one best answer to this question"
SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def embed_in_filler(*passages):
    return " ".join(
        f"{generate_text(i, 20)} {' '.join(passage)}"
        for i, passage in enumerate(passages)
    )


def reference_tiles(item, document, min_match):
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(len(item), min_match - 1, -1):
        for item_pos, doc_pos in product(
            range(len(item) - length + 1), range(len(document) - length + 1)
        ):
            if (
                item[item_pos : item_pos + length]
                == document[doc_pos : doc_pos + length]
            ):
                (
                    item[item_pos : item_pos + length],
                    document[doc_pos : doc_pos + length],
                ) = ("i" * length, "d" * length)
                tiles.append((item_pos, doc_pos, length))
    return tiles


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_brute_force_reference(item, document, min_match):
    hashed = [mix64(np.array(tokens, np.uint64)) for tokens in (item, document)]
    assert find_greedy_tiles(*hashed, min_match) == reference_tiles(
        item, document, min_match
    )


def test_flags_verbatim_reordered_and_obfuscated_items_without_false_positives(spark):
    questions = [
        (100 + i, f"{TEMPLATE} {generate_text(i, 16, 'east')}") for i in range(30)
    ]
    edge_case_items = [
        (1, " ".join(BENCHMARK_ITEM)),
        (2, None),
        (3, ""),
        (4, "Word"),
        (None, generate_text("unnamed", 10, "east")),
    ]
    benchmark = make_benchmark_df(
        spark, [(1, " ".join(BENCHMARK_ITEM)), *edge_case_items, *questions]
    )
    cases = [
        (embed_in_filler(BENCHMARK_ITEM), {1: 1.0}),
        (
            embed_in_filler(
                *[BENCHMARK_ITEM[start : start + 5] for start in range(35, -1, -5)]
            ),
            {1: 1.0},
        ),
        (" | ".join(BENCHMARK_ITEM).upper(), {1: 1.0}),
        (embed_in_filler(BENCHMARK_ITEM[:20]), {1: 0.5}),
        (embed_in_filler(BENCHMARK_ITEM[:19]), {1: 0.475}),
        (
            embed_in_filler(
                BENCHMARK_ITEM[:12], BENCHMARK_ITEM[:12], BENCHMARK_ITEM[:12]
            ),
            {1: 0.3},
        ),
        (embed_in_filler(BENCHMARK_ITEM[32:]), {1: 0.2}),
        (
            embed_in_filler(BENCHMARK_ITEM[:7], BENCHMARK_ITEM[:7], BENCHMARK_ITEM[:7]),
            {},
        ),
        (embed_in_filler(questions[3][1].split()[4:12]), {103: 8 / 24}),
        (
            embed_in_filler(
                *[BENCHMARK_ITEM[start : start + 3] for start in range(0, 39, 3)]
            ),
            {},
        ),
        (embed_in_filler(TEMPLATE.split()), {}),
        (
            embed_in_filler(
                questions[7][1].split()[-4:], TEMPLATE.split(), BENCHMARK_ITEM
            ),
            {1: 1.0, 107: 0.5},
        ),
        (generate_text("unnamed", 10, "east"), {None: 1.0}),
        (f"{generate_text('long', 30_000)} {' '.join(BENCHMARK_ITEM)}", {1: 1.0}),
    ]
    rows = [
        (None if i == 1 else i, text) for i, (text, _) in enumerate(cases)
    ] * 2 + make_edge_case_rows()
    docs, expected = frame(spark, rows), dict(cases)
    flagged = flag_contamination(docs, benchmark).collect()
    assert len(flagged) == len(rows)
    assert_extra_columns_preserved(flagged)
    for row in flagged:
        expected_leaks = expected.get(row.text, {})
        assert [(leak.item_id, leak.coverage) for leak in row.leaks] == list(
            expected_leaks.items()
        )
        assert (row.contaminated, row.coverage) == (
            bool(expected_leaks),
            max(expected_leaks.values(), default=0),
        )


def test_shared_passage_matches_every_item_containing_it(spark):
    benchmark = make_benchmark_df(
        spark,
        [
            (n, f"{' '.join(BENCHMARK_ITEM)} {generate_text(n, 10, 'east')}")
            for n in range(30)
        ],
    )
    [row] = flag_contamination(
        frame(spark, [(1, embed_in_filler(BENCHMARK_ITEM[5:15]))]), benchmark
    ).collect()
    assert [(leak.item_id, leak.coverage) for leak in row.leaks] == [
        (n, 0.2) for n in range(30)
    ]


@pytest.mark.parametrize(
    "rows, items, kept", [([], [(1, TEMPLATE)], 0), ([(1, TEMPLATE)], [], 1)]
)
def test_empty_tables(spark, rows, items, kept):
    assert (
        decontaminate(frame(spark, rows), make_benchmark_df(spark, items)).count()
        == kept
    )


def test_drops_contaminated_documents_without_broadcast(spark, as_if_large):
    docs = frame(
        spark,
        [(i, embed_in_filler(BENCHMARK_ITEM)) for i in range(50)]
        + make_edge_case_rows(),
    )
    clean_docs = decontaminate(
        docs, make_benchmark_df(spark, [(1, " ".join(BENCHMARK_ITEM))])
    )
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        make_edge_case_rows()
    )
