from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from decklens.llm import near_duplicates
from decklens.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    frame,
    sorted_distinct_docs,
    make_edge_case_rows,
    reference_tokenise,
    generate_text,
)
from tests.support import assert_same_rows


def shingle_set(text):
    words = reference_tokenise(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_representatives(documents):
    shingle_sets, roots = [shingle_set(text) for _, text in documents], list(
        range(len(documents))
    )
    for i, j in combinations(range(len(documents)), 2):
        if shingle_sets[i] and 4 * len(shingle_sets[i] & shingle_sets[j]) >= 3 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return {document: documents[root] for document, root in zip(documents, roots)}


def make_near_duplicates():
    base = generate_text("base", 150)
    chain = generate_text("chain", 300).split()
    template = generate_text("template", 70)
    texts = [
        *[replace_random_words(base, seed, seed % 9) for seed in range(120)],
        # Near-duplicate pairs with low similarity to the base text and to the other pairs.
        *[
            replace_random_words(replace_random_words(base, 500 + pair, 7), seed, 1)
            for pair in range(12)
            for seed in (pair, 50 + pair)
        ],
        *[" ".join(chain[start : start + 100]) for start in range(0, 200, 10)],
        *[f"{template} {generate_text(seed, 25)}" for seed in range(40)],
        # Jaccard similarities exactly at the threshold (3/4) and just below it (74/100).
        *[
            generate_text(seed, num_words)
            for seed, sizes in (("exact", (7, 8)), ("under", (78, 104)))
            for num_words in sizes
        ],
        "Few  words\nHERE",
        "few words here",
        "few words",
        "É",
        "é",
    ]
    return [(i * 37 % 499, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("divisions", [0, 2])
def test_groups_match_all_pairs_reference(spark, monkeypatch, as_if_large, divisions):
    monkeypatch.setattr(near_duplicates, "CROWDED_ROWS", 2)
    monkeypatch.setattr(near_duplicates, "MAX_DIVISIONS", divisions)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE_NODES", 8)
    rows = make_near_duplicates() + make_edge_case_rows()
    docs_df = frame(spark, rows)
    representatives = reference_representatives(sorted_distinct_docs(docs_df))
    expected = [
        (
            row[0],
            len(shingle_set(row[1])),
            representatives[row[:2]][0],
            representatives[row[:2]] == row[:2],
        )
        for row in rows
    ]
    assert_same_rows(near_duplicate_groups(docs_df), expected)


def test_keeps_one_row_per_group(spark):
    docs_df = frame(
        spark,
        make_edge_case_rows()
        + [
            (1, generate_text(1, 90)),
            (2, replace_random_words(generate_text(1, 90), 1, 1)),
        ]
        * 2,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(rows)
    assert_same_rows(
        [row[:2] for row in rows],
        set(reference_representatives(sorted_distinct_docs(docs_df)).values()),
    )


def test_empty_table(spark):
    assert near_duplicate_groups(frame(spark, [])).collect() == []


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHash()
    texts = [
        generate_text(seed, num_words) for seed in range(400) for num_words in (64, 104)
    ]
    signatures = hasher.signatures(hasher.sets(pa.array(texts)))
    matches = signatures[:, ::2] == signatures[:, 1::2]
    min_estimates, max_estimates = (half.mean(axis=0) for half in np.split(matches, 2))
    assert [min_estimates.mean(), max_estimates.mean()] == pytest.approx(
        [0.6, 0.6], abs=0.015
    )
    assert matches.mean(axis=0).var() < 0.65 * min_estimates.var()
