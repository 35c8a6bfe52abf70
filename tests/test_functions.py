"""Test edge cases in parsing and formatting individual values. The corrupted lines are synthetic."""

import json
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from decklens.functions.cards import card_id, is_real_pick, upgrade_level
from decklens.functions.conversions import to_integer
from decklens.functions.json_lines import (
    compact,
    is_compact,
    parse_strict_object,
    parse_strict_variant,
)
from decklens.functions.labels import pack_label, format_percent
from decklens.functions.packs import pack_pieces
from decklens.functions.paths import is_day_file
from decklens.logs.cleaning import clean_lines
from decklens.logs.parsing import parse_lines
from decklens.schemas import RAW_RECORD_SCHEMA
from tests.plain_logs import BLANK, BROKEN, parse_raw_line
from tests.support import make_lines_df, make_log_line, collect_rows

EXPECTED_BY_FUNCTION = {
    card_id: {
        "X+1+2": "X+1",
        "X+": "X+",
        "X++1": "X+",
        "+1": "",
        "X+1\n": "X+1\n",
        "X+٣": "X+٣",
        None: None,
    },
    upgrade_level: {
        "X+1+2": 2,
        "X+": 0,
        "X+007": 7,
        "X+2147483647": 2147483647,
        "X+2147483648": 0,
        None: 0,
    },
    is_real_pick: {
        "sKip": False,
        "SKIP+1": True,
        "Singing Bowl": False,
        "singing bowl": True,
        "": True,
        None: False,
    },
    pack_pieces: {
        " a b ,,\u00a0c\u3000, ,\td,a b": ["a b", "c", "\td", "a b"],
        "": [],
        None: [],
    },
    pack_label: {
        "mod:PackMulePack": "PackMule",
        "mod:PackHound": "",
        "other:APack": "other:A",
        "a": "a",
        None: None,
    },
    to_integer: {
        "2.5": 2,
        "3.5": 4,
        "-7": -7,
        "1e2": 100,
        "7f": None,
        "NaN": None,
        "2147483648": None,
    },
    is_day_file: {
        "2024/01/x": True,
        "2024/1/x": False,
        "2024/01/a/b": False,
        "2024/01/x.cleaning": False,
    },
}
CLEANING_CASES = {
    '{"b": 1, "a": "\\u00e9\\/", "b": [1.50, 1e3, 10]}': '{"b":[1.5,1000.0,10],"a":"é/"}',
    ' [NaN, -Infinity, "\\u000a\\u0001\\u007f"] ': '[NaN,-Infinity,"\\n\\u0001\x7f"]',
    '"\\ud83d\\ude00 \\ud83d"': '"\U0001f600 \ufffd"',
    "9" * 5000: "9" * 5000,
    "null": "null",
    "[" * 100_000: None,
    '{"a":1}{"a":2}': None,
    "\ufeff{}": None,
    "\u00a0{}": None,
}

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(
            ["event", "host", "master_deck", "card_choices", "picked", "x"]
        ),
        children,
    ),
    max_leaves=6,
)
JSON_FRAGMENTS = [
    b"",
    b",",
    b"]",
    b"}",
    b"{}",
    b'"',
    b"\\",
    b" ",
    b"0",
    b"+",
    b".",
    b"//",
    b"\xff",
    b"\x0c",
]


@st.composite
def damaged_lines(draw):
    line = json.dumps({"event": draw(JSON_VALUES), "x": draw(JSON_VALUES)}).encode()
    offset = draw(st.integers(0, len(line)))
    return (
        line[:offset]
        + draw(st.sampled_from(JSON_FRAGMENTS))
        + line[offset + draw(st.integers(0, 1)) :]
    )


@pytest.mark.parametrize(
    "function", EXPECTED_BY_FUNCTION, ids=lambda function: function.__name__
)
def test_column_function_edge_cases(spark, function):
    input_df = spark.createDataFrame(
        [(text,) for text in EXPECTED_BY_FUNCTION[function]], "text string"
    )
    assert (
        dict(collect_rows(input_df.select("text", function(F.col("text")))))
        == EXPECTED_BY_FUNCTION[function]
    )


def test_format_percent_rounds_half_to_even(spark):
    ratios = spark.range(1, 401).select(
        F.explode(F.sequence(F.lit(0), "id")).alias("part"), "id"
    )
    for part, total, formatted in collect_rows(
        ratios.withColumn("shown", format_percent(F.col("part") / F.col("id")))
    ):
        assert formatted == f"{part / total * 100:.2f}"


def test_cleaning_normalises_lines_and_is_idempotent(spark):
    def clean(lines):
        return [
            row.clean_line
            for row in clean_lines(make_lines_df(spark, lines))
            .orderBy("line_no")
            .collect()
        ]

    assert clean(CLEANING_CASES) == list(CLEANING_CASES.values())
    valid_lines = list(filter(None, CLEANING_CASES.values()))
    assert clean(valid_lines) == valid_lines


def test_typical_lines_do_not_need_python_fallback(spark):
    lines_df = make_lines_df(
        spark,
        [make_log_line("é", victory="true", playtime=1.5, extra={"a": [None]}), "{}"],
    )
    assert (
        lines_df.where(
            parse_strict_object(F.col("raw_line"), RAW_RECORD_SCHEMA).isNull()
        ).count()
        == 0
    )
    assert lines_df.where(parse_strict_variant(F.col("raw_line")).isNull()).count() == 0
    compact_df = make_lines_df(
        spark,
        [
            compact(
                json.loads(
                    make_log_line("é", playtime=-0.25, victory=False, extra=[None, 0])
                )
            )
        ],
    )
    assert compact_df.where(is_compact(F.col("raw_line"))).count() == 1


def test_is_compact_accepts_only_lines_unchanged_by_cleaning(spark):
    numbers = [
        "".join(chars)
        for size in range(1, 7)
        for chars in product("-0.1e", repeat=size)
    ]
    long_numbers = [
        "0.00001",
        "0.1234567890123456789",
        "9007199254740993.0",
        "1" + "0" * 16 + ".0",
        "9" * 60,
    ]
    others = [
        '{"a":1,"a":2}',
        '[{"a":1,"a":1}]',
        "1,2",
        "1],[2",
        "[1,]",
        "{}{}",
        '"\x01"',
        '"\\u0041"',
        "[1, 2]",
        "",
    ]
    compact_df = make_lines_df(spark, [*numbers, *long_numbers, *others]).where(
        is_compact(F.col("raw_line"))
    )
    accepted = [row.raw_line.decode() for row in compact_df.collect()]
    assert len(accepted) > 100 and accepted == [
        compact(json.loads(line)) for line in accepted
    ]


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_lines(), min_size=60, max_size=60))
def test_loader_and_cleaner_classify_corrupted_lines_consistently(spark, lines):
    values = {
        line_no: parse_raw_line(line)
        for line_no, line in enumerate(lines, 1)
        if parse_raw_line(line) is not BLANK
    }
    expected = {
        line_no: (
            "broken"
            if value is BROKEN
            else "object" if isinstance(value, dict) else "not_object"
        )
        for line_no, value in values.items()
    }
    assert (
        dict(
            collect_rows(
                parse_lines(make_lines_df(spark, lines)).select("line_no", "verdict")
            )
        )
        == expected
    )
