"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from decklens.llm import queries
from decklens.llm.automaton import Automaton
from tests.llm.corpus import frame

TEXT_FRAGMENTS = [
    *[
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
        ".",
        "@",
        "/",
        "-",
    ],
    *[
        "AKIA",
        "Z" * 8,
        "0123456789ab",
        "f",
        "x" * 5,
        "ghp_",
        "eyJa",
        ".eyJb.c",
        "Bearer ",
        "://",
        "xoxb-",
        "y" * 250,
    ],
]
EXAMPLES = {
    "assign": "example1",
    "access": "AKIA" + "X" * 16,
    "hex": "ab" * 12,
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 15,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJx.eyJy.z",
    "bearer": "X" * 24,
    "url_login": "user:example@",
    "private_key": "-----BEGIN EXAMPLE PRIVATE KEY-----\nXXXX\nXX==",
}
CONTEXTS = {"assign": "'API_KEY' = '", "bearer": "Bearer ", "url_login": "https://"}


def test_automaton_is_minimal_and_vectorised_scan_matches_sequential_scan():
    assert (
        len(Automaton.compile(["(a|b)*abb"]).accepts)
        == len(Automaton.compile(["(a*b*)*ab{2}"]).accepts)
        == 5
    )
    automaton = Automaton.compile(["([^a]*a[^a]*a)*"])
    state = 0
    expected_states = []
    data = np.random.default_rng(1).choice(np.frombuffer(b"abbbb", np.uint8), 3000)
    for byte in data:
        expected_states.append(state := automaton.transitions[state, byte])
    assert automaton.run(data).tolist() == expected_states


@pytest.mark.parametrize("pattern", ["^a", r"(a)\1", "a(?=b)", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="cannot match"):
        Automaton.compile([pattern])
