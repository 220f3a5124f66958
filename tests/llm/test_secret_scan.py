"""Test the trigram-indexed scan against a brute-force regex scan. All credentials here are fake test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from marketloom.llm.trigrams import (
    MATCH_ALL,
    REGEX_FLAGS,
    TrigramIndex,
    build_trigram_query,
)

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "ſecret",
    ":",
    " = ",
    '"',
    " ",
    "abc",
    "AKIA",
    "X" * 8,
    HEX[:12],
    "é😀",
]
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
PATTERN_TEMPLATES = st.sampled_from(
    ["{}{}", "({}|{})", "(?:{})?{}", "({}){{2}}{}", "({}){{1,4}}{}"]
)
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "ab",
            "abc",
            "C",
            "é",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            r"\b",
            "(?=a)",
            "(?i:Ab)",
        ]
    ),
    lambda inner: st.builds(str.format, PATTERN_TEMPLATES, inner, inner),
    max_leaves=8,
)


def scanned_plainly(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=400)
@given(pattern=PATTERNS, data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    texts = data.draw(
        st.lists(
            st.lists(st.sampled_from(["a", "b", "ab", "abc", "C", "AB", "é", " "])).map(
                "".join
            )
        )
    )
    texts += ["abcabcabc", "ababab", "CCC", "éééé"]
    query = build_trigram_query(pattern)
    candidates = TrigramIndex([query]).postings(texts).candidates(query)
    assert {
        row for row, text in enumerate(texts) if re.search(pattern, text, REGEX_FLAGS)
    } <= set(candidates)


def test_candidates_contain_all_trigrams_of_an_alternative():
    query = build_trigram_query("(?i)(pass|api_?)key=.+")
    texts = ["PASSKEY=", "apikey=", "api_key=", "passkey", "key= pas", ""]
    assert TrigramIndex([query]).postings(texts).candidates(query).tolist() == [0, 1, 2]


@pytest.mark.parametrize("pattern", ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)*", r"\w+"])
def test_rule_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL
    assert TrigramIndex([MATCH_ALL]).postings(["", "x"]).candidates(
        MATCH_ALL
    ).tolist() == [0, 1]
