"""Boolean trigram queries that prefilter texts for a regular expression, and the inverted index that evaluates them.

The method follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are taken from UTF-8
bytes with A-Z lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as nodes
from re import _parser as parser

import numpy as np

from marketloom.llm.arrays import distinct_pairs
from marketloom.llm.characters import FlatText

# Patterns are compiled with this flag so that case-insensitive matching only affects the letters the index lowercases.
REGEX_FLAGS = re.ASCII
MAX_CLASS_SIZE, MAX_SPELLINGS = 8, 64


@dataclass(frozen=True)
class Query:
    """An AND of ``parts`` if ``needs_all`` is set, otherwise an OR. Each part is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(needs_all=True, parts=frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that ``pattern`` matches, or ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(parser.parse(pattern, REGEX_FLAGS))


class TrigramIndex:
    """Builds postings lists for the trigrams referenced by the given queries, one batch of texts at a time."""

    def __init__(self, queries: Iterable[Query]) -> None:
        trigrams = set().union(*(query.trigrams() for query in queries))
        self._codes = np.array(
            [_encode_trigram(trigram) for trigram in trigrams], dtype=np.int64
        )
        self._opens_trigram = np.zeros(1 << 16, dtype=bool)
        self._opens_trigram[self._codes >> 8] = True

    def postings(self, texts: Sequence[str]) -> "Postings":
        """Build the inverted index for ``texts``."""
        flat_text = FlatText.of_bytes([text.encode().lower() for text in texts])
        bigrams = flat_text.units[:-2].astype(np.uint16) << 8 | flat_text.units[1:-1]
        positions = np.flatnonzero(self._opens_trigram.take(bigrams))
        codes = (
            bigrams[positions].astype(np.int64) << 8 | flat_text.units[positions + 2]
        )
        is_indexed = np.isin(codes, self._codes)
        rows = (
            np.searchsorted(flat_text.offsets, positions[is_indexed], side="right") - 1
        )
        return Postings(*distinct_pairs(codes[is_indexed], rows), len(texts))


@dataclass(frozen=True)
class Postings:
    """An inverted index over ``n_texts`` texts, stored as (trigram code, row) pairs in ascending order."""

    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the row indices of the texts that satisfy ``query``."""
        if isinstance(query, bytes):
            start, end = np.searchsorted(
                self.codes, [_encode_trigram(query), _encode_trigram(query) + 1]
            )
            return self.rows[start:end]
        if not query.needs_all:
            return reduce(np.union1d, map(self.candidates, query.parts))
        rows = np.arange(self.n_texts)
        for part in query.parts:
            if len(rows):
                rows = np.intersect1d(rows, self.candidates(part), assume_unique=True)
        return rows


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def _and_query(parts: Iterable[Query]) -> Query:
    required = frozenset(parts) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else Query(True, required)


def _or_query(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _literals_query(literals: set[bytes]) -> Query:
    return _or_query(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in literals
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Expand each run of nodes that matches a small set of literals, and require the trigrams of one literal per run."""
    required, run_literals = [], {b""}
    for node in sequence:
        node_literals = _expand_node(*node)
        if extended := _concat_literals(run_literals, node_literals):
            run_literals = extended
        else:
            required += [
                _literals_query(run_literals),
                MATCH_ALL if node_literals else _node_query(*node),
            ]
            run_literals = node_literals or {b""}
    return _and_query([*required, _literals_query(run_literals)])


def _node_query(opcode: int, argument: tuple) -> Query:
    if opcode is nodes.SUBPATTERN:
        return _sequence_query(argument[-1])
    if opcode is nodes.BRANCH:
        return _or_query(map(_sequence_query, argument[-1]))
    if _is_repeat(opcode):
        min_repeats, _, body = argument
        return _sequence_query(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _expand_node(opcode: int, argument: tuple | int) -> set[bytes] | None:
    """Return all literals a node can match, lowercased like the index, or ``None`` if there are too many to list."""
    if opcode is nodes.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT):
        return {b""}
    if opcode is nodes.RANGE and argument[1] - argument[0] < MAX_CLASS_SIZE:
        return _union_literals(
            [
                _expand_node(nodes.LITERAL, code_point)
                for code_point in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode is nodes.IN:
        return _union_literals(
            [_expand_node(*member) for member in argument], MAX_CLASS_SIZE
        )
    if opcode is nodes.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if opcode is nodes.BRANCH:
        return _union_literals([_expand_sequence(branch) for branch in argument[-1]])
    if _is_repeat(opcode) and argument[1] <= 3:
        min_repeats, max_repeats, body = argument
        return _union_literals(
            [
                _expand_sequence(list(body) * n)
                for n in range(min_repeats, max_repeats + 1)
            ]
        )
    return None


def _is_repeat(opcode: int) -> bool:
    return opcode in (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT)


def _expand_sequence(sequence: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_concat_literals, (_expand_node(*node) for node in sequence), {b""})


def _concat_literals(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_SPELLINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_literals(
    alternatives: list[set[bytes] | None], max_size: int = MAX_SPELLINGS
) -> set[bytes] | None:
    literals = None if None in alternatives else set().union(*alternatives)
    return literals if literals and len(literals) <= max_size else None
