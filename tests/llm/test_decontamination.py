"""Test BM25 retrieval against brute-force scoring, and contamination criteria. The benchmark data is synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from marketloom.llm.arrays import distinct_pairs, lengths_to_segment_ids
from marketloom.llm.bm25 import K1, B, Bm25Index, passage_bounds
from tests.llm.corpora import words

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = "Which river runs through the old town of Veldra before it meets the sea?"
ANSWER = "The Orn does, after it has passed three mills and a ruined bridge."


def reference_bm25_scores(entries, query):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([*map(len, entries)])
    for entry in entries:
        norm = K1 * (1 - B + B * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            * (K1 + 1)
            / (tf + norm)
            for term, tf in Counter(entry).items()
        }
        yield sum(weight for term, weight in weights.items() if term in query) / sum(
            weights.values()
        )


@pytest.mark.parametrize("threshold", [0.2, 0.6, 1.0])
def test_wand_retrieval_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(3)
    entries = [
        rng.zipf(1.3, rng.integers(1, 25)).astype(np.uint64) % 300 for _ in range(101)
    ]
    queries = [
        np.concatenate(
            [entries[i][rng.integers(3) :] for i in rng.integers(101, size=3)]
        )
        for _ in range(60)
    ]
    expected = {
        (query_id, entry_id): score
        for query_id, query in enumerate(queries)
        for entry_id, score in enumerate(reference_bm25_scores(entries, set(query)))
        if score >= threshold - 1e-9
    }

    index = Bm25Index(entries)
    term_ids = np.searchsorted(index.vocabulary, np.concatenate(queries))
    batches = index.retrieve(
        *distinct_pairs(lengths_to_segment_ids([*map(len, queries)]), term_ids),
        threshold
    )
    actual = [
        ((query_id, entry_id), score)
        for batch in batches
        for query_id, entry_id, score in zip(*batch, strict=True)
    ]
    assert len(actual) == len(expected) > 50
    assert dict(actual) == pytest.approx(expected)


def test_every_span_of_overlap_length_is_contained_in_a_passage():
    for n_words in range(30):
        _, starts, lengths = passage_bounds(np.array([n_words]), length=8, overlap=3)
        for span_start in range(n_words):
            assert (
                (starts <= span_start)
                & (min(span_start + 3, n_words) <= starts + lengths)
            ).any()
