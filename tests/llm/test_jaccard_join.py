"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData

from marketloom.llm import cells
from marketloom.llm.rtree import CountRTree, to_point_matrix, count_vector
from marketloom.llm.shingles import SimilarityConfig
from tests.llm.corpora import EDGE_CASE_TEXTS, words


def make_shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similar_pairs(sets, threshold_pct):
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pair_sizes
        if union and 100 * overlap >= threshold_pct * union
    ]


def reference_components(sets, threshold_pct):
    labels = list(range(len(sets)))
    for a, b, _ in reference_similar_pairs(sets, threshold_pct):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def make_overlapping_texts():
    """Build near-duplicate clusters, a sliding-window chain, exact duplicates and short texts sharing a long footer."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS) * 2
    for cluster_id, (length, cluster_size) in enumerate(
        [(120, 70), (60, 25), (400, 6), (12, 8)]
    ):
        for member in range(cluster_size):
            tokens = words(length, cluster_id)
            for edit in range(rng.randrange(5)):
                tokens[rng.randrange(length)] = f"edit{member % 40}x{edit}"
            texts.append(" ".join(tokens[rng.randrange(3) :]))
    chain_tokens = words(400, 9)
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [" ".join(words(1 + i % 9, 100 + i) + words(40, 10)) for i in range(50)]
    texts += ["Same FEW words", "same few\twords ", "same few", "ÉCOLE", "école"]
    rng.shuffle(texts)
    return texts


def track_posting_list_counts(monkeypatch):
    """Shrink buckets so a small corpus has many, and record the posting list count of each ``applyInArrow`` call."""
    original_apply = GroupedData.applyInArrow
    counts = []

    def counting_apply(grouped_data, *args):
        posting_lists_df = original_apply(grouped_data, *args)
        counts.append(posting_lists_df.count())
        return posting_lists_df

    monkeypatch.setattr(cells, "SHINGLES_PER_BUCKET", 400)
    monkeypatch.setattr(GroupedData, "applyInArrow", counting_apply)
    return counts


def make_near_duplicate_pairs(n_pairs):
    return [
        " ".join([*words(400, seed), suffix])
        for seed in range(n_pairs)
        for suffix in ("one", "other")
    ]


def test_rtree_search_returns_exactly_the_pairs_within_similarity_bound():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    base_sets = [
        rng.integers(0, 2**63, size, dtype=np.uint64) for size in (30, 200, 220, 90_000)
    ]
    sets = [
        base_set[rng.random(len(base_set)) < 0.88]
        for base_set in base_sets
        for _ in range(40)
    ]
    points = to_point_matrix([count_vector(tokens) for tokens in sets])
    overlap = np.minimum(points[:, None], points).sum(axis=2)
    sizes = points.sum(axis=1)
    expected = np.argwhere(5 * overlap >= 4 * (sizes[:, None] + sizes - overlap))

    actual = np.column_stack(CountRTree(points).search(points, config))
    assert sorted(actual.tolist()) == expected.tolist()
    assert len(points) < len(actual) <= len(points) ** 2 / 4


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0.0), (5, 1.1)])
def test_rejects_invalid_similarity_config(width, threshold):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(width, threshold)
