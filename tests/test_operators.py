"""Test operators against brute-force reference implementations in plain Python."""

import random
import statistics
from datetime import date

import numpy as np
import pytest
from hypothesis import strategies as st
from marketloom.operators.similarity import choose_banding
from tests.builders import day, numbered

KEYS = st.integers(0, 2)
DAYS = st.integers(-60, 160).map(day) | st.sampled_from(
    [date.min, date(1949, 1, 1), date(2200, 1, 1), date.max]
)
VALUES = st.none() | st.integers(-3, 3)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that frames span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_correlated_vector_pairs(correlations, dimensions, seed):
    """For each given correlation, generate a pair of vectors with exactly that Pearson correlation."""
    noise = np.random.default_rng(seed).standard_normal(
        (len(correlations), dimensions, 2)
    )
    base, orthogonal = np.linalg.qr(noise - noise.mean(axis=1, keepdims=True))[
        0
    ].transpose(2, 0, 1)
    return np.concatenate(
        [
            base,
            correlations[:, None] * base
            + np.sqrt(1 - correlations**2)[:, None] * orthogonal,
        ]
    )


def test_lsh_banding_compares_small_fraction_of_all_pairs():
    num_vectors = 10**8
    banding = choose_banding(num_vectors, 0.9, 0.005)
    assert banding.bands / 2**banding.bits < 1e-3
