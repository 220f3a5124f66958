"""Test the linear-chain CRF against brute-force enumeration, and the resulting document scores."""

from itertools import pairwise, product

import numpy as np
import pytest

from marketloom.llm.crf import ChainField
from marketloom.llm.line_quality import LineQualityModel
from tests.llm.corpora import words


def make_corrupted_lines(seed):
    """Generate synthetic, deliberately corrupted lines."""
    corrupt = (
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(tokens[:1] * 20),
    )[seed % 3]
    return "\n".join(corrupt(words(20, 10 * seed + line_no)) for line_no in range(4))


def brute_force_marginals(crf, features):
    emission_scores = features @ crf.weights
    label_sequences = list(product((0, 1), repeat=len(features)))
    transition_scores = [
        sum(crf.transitions[transition] for transition in pairwise(states))
        for states in label_sequences
    ]
    weights = np.exp(np.array(label_sequences) @ emission_scores + transition_scores)
    return weights @ np.array(label_sequences) / weights.sum(), np.log(weights.sum())


def test_marginals_and_log_partition_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 9, 2, 8])
    crf = ChainField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    expected = [
        brute_force_marginals(crf, chain)
        for chain in np.split(features, lengths.cumsum())
        if len(chain)
    ]
    assert crf.marginals(features, lengths) == pytest.approx(
        np.concatenate([marginals for marginals, _ in expected])
    )
    assert crf.posteriors(features, lengths)[1] == pytest.approx(
        sum(log_partition for _, log_partition in expected)
    )


def test_fit_learns_state_persistence_and_long_chain_marginals_are_finite():
    rng = np.random.default_rng(1)
    states = np.repeat(rng.integers(2, size=200), 10)
    features = (2 * states - 1 + rng.normal(scale=1.2, size=len(states)))[:, None]
    crf = ChainField.fit(features, states, np.full(20, 100))
    assert ((crf.marginals(features, np.array([2000])) > 0.5) == states).mean() > 0.9
    assert ((features[:, 0] > 0) == states).mean() < 0.85
    assert np.isfinite(
        crf.marginals(np.tile(features, (100, 1)) * 1e4, np.array([200_000]))
    ).all()
