"""A two-state linear-chain conditional random field (CRF) over a batch of concatenated sequences.

The model follows Lafferty et al., "Conditional Random Fields" (2001). Forward and backward messages are cumulative
products of 2 x 2 matrices, computed with a parallel prefix scan, so a sequence of length n takes log n array passes.
"""

from dataclasses import dataclass

import numpy as np

from marketloom.llm.arrays import lengths_to_offsets
from marketloom.llm.learning import minimise_lbfgs, sigmoid


@dataclass(frozen=True)
class ChainField:
    """A binary CRF. ``weights`` map features to the logit of state 1, and ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        states: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainField":
        """Maximise the log-likelihood of ``states`` with an L2 term of ``penalty / 2`` times the squared parameters."""
        has_previous = np.ones(len(states), dtype=bool)
        has_previous[lengths_to_offsets(lengths)[:-1][lengths > 0]] = False
        transition_counts = np.bincount(
            (2 * np.roll(states, 1) + states)[has_previous], minlength=4
        )
        observed = np.append(states @ features, transition_counts)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            pair_marginals, log_partition = cls._at(params).posteriors(
                features, lengths
            )
            expected = np.append(
                pair_marginals[:, 1].sum(axis=0) @ features,
                pair_marginals[:, :, has_previous].sum(axis=2),
            )
            loss = log_partition - observed @ params + penalty * (params @ params) / 2
            return loss, expected - observed + penalty * params

        return cls._at(minimise_lbfgs(objective, np.zeros(len(observed))))

    @classmethod
    def _at(cls, params: np.ndarray) -> "ChainField":
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of state 1 at each position, given its whole sequence."""
        return self.posteriors(features, lengths)[0][:, 1].sum(axis=0)

    def posteriors(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the pairwise marginals and the log partition function summed over all sequences.

        The marginals are indexed by previous state, current state and position.
        """
        logits = features @ self.weights
        emissions = np.stack([sigmoid(-logits), sigmoid(logits)])
        potentials = np.exp(self.transitions)[:, :, None] * emissions
        # A sequence's first potential ignores the previous state, so nothing carries over between sequences.
        sequence_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        potentials[:, :, sequence_starts] = emissions[:, sequence_starts]

        max_length = lengths.max(initial=0)
        forward = _compute_messages(potentials, max_length)
        backward = _compute_messages(
            potentials.transpose(1, 0, 2)[:, :, ::-1], max_length
        )[:, ::-1]
        forward_scores = forward[:, None] * potentials
        pair_scores = forward_scores * backward
        log_partition = (
            np.log(forward_scores.sum(axis=(0, 1))).sum()
            + np.logaddexp(0, logits).sum()
        )
        return pair_scores / pair_scores.sum(axis=(0, 1)), float(log_partition)


def _compute_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Return the normalised message into each position, covering up to ``max_length`` or more preceding potentials."""
    products, stride = potentials.copy(), 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, stride:], stride = (
            combined / combined.sum(axis=(0, 1)),
            2 * stride,
        )
    messages = np.ones(potentials.shape[1:])
    messages[:, 1:] = products.sum(axis=0)[:, :-1]
    return messages / messages.sum(axis=0)
