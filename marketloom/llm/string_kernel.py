"""Gap-weighted subsequence kernel between words and a set of landmark words.

The kernel follows Lodhi et al., "Text Classification Using String Kernels" (2002). Similarity is based on shared
three-letter subsequences, each weighted by a factor of ``DECAY`` per skipped letter. As in Seewald and Kleedorfer
(2007), subsequences that skip more than ``MAX_GAP`` letters are pruned, so the cost per word is linear in its
length.
"""

from dataclasses import dataclass

import numpy as np

from marketloom.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_indices,
    concat_ranges,
    mix64,
)

DECAY, MAX_GAP = 0.7, 2
# Cosine similarity is raised to this power so that coincidental matches contribute very little to a sentence's score.
KERNEL_DEGREE = 2
WORD_START, WORD_END = 1, 2
LETTER_BITS, FEATURE_BITS, GAP_BITS = 21, 46, 2
WORD_BATCH_SIZE = 256


@dataclass(frozen=True)
class Words:
    """Words stored as a flat array of code points with offsets."""

    letters: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray, max_length: int | None = None) -> "Words":
        """Return the words at ``indices``, optionally truncated to ``max_length`` letters."""
        lengths = (self.offsets[indices + 1] - self.offsets[indices]).clip(
            0, max_length
        )
        return Words(
            self.letters[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def disguised(self, rng: np.random.Generator) -> "Words":
        """Perturb each word by inserting a letter at a random position or, for some longer words, deleting one."""
        lengths = np.diff(self.offsets)
        positions = self.offsets[:-1] + rng.integers(
            np.minimum(lengths - 1, 1), lengths
        )
        length_deltas = np.where(
            (lengths > 5) & (rng.random(len(lengths)) < 1 / 3), -1, 1
        )
        repeats = np.ones(len(self.letters), dtype=np.int64)
        repeats[positions] += length_deltas
        letters = np.repeat(self.letters, repeats)
        letters[lengths_to_offsets(repeats)[positions[length_deltas > 0]]] = rng.choice(
            self.letters, (length_deltas > 0).sum()
        )
        return Words(letters, lengths_to_offsets(lengths + length_deltas))


class Landmarks:
    """Landmark words that span the kernel feature subspace in which a model is fitted (the Nystroem method)."""

    def __init__(self, words: Words) -> None:
        self.words = words
        word_ids, features, weights = _subsequence_features(words)
        order = np.argsort(features, kind="stable")
        self._starts, self._counts = find_equal_runs(features[order])
        self._features = features[order][self._starts]
        self._owners = word_ids[order]
        self._weights = weights[order]

    def kernel(self, words: Words) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks. Pass at most a few thousand words."""
        word_ids, features, weights = _subsequence_features(words)
        feature_ids = lookup_indices(features, self._features)
        word_ids = word_ids[feature_ids >= 0]
        weights = weights[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        counts = self._counts[feature_ids]
        shape = (len(words), len(self.words))
        postings = concat_ranges(self._starts[feature_ids], counts)
        flat_indices = np.repeat(word_ids * shape[1], counts) + self._owners[postings]
        cosines = np.bincount(
            flat_indices,
            np.repeat(weights, counts) * self._weights[postings],
            minlength=shape[0] * shape[1],
        )
        return cosines.reshape(shape) ** KERNEL_DEGREE

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def expand(self, words: Words, coefficients: np.ndarray) -> np.ndarray:
        """Sum each word's kernel values weighted by ``coefficients``. Batching allows any number of ``words``."""
        values = np.zeros(len(words))
        for start in range(0, len(words), WORD_BATCH_SIZE):
            batch = np.arange(start, min(start + WORD_BATCH_SIZE, len(words)))
            values[batch] = self.kernel(words.take(batch)) @ coefficients
        return values


def _subsequence_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as sparse unit vectors of (word id, subsequence hash, weight). Word boundaries count as letters."""
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(lengths + 2)
    word_ids = lengths_to_segment_ids(lengths + 2)
    letters = np.full(offsets[-1], WORD_END, dtype=np.int64)
    letters[offsets[:-1]], letters[concat_ranges(offsets[:-1] + 1, lengths)] = (
        WORD_START,
        words.letters,
    )
    keys = []
    for gap in range(MAX_GAP + 1):
        first_positions = concat_ranges(offsets[:-1], np.maximum(lengths - gap, 0))
        outer_letters = (
            letters[first_positions] << 2 * LETTER_BITS
            | letters[first_positions + gap + 2]
        )
        base_keys = word_ids[first_positions] << FEATURE_BITS + GAP_BITS | gap
        for middle_offset in range(1, gap + 2):
            hashes = mix64(
                (
                    outer_letters
                    | letters[first_positions + middle_offset] << LETTER_BITS
                ).view(np.uint64)
            )
            keys.append(
                base_keys
                | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64) << GAP_BITS
            )
    sorted_keys = np.sort(np.concatenate(keys))
    starts, _ = find_equal_runs(sorted_keys >> GAP_BITS)
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_GAP + 1))[sorted_keys & (1 << GAP_BITS) - 1], starts
    )
    entries = sorted_keys[starts] >> GAP_BITS
    word_ids = entries >> FEATURE_BITS
    features = entries & (1 << FEATURE_BITS) - 1
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
