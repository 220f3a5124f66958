"""Word shingling and the Jaccard similarity threshold for comparing shingle sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from marketloom.llm.arrays import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    find_true_runs,
    hash_windows,
)
from marketloom.llm.batches import slice_by_size
from marketloom.llm.characters import FlatText

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their ``width``-word shingle sets have a Jaccard index of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and at most at 1."
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_met(self, overlap: Counts, union: Counts) -> Counts:
        """Return whether ``overlap / union`` meets the threshold, using exact integer arithmetic."""
        return overlap * self._ratio.denominator >= union * self._ratio.numerator

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of shingles that a set of this size must share with any similar set."""
        return -(-size * self._ratio.numerator // self._ratio.denominator)

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width``
        words yields a single shingle of all its words, and a text with no words yields none.
        """
        sizes = np.array([len(text) for text in texts])
        return [
            shingles
            for chunk in slice_by_size(sizes)
            for shingles in self._shingle_sets(texts[chunk])
        ]

    def _shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        flat = FlatText.of_bytes([text.encode().lower() for text in texts])
        starts, ends = find_true_runs(
            (flat.units != 0x20) & ((flat.units < 0x09) | (flat.units > 0x0D))
        )
        n_words = flat.count_per_text(starts)
        # Zero-pad each text so that a short one still fills a complete shingle.
        offsets = lengths_to_offsets(n_words + self.width - 1)
        word_hashes = np.zeros(offsets[-1], dtype=np.uint64)
        word_hashes[concat_ranges(offsets[:-1], n_words)] = hash_spans(
            flat.units, starts, ends
        )
        windows = hash_windows(word_hashes, self.width)
        n_windows = np.maximum(n_words - self.width + 1, n_words > 0)
        return [
            distinct(windows[start : start + n])
            for start, n in zip(offsets[:-1], n_windows, strict=True)
        ]
