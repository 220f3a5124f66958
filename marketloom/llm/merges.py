"""Vectorised byte-pair encoding (BPE) merges for a batch of words stored in one flat symbol array."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from marketloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

NO_MERGE = np.iinfo(np.int32).max
# Each vectorised pass merges one pair per word, so the cost is quadratic in word length. Longer words use a heap.
LONG_WORD_THRESHOLD = 256


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted, bit-packed symbol ``pairs``, with the merged symbol and rank of each."""

    pairs: np.ndarray
    products: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ids: dict[str, int], scores: dict[str, float]) -> "MergeTable":
        """Build a rule for any two pieces that concatenate to a piece. Higher scores rank first; ties share a rank."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = [
            (
                ids[text[:split]] << 32 | ids[text[split:]],
                merged_id,
                rank_by_score[scores[text]],
            )
            for text, merged_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        ]
        sentinel = (np.iinfo(np.int64).max, 0, NO_MERGE)
        return cls(*np.array([*sorted(merges), sentinel], dtype=np.int64).T.copy())

    def merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until no mergeable pair remains, and return the new symbols and lengths.

        The pair with the lowest rank is merged first. Ties go to the leftmost pair.
        """
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > LONG_WORD_THRESHOLD
        merged = symbols.copy()
        new_lengths = lengths.copy()
        for word in np.flatnonzero(is_long):
            pieces = self._merge_by_queue(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            merged[offsets[word] : offsets[word] + len(pieces)], new_lengths[word] = (
                pieces,
                len(pieces),
            )

        active_words = np.flatnonzero(~is_long)
        symbols = symbols[np.repeat(~is_long, lengths)]
        lengths = lengths[active_words]
        rule_ids = self._entries(symbols, np.roll(symbols, -1))
        while len(active_words):
            bounds = lengths_to_offsets(lengths)
            rule_ids[bounds[1:] - 1] = -1
            best = np.minimum.reduceat(
                self.ranks[rule_ids] << 32 | np.arange(len(symbols)), bounds[:-1]
            )
            has_merge = best >> 32 != NO_MERGE
            keep_mask = has_merge[lengths_to_segment_ids(lengths)]
            finished = active_words[~has_merge]
            (
                merged[concat_ranges(offsets[finished], lengths[~has_merge])],
                new_lengths[finished],
            ) = (symbols[~keep_mask], lengths[~has_merge])

            left = best[has_merge] & 0xFFFFFFFF
            symbols[left], keep_mask[left + 1] = self.products[rule_ids[left]], False
            active_words = active_words[has_merge]
            lengths = lengths[has_merge] - 1
            symbols = symbols[keep_mask]
            rule_ids = rule_ids[keep_mask]
            left += lengths_to_offsets(lengths)[:-1] - bounds[:-1][has_merge]
            changed = np.concatenate([left - 1, left])
            rule_ids[changed] = self._entries(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return merged[concat_ranges(offsets[:-1], new_lengths)], new_lengths

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or -1 (the sentinel entry) if it has no merge rule."""
        keys = left << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, indices, -1)

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        rules = zip(self.ranks.tolist(), self.products.tolist(), strict=True)
        return dict(zip(self.pairs.tolist(), rules, strict=True))

    def _merge_by_queue(self, symbols: list[int | None]) -> list[int]:
        """Merge one long word in O(n log n) using a priority queue, in the same order as the vectorised path."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(left: int) -> tuple[int, int] | None:
            if left < 0 or symbols[left] is None or next_pos[left] == len(symbols):
                return None
            return self._by_pair.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if merge := lookup_merge(left):
                heapq.heappush(heap, (merge[0], left, merge[1]))

        for position in range(len(symbols)):
            push_candidate(position)
        while heap:
            rank, left, merged_id = heapq.heappop(heap)
            if lookup_merge(left) == (rank, merged_id):
                right = next_pos[left]
                symbols[left], symbols[right] = merged_id, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]
