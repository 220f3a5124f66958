"""A BM25 inverted index that uses block-max WAND to retrieve every document scoring at or above a threshold.

The algorithm follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with blocks
aligned on document ids as in Dimopoulos et al. (2013). Traversal is vectorized across many queries.

A document's score is its BM25 score for the query's distinct terms, normalized by its score for its own terms. A
single threshold between 0 and 1 therefore works for both short and long documents.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from marketloom.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

K1, B = 1.2, 0.75
BLOCK_SIZE = 8
# Block maxima are quantized to one byte each, rounding up.
QUANTIZATION_LEVELS = 255
MAX_BOUND_CELLS, MAX_PROBES = 1 << 18, 4096


class Bm25Index:
    """Inverted index over documents, each a non-empty array of word hashes. A term is an index into ``vocabulary``."""

    def __init__(self, documents: Sequence[np.ndarray]) -> None:
        doc_lengths = np.array([len(doc) for doc in documents])
        self.vocabulary, terms = np.unique(
            np.concatenate(documents), return_inverse=True
        )
        postings, term_freq = np.unique(
            terms << 32 | lengths_to_segment_ids(doc_lengths), return_counts=True
        )
        term_ids = postings >> 32
        doc_ids = postings & 0xFFFFFFFF
        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((len(documents) - doc_freq + 0.5) / (doc_freq + 0.5))
        weight = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * doc_lengths[doc_ids] / doc_lengths.mean()))
        )
        impact = weight / np.bincount(doc_ids, weight)[doc_ids]

        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self._impacts = np.append(impact, 0)
        self._block_maxima = np.zeros(
            (len(self.vocabulary), -(-len(documents) // BLOCK_SIZE)), dtype=np.uint8
        )
        np.maximum.at(
            self._block_maxima,
            (term_ids, doc_ids // BLOCK_SIZE),
            np.ceil(impact * QUANTIZATION_LEVELS).astype(np.uint8),
        )

    def retrieve(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query ids, document ids and scores for all matches scoring at least ``threshold``.

        ``query_ids`` and ``terms`` are parallel arrays listing the distinct terms of each query, ordered by query.
        """
        starts, n_terms = find_equal_runs(query_ids)
        for candidates, blocks in self._live_blocks(terms, starts, n_terms, threshold):
            probe_terms = terms[concat_ranges(starts[candidates], n_terms[candidates])]
            for probes, doc_ids, scores in self._walk(
                lengths_to_segment_ids(n_terms[candidates]),
                probe_terms,
                blocks,
                threshold,
            ):
                yield query_ids[starts[candidates[probes]]], doc_ids, scores

    def _live_blocks(
        self,
        terms: np.ndarray,
        starts: np.ndarray,
        n_terms: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, block) pairs whose summed block maxima reach the threshold.

        All other pairs are pruned without reading their postings.
        """
        length_order = np.argsort(n_terms, kind="stable")
        batch_size = max(MAX_BOUND_CELLS // self._block_maxima.shape[1], 1)
        for batch_start in range(0, len(length_order), batch_size):
            batch = length_order[batch_start : batch_start + batch_size]
            upper_bounds = np.zeros(
                (len(batch), self._block_maxima.shape[1]), dtype=np.uint32
            )
            for term_pos, first_active in enumerate(
                np.searchsorted(
                    n_terms[batch], np.arange(n_terms[batch[-1]]), side="right"
                )
            ):
                upper_bounds[first_active:] += self._block_maxima.take(
                    terms[starts[batch[first_active:]] + term_pos], axis=0
                )
            candidates, blocks = np.nonzero(
                upper_bounds >= threshold * QUANTIZATION_LEVELS
            )
            for start in range(0, len(candidates), MAX_PROBES):
                yield batch[candidates[start : start + MAX_PROBES]], blocks[
                    start : start + MAX_PROBES
                ]

    def _walk(
        self,
        probes: np.ndarray,
        terms: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND for each probe, a (query, block) pair, with one cursor per query term.

        The pivot is the first document where the summed maxima of the cursors at or before it reach the threshold. No
        earlier document can qualify, so the cursors skip ahead and only the pivot is scored.
        """
        maxima = self._block_maxima[terms, blocks[probes]]
        probes = probes[maxima > 0]
        terms = terms[maxima > 0]
        maxima = maxima[maxima > 0]
        base_keys = terms << 32 | blocks[probes] * BLOCK_SIZE
        cursors = np.searchsorted(self._postings, base_keys)
        while len(probes):
            doc_offsets = np.minimum(self._postings[cursors] - base_keys, BLOCK_SIZE)
            upper_bounds = np.bincount(
                probes * (BLOCK_SIZE + 1) + doc_offsets,
                maxima,
                minlength=len(blocks) * (BLOCK_SIZE + 1),
            )
            pivots = (
                upper_bounds.reshape(-1, BLOCK_SIZE + 1).cumsum(axis=1)
                < threshold * QUANTIZATION_LEVELS
            ).sum(axis=1)
            is_active = (pivots[probes] < BLOCK_SIZE) & (doc_offsets < BLOCK_SIZE)
            probes = probes[is_active]
            base_keys = base_keys[is_active]
            maxima = maxima[is_active]
            cursors = np.searchsorted(self._postings, base_keys + pivots[probes])
            on_pivot = self._postings[cursors] == base_keys + pivots[probes]
            scores = np.bincount(
                probes, self._impacts[cursors] * on_pivot, minlength=len(blocks)
            )
            matches = np.flatnonzero(scores >= threshold - 1e-9)
            yield matches, blocks[matches] * BLOCK_SIZE + pivots[matches], scores[
                matches
            ]
            cursors += on_pivot


def split_evenly(words: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Split ``words`` into the fewest roughly equal chunks of at most ``max_length`` words each."""
    return np.array_split(words, -(-len(words) // max_length)) if len(words) else []


def passage_bounds(
    n_words: np.ndarray, length: int, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and length of the overlapping passages covering texts of ``n_words`` words each."""
    stride = length - overlap
    n_passages = np.maximum(-(-(n_words - overlap) // stride), n_words > 0)
    text_indices = lengths_to_segment_ids(n_passages)
    starts = concat_ranges(np.zeros_like(n_passages), n_passages) * stride
    return (
        text_indices,
        lengths_to_offsets(n_words)[text_indices] + starts,
        np.minimum(n_words[text_indices] - starts, length),
    )
