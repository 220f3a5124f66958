"""An R-tree over count vectors that gives an upper bound on a set's overlap with every set in a subtree.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket. Within a bucket,
two sets overlap by at most the smaller count, so the sum of element-wise minima bounds their total overlap. The same
sum computed against the upper corner of a bounding box is a bound for every point in that box.
"""

import numpy as np

from marketloom.llm.arrays import concat_ranges
from marketloom.llm.shingles import SimilarityConfig

N_TOKEN_BUCKETS = 256
FANOUT = 8


def count_vector(tokens: np.ndarray) -> bytes:
    """Count the hashed ``tokens`` per bucket and serialize the counts using the smallest integer dtype that fits."""
    counts = np.bincount(
        (tokens % np.uint64(N_TOKEN_BUCKETS)).astype(np.intp), minlength=N_TOKEN_BUCKETS
    )
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def to_point_matrix(vectors: list[bytes]) -> np.ndarray:
    """Deserialize count vectors into a matrix with one row per vector."""
    return np.array(
        [
            np.frombuffer(vector, dtype=f"u{len(vector) // N_TOKEN_BUCKETS}")
            for vector in vectors
        ]
    )


class CountRTree:
    """A packed R-tree. Each node stores its bounding box's upper corner and the minimum set size in its subtree."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _packing_order(points, np.arange(len(points)))
        corners = points[self._order]
        min_sizes = corners.sum(axis=1, dtype=np.int64)
        self._levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            starts = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(
        self, queries: np.ndarray, config: SimilarityConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, point) index pairs whose similarity upper bound meets the threshold.

        All queries traverse the tree together, one level at a time.
        """
        sizes = queries.sum(axis=1, dtype=np.int64)
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        for corners, min_sizes in self._levels:
            n_children = np.minimum(len(corners) - node * FANOUT, FANOUT)
            query = np.repeat(query, n_children)
            node = concat_ranges(node * FANOUT, n_children)
            overlap = (
                np.minimum(queries[query], corners[node])
                .sum(axis=1, dtype=np.uint32)
                .astype(np.int64)
            )
            is_candidate = config.is_met(
                overlap, sizes[query] + np.maximum(min_sizes[node] - overlap, 0)
            )
            query = query[is_candidate]
            node = node[is_candidate]
        return query, self._order[node]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so nearby ones share a node, bisecting the highest-variance axis at subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split_axis = points[indices].var(axis=0, dtype=np.float32).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    middle = max(len(indices) // subtree_size // 2, 1) * subtree_size
    return np.concatenate(
        [
            _packing_order(points, indices[:middle]),
            _packing_order(points, indices[middle:]),
        ]
    )
