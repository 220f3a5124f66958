"""Per-tile steps of a similarity join. A tile compares a bounded block of a cell's documents with another or itself."""

from collections.abc import Iterator

import numpy as np

from marketloom.llm.arrays import lengths_to_offsets, concat_ranges
from marketloom.llm.cells import EARLIER_CELLS
from marketloom.llm.rtree import CountRTree, to_point_matrix
from marketloom.llm.shingles import SimilarityConfig

CANDIDATE_SCHEMA = "tile long, id long, component long, partners array<long>"
QUERY_BATCH_SIZE = 32


def survivors(likeness: SimilarityConfig, members: list) -> Iterator[tuple]:
    """Find candidate pairs by building an R-tree of the ``indexed`` members and querying it with the ``probes``.

    Yields every member of a candidate pair, with the partners to verify it against.
    Skips pairs in the same ``component`` and pairs that already shared an earlier cell.
    """
    ids, components, sizes, max_overlaps, is_probe, is_indexed = (
        np.array([getattr(member, field) for member in members])
        for field in ("id", "component", "size", "reach", "probes", "indexed")
    )
    points = to_point_matrix([member.counts for member in members])
    earlier_cells = _encode_earlier_cells(members)
    indexed_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(is_probe)
    on_both_sides = is_probe & is_indexed
    tree = CountRTree(points[indexed_rows])
    is_candidate = np.zeros((len(members), len(members)), dtype=bool)
    for start in range(0, len(probe_rows), QUERY_BATCH_SIZE):
        batch = probe_rows[start : start + QUERY_BATCH_SIZE]
        query_indices, point_indices = tree.search(points[batch], likeness)
        a = batch[query_indices]
        b = indexed_rows[point_indices]
        # If this is the first cell that two similar sets share, the smaller ``reach`` is an upper bound on their overlap.
        overlap = np.minimum(max_overlaps[a], max_overlaps[b])
        is_eligible = (components[a] != components[b]) & likeness.is_met(
            overlap, sizes[a] + sizes[b] - overlap
        )
        is_eligible &= (a < b) | ~(on_both_sides[a] & on_both_sides[b])
        a, b = a[is_eligible], b[is_eligible]
        is_candidate[a, b] = ~(
            earlier_cells[a, :, None] == earlier_cells[b, None, :]
        ).any(axis=(1, 2))
    for row in np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1)):
        yield members[row].tile, ids[row], components[row], ids[is_candidate[row]]


def verified_pairs(likeness: SimilarityConfig, members: list) -> Iterator[tuple]:
    """Yield the lower id, higher id and Jaccard index of each candidate pair that meets the similarity threshold."""
    sets = _ShingleSets(members)
    for row, partners in sets.partners():
        overlap, union = sets.compare(row, partners)
        is_similar = likeness.is_met(overlap, union)
        for partner, jaccard in zip(
            partners[is_similar], (overlap / union)[is_similar], strict=True
        ):
            yield *sorted((sets.ids[row], sets.ids[partner])), jaccard


def verified_merges(likeness: SimilarityConfig, members: list) -> Iterator[tuple]:
    """Yield each component that the tile's verified pairs connect to lower ones, with the lowest connected id.

    Pairs that are already connected skip verification. The output has fewer rows than the tile has members.
    """
    sets = _ShingleSets(members)
    roots = sets.components.copy()
    for row, partners in sets.partners():
        partners = partners[roots[partners] != roots[row]]
        if len(partners):
            connected_roots = roots[
                [row, *partners[likeness.is_met(*sets.compare(row, partners))]]
            ]
            roots[np.isin(roots, connected_roots)] = connected_roots.min()
    is_merged = roots != sets.components
    yield from sorted(
        set(zip(sets.components[is_merged], roots[is_merged], strict=True))
    )


class _ShingleSets:
    """The full shingle sets of a tile's candidate members, sorted by id."""

    def __init__(self, members: list) -> None:
        self._members = sorted(members, key=lambda member: member.id)
        self._sets = [
            np.frombuffer(member.shingles, dtype=np.uint64) for member in self._members
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self.ids = np.array([member.id for member in self._members])
        self.components = np.array([member.component for member in self._members])

    def partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index of each member that has partners, with the partners' row indices."""
        for row, member in enumerate(self._members):
            if member.partners:
                partner_ids = np.array(member.partners)
                starts = np.searchsorted(self.ids, partner_ids)
                yield row, concat_ranges(
                    starts,
                    np.searchsorted(self.ids, partner_ids, side="right") - starts,
                )

    def compare(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact intersection and union sizes of the set at ``row`` with each set at ``other_rows``."""
        shingles = self._sets[row]
        other_shingles = np.concatenate([self._sets[other] for other in other_rows])
        is_shared = (
            shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
            == other_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[other_rows])[:-1], dtype=np.int64
        )
        return overlap, len(shingles) + self._sizes[other_rows] - overlap


def _encode_earlier_cells(members: list) -> np.ndarray:
    """Encode the members' earlier cells as dense integer codes, padding each row with its own unique sentinel."""
    cell_codes: dict[int, int] = {}
    rows = [
        [cell_codes.setdefault(cell, len(cell_codes)) for cell in member.earlier]
        for member in members
    ]
    return np.array(
        [row + [-1 - i] * (EARLIER_CELLS - len(row)) for i, row in enumerate(rows)],
        dtype=np.int32,
    )
