"""Assigns documents to cells (candidate blocks) so that every pair of similar documents shares at least one cell.

A single tree over the whole corpus would be searched almost in full for every document, so the corpus is first
partitioned with the prefix filter of Chaudhuri et al. (2006), which has no false negatives: with all shingles ordered
from rare to common, two similar sets share a shingle that is followed by enough others to reach the required overlap.
A document with enough unique shingles is therefore assigned to no cell, whatever boilerplate it contains.

Any shingles that are adjacent in this order may share a cell. Here they are grouped by level (the floor of log2 of the
document frequency) and by minimum and maximum document id. Such shingles nearly always come from one passage, so
near-duplicates share a few cells rather than one per shingle.

Counting costs one row per shared shingle, so the filter is first applied to each set's lead: its first shingles in hash
order, with common shingles last. A lead omits at most seven eighths of the overlap that its set requires. All sets use
the same order, so the leads of two similar sets share at least an eighth of their overlap, and no pair is missed.
Leads prune fewer documents than full sets do, so documents that land in dense cells, or in many cells, are reassigned
among themselves in a second pass that uses their full shingle sets.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_indices,
    concat_ranges,
)
from marketloom.llm.batches import Columns, to_list_array, map_texts
from marketloom.llm.shingles import SimilarityConfig
from marketloom.operators.skew import broadcast_if_small
from marketloom.session import checkpoint_to_storage

PROFILE_SCHEMA = "size long, digest binary, common array<struct<cell:long,weight:long>>, tail long, common_in_lead long"
REPEATED_SHINGLES_SCHEMA = "shingle long, holders long, lowest long, highest long"
COMMON_LEVEL = 64
COUNTING_SLICE_BYTES = 1 << 21
SHINGLES_PER_BUCKET, BUCKETS_PER_TASK = 400_000, 6
MAX_COMMON_SHINGLES = 100_000
EARLIER_CELLS = 8
LEAD_PARTS = 8
# From this level up, a cell's shingles occur in at least 16 documents.
DENSE_CELL_LEVEL = 4


@dataclass(frozen=True)
class CommonShingles:
    """The most frequent shingles (hot keys) of a corpus and their cells, numbered from 1 by increasing frequency.

    They sort last and are never shuffled. The choice of shingles affects performance only, not the result.
    """

    shingles: np.ndarray
    cells: np.ndarray

    @classmethod
    def find(
        cls, texts: DataFrame, likeness: SimilarityConfig, min_holders: int
    ) -> "CommonShingles":
        """Count shingles that repeat within slices of ``texts`` and keep a bounded number of the most frequent."""
        slice_counts = map_texts(
            texts,
            partial(_count_repeated_shingles, likeness),
            REPEATED_SHINGLES_SCHEMA,
            COUNTING_SLICE_BYTES,
        )
        cell_columns = _level_and_cell_columns(
            F.sum("holders"), F.min("lowest"), F.max("highest")
        )
        totals = slice_counts.groupBy("shingle").agg(
            F.sum("holders").alias("holders"), *cell_columns
        )
        top = (
            totals.filter(F.col("holders") >= min_holders)
            .orderBy(F.desc("holders"))
            .limit(MAX_COMMON_SHINGLES)
        )
        top_rows = np.array(
            top.select("shingle", "level", "cell").collect(), dtype=np.int64
        ).reshape(-1, 3)
        cells, cell_indices, n_shingles = np.unique(
            top_rows[:, 1:], axis=0, return_inverse=True, return_counts=True
        )
        # Within a level, rank the cell with the most shingles first because it fills a prefix soonest.
        cell_ranks = np.lexsort((-n_shingles, cells[:, 0])).argsort() + 1
        return cls(top_rows[:, 0].astype(np.uint64), cell_ranks[cell_indices])

    def cells_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the cell of each shingle, or 0 if the shingle is not common."""
        return np.append(self.cells, 0)[lookup_indices(shingles, self.shingles)]


def profile(
    likeness: SimilarityConfig, common: CommonShingles, texts: list[str]
) -> Columns:
    """Return the ``size`` and ``digest`` of each text's shingle set, and a summary of its common shingles.

    ``common`` lists the common cells within the prefix with their shingle counts, and ``tail`` counts the shingles in
    the remaining common cells. ``common_in_lead`` is the number of common shingles in the lead.
    """
    shingle_sets = likeness.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    prefix_cells, tails, n_rare = [], [], []
    for cells in np.split(
        common.cells_of(np.concatenate(shingle_sets)), lengths_to_offsets(sizes)[1:-1]
    ):
        sorted_cells = np.sort(cells[cells > 0])
        starts, weights = find_equal_runs(sorted_cells)
        in_prefix = likeness.is_met(len(sorted_cells) - starts, len(cells))
        prefix_cells.append(
            list(zip(sorted_cells[starts[in_prefix]], weights[in_prefix], strict=True))
        )
        tails.append(weights[~in_prefix].sum())
        n_rare.append(len(cells) - len(sorted_cells))
    common_in_lead = np.maximum(_lead_size(likeness, sizes, LEAD_PARTS) - n_rare, 0)
    return (
        sizes,
        [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
        prefix_cells,
        tails,
        common_in_lead,
    )


def assign_prefix_cells(
    texts: DataFrame,
    profiles: DataFrame,
    likeness: SimilarityConfig,
    common: CommonShingles,
    n_shingles: int,
) -> DataFrame:
    """Assign each document in ``profiles`` to its cells. ``n_shingles`` is the total shingle count of ``texts``.

    Returns ``cell``, ``id``, ``size``, ``reach`` (an upper bound on the overlap with a similar document whose first
    shared cell is this one) and ``earlier`` (a few of the document's preceding cells).
    """
    lead_cells = checkpoint_to_storage(
        _assign_lead_cells(texts, profiles, likeness, common, n_shingles)
    )
    # The second pass covers pairs of ``is_crowded`` documents, so a cell is needed only if it has an unflagged member.
    is_needed = F.bool_or(~F.col("is_crowded")).over(Window.partitionBy("cell"))
    sparse_cells = lead_cells.filter(F.col("level") < DENSE_CELL_LEVEL).withColumn(
        "is_needed", is_needed
    )
    assignments = sparse_cells.filter("is_needed").drop("is_needed", "is_crowded")
    second_pass_ids = broadcast_if_small(
        lead_cells.filter("is_crowded").select("id").distinct()
    )
    texts = texts.join(second_pass_ids, "id", "left_semi")
    profiles = profiles.join(second_pass_ids, "id", "left_semi")
    if n_shingles := profiles.agg(F.sum("size")).first()[0]:
        assignments = assignments.unionByName(
            _assign_full_set_cells(texts, profiles, likeness, common, n_shingles)
        )
    return assignments.drop("level", "from_crowds")


def _assign_lead_cells(
    texts: DataFrame,
    profiles: DataFrame,
    likeness: SimilarityConfig,
    common: CommonShingles,
    n_shingles: int,
) -> DataFrame:
    """Assign documents to cells using only their leads, treating all common shingles as one cell.

    ``is_crowded`` flags documents that are in many cells or get at least half their required overlap from dense cells.
    """
    rare_cells = _find_shared_rare_shingles(
        texts, likeness, common, n_shingles, LEAD_PARTS
    )
    common_cells = profiles.select(
        "id", F.lit(COMMON_LEVEL), F.lit(0), "common_in_lead"
    ).toDF(*rare_cells.columns)
    cell_weights = rare_cells.unionByName(common_cells.filter("weight > 0"))
    assignments = _apply_prefix_filter(
        cell_weights, profiles.withColumn("tail", F.lit(0)), likeness, LEAD_PARTS
    )
    has_many_cells = F.count("*").over(Window.partitionBy("id")) > EARLIER_CELLS
    return assignments.withColumn(
        "is_crowded",
        has_many_cells | likeness.is_met(2 * F.col("from_crowds"), F.col("size")),
    )


def _assign_full_set_cells(
    texts: DataFrame,
    profiles: DataFrame,
    likeness: SimilarityConfig,
    common: CommonShingles,
    n_shingles: int,
) -> DataFrame:
    rare_cells = _find_shared_rare_shingles(
        texts, likeness, common, n_shingles, parts=1
    )
    common_cells = profiles.select(
        "id", F.inline("common"), F.lit(COMMON_LEVEL).alias("level")
    )
    return _apply_prefix_filter(
        rare_cells.unionByName(common_cells), profiles, likeness, parts=1
    )


def _apply_prefix_filter(
    cell_weights: DataFrame, profiles: DataFrame, likeness: SimilarityConfig, parts: int
) -> DataFrame:
    """Keep the cells at which a document has enough shingles remaining for ``1 / parts`` of its required overlap."""
    sort_keys = ["level", "cell"]
    cell_weights = (
        cell_weights.repartition("id")
        .groupBy("id", *sort_keys)
        .agg(F.sum("weight").alias("weight"))
    )
    documents = profiles.groupBy("id").agg(
        F.min("size").alias("size"), F.max("tail").alias("tail")
    )
    descending_window = Window.partitionBy("id").orderBy(*map(F.desc, sort_keys))
    suffix_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    overlap_bound = F.col("tail") + F.sum("weight").over(suffix_window)
    dense_weight = F.sum(
        F.when(F.col("level") >= DENSE_CELL_LEVEL, F.col("weight")).otherwise(0)
    ).over(suffix_window)
    prefixes = cell_weights.join(documents, "id").withColumns(
        {"reach": overlap_bound * parts, "from_crowds": dense_weight * parts}
    )
    earlier_cells = F.collect_list("cell").over(
        descending_window.rowsBetween(1, EARLIER_CELLS)
    )
    in_prefix = likeness.is_met(F.col("reach"), F.col("size"))
    return prefixes.filter(in_prefix).select(
        *sort_keys, "id", "size", "reach", "from_crowds", earlier_cells.alias("earlier")
    )


def _find_shared_rare_shingles(
    texts: DataFrame,
    likeness: SimilarityConfig,
    common: CommonShingles,
    n_shingles: int,
    parts: int,
) -> DataFrame:
    """Count the rare shingles that the leads share, using enough hash buckets to keep each bucket small.

    Identical posting lists are aggregated before being exploded to documents, because near-duplicates have the same
    list for most of their shingles. This is done across buckets, as a list seldom repeats within one bucket of a large
    corpus.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = _lead_size(likeness, n_shingles, parts) // SHINGLES_PER_BUCKET + n_cores
    pack_buckets = partial(_pack_shingle_buckets, likeness, common, parts, n_buckets)
    packs = map_texts(
        texts,
        pack_buckets,
        "bucket int, keys array<int>, ids array<long>",
        COUNTING_SLICE_BYTES,
    )
    partitioned = packs.repartitionById(
        max(n_buckets // BUCKETS_PER_TASK, n_cores), "bucket"
    )
    posting_lists = partitioned.groupBy("bucket").applyInArrow(
        _build_posting_lists, "ids array<long>"
    )
    totals = posting_lists.groupBy(F.sort_array("ids").alias("ids")).agg(
        F.count("*").alias("weight")
    )
    with_cells = totals.select(
        "*",
        *_level_and_cell_columns(F.size("ids"), F.array_min("ids"), F.array_max("ids")),
    )
    # Lead cells and full-set cells are ordered differently, so their ids must not collide.
    cell = F.xxhash64("cell", F.lit(parts)).alias("cell")
    return with_cells.select(F.explode("ids").alias("id"), "level", cell, "weight")


def _lead_size(
    likeness: SimilarityConfig, size: np.ndarray | int, parts: int
) -> np.ndarray | int:
    """Return how many leading shingles cover ``1 / parts`` of any qualifying overlap (all of them if ``parts=1``)."""
    return size - likeness.least_overlap(size) * (parts - 1) // parts


def _level_and_cell_columns(
    doc_frequency: Column, min_id: Column, max_id: Column
) -> tuple[Column, Column]:
    level = F.floor(F.log2(doc_frequency))
    return level.alias("level"), F.xxhash64(level, min_id, max_id).alias("cell")


def _flatten_shingles(
    likeness: SimilarityConfig, ids: np.ndarray, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets = likeness.shingle_sets(texts)
    return np.concatenate(shingle_sets), np.repeat(
        ids, [len(shingles) for shingles in shingle_sets]
    )


def _count_repeated_shingles(
    likeness: SimilarityConfig, ids: np.ndarray, texts: list[str]
) -> Columns:
    """Return the shingles found in at least three texts, with their document count and minimum and maximum id."""
    shingles, ids = _flatten_shingles(likeness, ids, texts)
    sorted_shingles = np.sort(shingles)
    is_repeated = (
        lookup_indices(
            shingles, sorted_shingles[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
        )
        >= 0
    )
    postings = pa.table(
        {"shingle": shingles[is_repeated].view(np.int64), "id": ids[is_repeated]}
    )
    totals = postings.group_by("shingle", use_threads=False).aggregate(
        [("id", "count"), ("id", "min"), ("id", "max")]
    )
    return [
        totals[name].to_numpy() for name in ("shingle", "id_count", "id_min", "id_max")
    ]


def _pack_shingle_buckets(
    likeness: SimilarityConfig,
    common: CommonShingles,
    parts: int,
    n_buckets: int,
    ids: np.ndarray,
    texts: list[str],
) -> Columns:
    """Pack the rare shingles of the leads into one row per bucket.

    Within a bucket, a shingle is keyed by the low 32 bits of its hash. A collision only adds a candidate.
    """
    shingle_sets = likeness.shingle_sets(texts)
    shingles = np.concatenate(shingle_sets)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    is_rare = common.cells_of(shingles) == 0
    n_rare = np.bincount(
        lengths_to_segment_ids(sizes)[is_rare], minlength=len(shingle_sets)
    )
    n_leading = np.minimum(n_rare, _lead_size(likeness, sizes, parts))
    shingles = shingles[is_rare][
        concat_ranges(lengths_to_offsets(n_rare)[:-1], n_leading)
    ]
    ids = np.repeat(ids, n_leading)
    buckets = ((shingles >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts, lengths = find_equal_runs(buckets[order])
    keys = shingles.astype(np.int32)[order]
    return (
        buckets[order[starts]],
        to_list_array(keys, lengths),
        to_list_array(ids[order], lengths),
    )


def _build_posting_lists(packs: pa.Table) -> pa.Table:
    """Return the posting list (``ids``) of each shingle key that occurs more than once in the bucket."""
    keys, ids = (pc.list_flatten(packs[name]).to_numpy() for name in ("keys", "ids"))
    indexed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    _, doc_counts = find_equal_runs(indexed_keys >> 32)
    ids = ids[indexed_keys[np.repeat(doc_counts > 1, doc_counts)] & 0xFFFFFFFF]
    doc_counts = doc_counts[doc_counts > 1]
    return pa.table({"ids": to_list_array(ids, doc_counts)})
