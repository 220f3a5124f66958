"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

1. Documents with identical shingle sets are deduplicated to the one with the lowest id, their representative.
2. Representatives are partitioned into cells so that every similar pair shares at least one cell (``cells``).
3. Each cell is split into blocks of bounded size. Each block's count vectors are indexed in an R-tree (``rtree``).
4. Candidate pairs that pass the R-tree bound are verified against their full shingle sets (``tiles``).

No step introduces false negatives. Shingles are compared as 64-bit hashes.

A text that is null or has no words has an empty shingle set and matches nothing. Rows with a null id never match.
Rows that share an id are treated as one document, with the matches of all its texts. Texts are never truncated.
"""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm import cells, tiles
from marketloom.llm.batches import (
    Columns,
    add_text_kernel_columns,
    map_groups,
    map_texts,
)
from marketloom.llm.expressions import unique_column_name
from marketloom.llm.rtree import count_vector
from marketloom.llm.shingles import SimilarityConfig
from marketloom.operators.components import connected_components
from marketloom.operators.skew import broadcast_if_small, aggregate_for_skew_join
from marketloom.session import checkpoint_to_storage

BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 1_000_000


class JaccardJoin:
    """Similarity self-join of ``documents`` with integer ids. ``block_documents`` affects performance, not results."""

    def __init__(
        self,
        documents: DataFrame,
        likeness: SimilarityConfig | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_documents: int = BLOCK_DOCUMENTS,
    ) -> None:
        self._documents = documents
        self._id_col = id_col
        self._text_col = text_col
        self._likeness = likeness or SimilarityConfig()
        self._block_documents = block_documents
        self._rows = documents.select(
            F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
        )
        self._texts = self._rows.filter("id IS NOT NULL")

    def membership(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``representative_id``, the lowest id with the same shingle set."""
        column_mapping = {
            "id": self._id_col,
            "size": "n_shingles",
            "representative": "representative_id",
        }
        return self._profiles.select(*column_mapping).toDF(*column_mapping.values())

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as ``left_id``, the higher ``right_id`` and ``jaccard``.

        The number of pairs is quadratic in the size of a near-duplicate cluster. ``components`` avoids listing them.
        """
        members = self._members.withColumns(
            {"component": F.col("id"), "is_core": F.lit(False)}
        )
        matches = self._search(
            self._across_blocks(members),
            tiles.verified_pairs,
            "a long, b long, jaccard double",
        )
        return (
            matches.groupBy("a", "b")
            .agg(F.max("jaccard"))
            .toDF("left_id", "right_id", "jaccard")
        )

    def components(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the lowest id in its connected component."""
        labelled = _relabel_components(
            self._profiles.withColumn("component", F.col("id")), self._merges
        )
        return labelled.select("id", "size", "component").toDF(
            self._id_col, "n_shingles", "component_id"
        )

    def one_of_each(self) -> DataFrame:
        """Deduplicate the documents, keeping the lowest id in each component and preserving the input columns.

        If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
        """
        key_col = unique_column_name(self._documents, "_id")
        rank_col = unique_column_name(self._documents, "_rank")
        ids_to_drop = self._merges.select(F.col("node").alias(key_col))
        repeated_ids = (
            self._profiles.groupBy(F.col("id").alias(key_col))
            .count()
            .filter("count > 1")
            .select(key_col)
        )
        join_condition = F.col(self._id_col) == F.col(key_col)
        repeated_ids = broadcast_if_small(repeated_ids)
        retained = self._documents.join(
            broadcast_if_small(ids_to_drop), join_condition, "left_anti"
        )
        window = Window.partitionBy(self._id_col).orderBy(
            F.asc_nulls_last(self._text_col)
        )
        ranked = retained.join(repeated_ids, join_condition, "left_semi").withColumn(
            rank_col, F.row_number().over(window)
        )
        return retained.join(repeated_ids, join_condition, "left_anti").union(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )

    @cached_property
    def _common(self) -> cells.CommonShingles:
        return cells.CommonShingles.find(
            self._texts, self._likeness, min_holders=self._block_documents
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        kernel = partial(cells.profile, self._likeness, self._common)
        profiled = add_text_kernel_columns(
            self._rows, "text", kernel, cells.PROFILE_SCHEMA, cells.COUNTING_SLICE_BYTES
        )
        profiles = checkpoint_to_storage(profiled.drop("text"))
        min_ids = aggregate_for_skew_join(
            profiles, "digest", F.min("id").alias("lowest")
        )
        representative = F.when(
            (F.col("size") > 0) & F.col("id").isNotNull(), F.col("lowest")
        ).otherwise(F.col("id"))
        with_representative = profiles.join(min_ids, "digest").withColumn(
            "representative", representative
        )
        return checkpoint_to_storage(with_representative.drop("digest", "lowest"))

    @cached_property
    def _members(self) -> DataFrame:
        """Members of cells with more than one document, with the number of ``blocks`` each cell is split into."""
        n_shingles = self._profiles.agg(F.sum("size")).first()[0] or 0
        representatives = self._profiles.filter("id = representative AND size > 0")
        assignments = checkpoint_to_storage(
            cells.assign_prefix_cells(
                self._texts, representatives, self._likeness, self._common, n_shingles
            )
        )
        cell_sizes = aggregate_for_skew_join(
            assignments,
            "cell",
            F.count("*").alias("n"),
            self._blocks(F.lit(True)).alias("blocks"),
        )
        return checkpoint_to_storage(
            assignments.join(cell_sizes.filter("n > 1").drop("n"), "cell")
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The count vector and full shingle set of each document that shares a cell with another."""
        member_texts = self._texts.join(
            broadcast_if_small(self._members.select("id").distinct()), "id", "left_semi"
        )
        kernel = partial(_compute_vectors_and_shingles, self._likeness)
        return checkpoint_to_storage(
            map_texts(
                member_texts.distinct(),
                kernel,
                "id long, size long, counts binary, shingles binary",
            )
        )

    @cached_property
    def _merges(self) -> DataFrame:
        """The ``component`` of each ``node``, excluding the lowest id in each component.

        The first pass searches within blocks, which already connects most of a near-duplicate cluster. The second
        pass compares across blocks, but only for members left outside their cell's largest component.
        """
        members = self._members.withColumn("component", F.col("id"))
        duplicate_edges = self._profiles.filter("id != representative").select(
            "id", "representative"
        )
        first_pass = self._connect(
            self._search(_build_diagonal_tiles(members), tiles.verified_merges).union(
                duplicate_edges
            )
        )
        multi_block_members = members.filter("blocks > 1")
        if multi_block_members.isEmpty():
            return first_pass
        tiled = self._across_blocks(
            _mark_core_members(
                checkpoint_to_storage(
                    _relabel_components(multi_block_members, first_pass)
                )
            )
        )
        second_pass = self._connect(self._search(tiled, tiles.verified_merges))
        return checkpoint_to_storage(
            _relabel_components(first_pass, second_pass).unionByName(second_pass)
        )

    @staticmethod
    def _connect(edges: DataFrame) -> DataFrame:
        return connected_components(checkpoint_to_storage(edges))

    def _search(
        self, tiled: DataFrame, verify: Callable, schema: str = "a long, b long"
    ) -> DataFrame:
        """Prune each tile using count vectors, then join in full shingle sets to verify the remaining candidates."""
        points = tiled.select(
            "tile", "probes", "indexed", "id", "component", "reach", "earlier"
        )
        points = points.join(self._sets.drop("shingles"), "id")
        candidates = map_groups(
            points,
            "tile",
            partial(tiles.survivors, self._likeness),
            tiles.CANDIDATE_SCHEMA,
        )
        with_shingles = candidates.join(self._sets.select("id", "shingles"), "id")
        return map_groups(
            with_shingles, "tile", partial(verify, self._likeness), schema
        )

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a cell, skipping pairs in which both are core blocks."""
        is_core = F.col("is_core")
        block = F.col("block")
        other_block = F.col("other")
        block_counts = self._blocks(~is_core).alias("n_outer"), self._blocks(
            is_core
        ).alias("n_core")
        n_outer = F.col("n_outer")
        n_core = F.col("n_core")
        assigned = members.join(
            aggregate_for_skew_join(members, "cell", *block_counts).filter(n_outer > 0),
            "cell",
        )
        assigned = assigned.withColumn(
            "block",
            F.when(is_core, n_outer + _assign_block(n_core)).otherwise(
                _assign_block(n_outer)
            ),
        )
        n_other_blocks = F.when(is_core, n_outer).otherwise(n_outer + n_core)
        tile = F.xxhash64(
            "cell", F.least(block, other_block), F.greatest(block, other_block)
        )
        replicated = assigned.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        return replicated.withColumns(
            {
                "tile": tile,
                "probes": block <= other_block,
                "indexed": block >= other_block,
            }
        )

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by cell members matching ``condition``."""
        n_shingles = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self._block_documents,
                n_shingles / BLOCK_SHINGLES,
            )
        )


def _compute_vectors_and_shingles(
    likeness: SimilarityConfig, ids: np.ndarray, texts: list[str]
) -> Columns:
    shingle_sets = likeness.shingle_sets(texts)
    return (
        ids,
        [len(s) for s in shingle_sets],
        [count_vector(s) for s in shingle_sets],
        [s.tobytes() for s in shingle_sets],
    )


def _assign_block(n_blocks: Column, *salt: str) -> Column:
    return F.pmod(F.xxhash64("cell", "id", *salt), n_blocks)


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each block with itself. Multi-block cells are partitioned twice so blocks overlap."""
    replicated = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    tile = F.xxhash64("cell", "deal", _assign_block(F.col("blocks"), "deal"))
    return replicated.withColumns(
        {"tile": tile, "probes": F.lit(True), "indexed": F.lit(True)}
    )


def _mark_core_members(members: DataFrame) -> DataFrame:
    """Add an ``is_core`` flag for the members of each cell's largest component."""
    component_sizes = members.groupBy("cell", "component").count()
    cores = aggregate_for_skew_join(
        component_sizes,
        "cell",
        F.max(F.struct("count", "component"))["component"].alias("core"),
    )
    return checkpoint_to_storage(
        members.join(cores, "cell").withColumn(
            "is_core", F.col("component") == F.col("core")
        )
    )


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the one that it was merged into, if any."""
    joined = df.join(
        merges.select("node", "component").toDF("component", "merged"),
        "component",
        "left",
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
