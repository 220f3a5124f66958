"""Find highly correlated pairs among many vectors, shuffling compact sketches instead of the full vectors.

``correlated_pairs`` is approximate, with a configurable false-negative rate. It uses random-projection
locality-sensitive hashing, or LSH (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002),
and its cost is far below quadratic.

``correlated_groups`` is exact. It quantizes each vector to int8 and keeps the norm of the quantization error, which
gives lower and upper bounds on every correlation. In hundreds of dimensions no exact partitioning separates unrelated
vectors, so its compute cost is quadratic: a blocked matrix product of the sketches, spread evenly over tasks.

Both join the full vectors only to candidate pairs that need exact verification. ``vectors`` has a bigint ``id`` and
a ``vector`` of doubles; all vectors must have the same dimension and none may be constant.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.components import connected_components
from marketloom.operators.skew import salted_fan_out_join
from marketloom.session import checkpoint_to_storage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGN_WORDS, SIGN_BITS = 8, 512
PROJECTION_SEED = 0
BUCKET_CHUNK_ROWS = 2048
TILE_ROWS, ROWS_AT_ONCE = 32_768, 64
QUANTIZATION_LEVELS = 127
# Per-dimension upper bound on the float32 rounding error in a dot product of unit vectors.
FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` hashes of ``bits`` sign bits each, and a maximum Hamming distance of ``max_flips``."""

    bits: int
    bands: int
    max_flips: int


def choose_banding(vector_count: int, threshold: float, miss_rate: float) -> Banding:
    """Choose LSH parameters for buckets of a few hundred rows and a false-negative rate of at most ``miss_rate``."""
    bits = 8 + round(math.log2(1 + vector_count / 2**16))
    flip_prob = math.acos(threshold) / math.pi
    distances = np.arange(SIGN_BITS + 1)
    pmf = np.array(
        [
            math.comb(SIGN_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SIGN_BITS - n)
            for n in distances.tolist()
        ]
    )
    tail_prob = np.cumsum(pmf[::-1])[::-1] - pmf
    max_flips = int(np.argmax(tail_prob <= miss_rate / 2))
    band_miss_prob = 1 - (1 - distances / SIGN_BITS) ** bits
    bands = next(
        n
        for n in count(1)
        if (pmf * band_miss_prob**n)[: max_flips + 1].sum() <= miss_rate / 2
    )
    return Banding(bits, bands, max_flips)


def correlated_pairs(
    vectors: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` whose Pearson ``correlation`` is at least ``threshold``.

    ``miss_rate`` bounds the false-negative probability for each pair. Skewed buckets are salted across tasks.
    """
    _validate_fractions(threshold=threshold, miss_rate=miss_rate)
    signatures = checkpoint_to_storage(
        vectors.mapInArrow(
            _add_sign_bits, "id bigint, unit array<double>, signs array<bigint>"
        )
    )
    banding = choose_banding(signatures.count(), threshold, miss_rate)
    masks = F.from_json(F.lit(str(_band_masks(banding))), "array<array<bigint>>")
    band_keys = F.transform(
        masks, lambda mask: F.zip_with("signs", mask, lambda a, b: a.bitwiseAND(b))
    )
    buckets = F.explode(
        F.transform(band_keys, lambda key, band: F.xxhash64(band, key))
    ).alias("bucket")
    join_sides = [
        signatures.select(buckets, "id", "signs").toDF("bucket", f"id_{side}", side)
        for side in "ab"
    ]
    hamming_expr = " + ".join(
        f"bit_count(a[{word}] ^ b[{word}])" for word in range(SIGN_WORDS)
    )
    candidates = salted_fan_out_join(*join_sides, "bucket", BUCKET_CHUNK_ROWS).filter(
        f"id_a < id_b AND {hamming_expr} <= {banding.max_flips}"
    )
    return _verify_pairs(
        candidates.select("id_a", "id_b").distinct(),
        signatures.select("id", "unit"),
        threshold,
    )


def correlated_groups(
    vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each ``id`` with its ``link_count`` of correlated pairs and its connected component's ``group_id``.

    ``group_id`` is the lowest id in the component. Identical vectors are deduplicated before comparison. For pairs
    confirmed by the bounds alone, a task emits one row per linked vector, so a large cluster of similar vectors
    does not produce a quadratic number of rows.
    """
    _validate_fractions(threshold=threshold)
    vectors = checkpoint_to_storage(vectors)
    deduped = vectors.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    sketch_ddl = "unit array<double>, levels binary, step double, error double"
    deduped = checkpoint_to_storage(
        deduped.mapInArrow(_quantize_vectors, f"{deduped.schema.toDDL()}, {sketch_ddl}")
    )
    tile_results = checkpoint_to_storage(
        _compute_tiled_bounds(deduped.drop("vector", "unit"), threshold, tile_rows)
    )

    candidates = tile_results.filter("links IS NULL").selectExpr(
        "id AS id_a", "other AS id_b"
    )
    verified = _verify_pairs(
        candidates, deduped.select("id", "unit", "copies"), threshold
    )
    symmetric_edges = verified.selectExpr(
        "stack(2, id_a, id_b, copies_b, id_b, id_a, copies_a) AS (id, other, links)"
    )
    edges = checkpoint_to_storage(tile_results.dropna().unionByName(symmetric_edges))
    components = connected_components(edges.select("id", "other")).toDF(
        "id", "component"
    )
    groups = (
        deduped.join(components, "id", "left")
        .join(edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .selectExpr(
            "vector",
            "coalesce(component, id) AS group_id",
            "zeroifnull(links) + copies - 1 AS link_count",
        )
    )
    return vectors.join(groups, "vector").select("id", "group_id", "link_count")


def _validate_fractions(**values: float) -> None:
    for name, value in values.items():
        if not 0 < value < 1:
            raise ValueError(f"{name} must lie strictly between 0 and 1.")


def _verify_pairs(
    pairs: DataFrame, unit_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``pairs`` that meet the threshold, with their exact correlation and each side's extra columns."""
    for side in "ab":
        pairs = pairs.join(
            unit_vectors.toDF(*[f"{name}_{side}" for name in unit_vectors.columns]),
            f"id_{side}",
        )
    dot_expr = "aggregate(zip_with(unit_a, unit_b, (a, b) -> a * b), 0D, (total, product) -> total + product)"
    extra_columns = [
        name for name in pairs.columns if not name.startswith(("id_", "unit_"))
    ]
    scored_pairs = pairs.selectExpr(
        "id_a", "id_b", *extra_columns, f"least({dot_expr}, 1D) AS correlation"
    )
    return scored_pairs.filter(F.col("correlation") >= threshold)


def _add_sign_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit = _standardise_vectors(batch["vector"])
        hyperplanes = np.random.default_rng(PROJECTION_SEED).standard_normal(
            (unit.shape[1], SIGN_BITS)
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "unit": _to_list_array(unit),
                "signs": _to_list_array(_pack_bits(unit @ hyperplanes > 0)),
            }
        )


def _band_masks(banding: Banding) -> list[list[int]]:
    bit_positions = np.random.default_rng(PROJECTION_SEED).integers(
        SIGN_BITS, size=(banding.bands, banding.bits, 1)
    )
    return _pack_bits((bit_positions == np.arange(SIGN_BITS)).any(axis=1)).tolist()


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)


def _quantize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantize each unit vector to int8 multiples of ``step``, and record the norm of the quantization ``error``."""
    for batch in batches:
        unit = _standardise_vectors(batch["vector"])
        step = np.abs(unit).max(axis=1) / QUANTIZATION_LEVELS
        levels = np.rint(unit / step[:, None]).astype(np.int8)
        error = (
            np.linalg.norm(unit - levels * step[:, None], axis=1)
            + FLOAT_TOLERANCE * unit.shape[1]
        )
        sketch_columns = {
            "unit": _to_list_array(unit),
            "levels": [row.tobytes() for row in levels],
            "step": step,
            "error": error,
        }
        yield pa.record_batch(
            {
                **dict(zip(batch.schema.names, batch.columns, strict=True)),
                **sketch_columns,
            }
        )


def _compute_tiled_bounds(
    sketches: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Hash-partition the sketches into slices of about ``tile_rows``, and process each pair of slices as one tile."""
    num_slices = sketches.count() // tile_rows + 1
    slice_id = F.pmod(F.xxhash64("id"), F.lit(num_slices))
    paired_slice_id = F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
    return (
        sketches.select("*", slice_id.alias("slice"), paired_slice_id.alias("met"))
        .withColumns(
            {"first": F.least("slice", "met"), "second": F.greatest("slice", "met")}
        )
        .groupBy("first", "second")
        .applyInArrow(
            lambda tile: _compute_tile_bounds(tile, threshold),
            "id bigint, other bigint, links bigint",
        )
    )


def _compute_tile_bounds(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a tile's confirmed link counts and the candidate pairs that need exact verification.

    Each id with confirmed ``links`` gets one row, with the root of its component as ``other``. Each candidate pair
    gets one row with null ``links``.

    By the Cauchy-Schwarz inequality, the dot product of two sketches with error norms e and f is within
    e + f + e * f of the dot product of their unit vectors.
    """
    ids, copies, step, error, slice_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "step", "error", "slice")
    )
    levels = np.frombuffer(b"".join(tile["levels"].to_pylist()), dtype=np.int8).reshape(
        len(ids), -1
    )
    sketches = levels * step.astype(np.float32)[:, None]
    left, right = (
        np.flatnonzero(slice_ids == tile[name][0].as_py())
        for name in ("first", "second")
    )
    link_counts = np.zeros_like(copies)
    roots = np.arange(len(ids))
    candidates = []
    right_matrix = sketches[right].T
    for start in range(0, len(left), ROWS_AT_ONCE):
        chunk = left[start : start + ROWS_AT_ONCE]
        scores = sketches[chunk] @ right_matrix
        left_idx, right_idx = np.nonzero(
            scores >= threshold - ((1 + error.max()) ** 2 - 1)
        )
        a = chunk[left_idx]
        b = right[right_idx]
        margin = scores[left_idx, right_idx] - threshold
        error_bound = (1 + error[a]) * (1 + error[b]) - 1
        is_unique_pair = (a < b) | (slice_ids[a] != slice_ids[b])
        candidates.append(
            np.stack([a, b])[
                :, is_unique_pair & (-error_bound <= margin) & (margin < error_bound)
            ]
        )
        a = a[is_unique_pair & (margin >= error_bound)]
        b = b[is_unique_pair & (margin >= error_bound)]
        src = np.concatenate([a, b])
        dst = np.concatenate([b, a])
        np.add.at(link_counts, src, copies[dst])
        roots = _merge_components(roots, src, dst)
    linked_idx = np.flatnonzero(link_counts)
    a, b = np.hstack([np.stack([linked_idx, roots[linked_idx]]), *candidates])
    return pa.table(
        {
            "id": ids[a],
            "other": ids[b],
            "links": pa.array(
                link_counts[a], mask=np.arange(len(a)) >= len(linked_idx)
            ),
        }
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the edges, given in both directions, and return the lowest row index in each row's component."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _standardise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Mean-centre and L2-normalise the vectors, so that their dot products equal their Pearson correlations."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
