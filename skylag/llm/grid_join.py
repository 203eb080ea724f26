"""Near-duplicate detection for embeddings using an epsilon grid order join.

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and so do their projections. Sorting the vectors by cell in a grid of that width gives intervals
with small bounding boxes. Interval pairs whose boxes are more than epsilon apart are pruned; the
rest are split recursively (Böhm et al., "Epsilon Grid Order", 2001). Spark prunes intervals of
blocks, and each task continues within a pair of blocks. The join has no false negatives.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    lpad,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from skylag.llm.components import connected_components
from skylag.llm.positions import with_positions
from skylag.llm.row_keys import RowKeys
from skylag.llm.tasks import Columns, make_batch_udf, map_groups, find_key_runs
from skylag.llm.vectors import as_matrix, is_valid_vector, sample_matrix, vector_column
from skylag.operators.joins import lookup_join
from skylag.scratch import materialize, materialize_to_parquet

GRID_DIMENSIONS = 8
BLOCK_ROWS = 4096

# Spark splits each interval `_FAN_OUT` ways; tasks then bisect down to at most `_LEAF_ROWS` rows.
_FAN_OUT = 16
_LEAF_ROWS = 192


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows so squaring does not overflow or underflow. Powers of two avoid rounding error."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _project_onto_principal_axes(sample: np.ndarray) -> Column:
    """Project the normalized `vector` column onto the sample's leading principal axes.

    Vectors whose dimension differs from the sample's map to zeros.
    """
    sample = _rescale_rows(sample)
    normalized = sample / np.maximum(
        np.linalg.norm(sample, axis=1, keepdims=True), np.finfo(float).tiny
    )
    axes = np.linalg.svd(normalized - normalized.mean(axis=0), full_matrices=False).Vh[
        :GRID_DIMENSIONS
    ]

    def project(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros((len(vectors), GRID_DIMENSIONS))
        has_same_dim = vectors.value_lengths().to_numpy() == axes.shape[1]
        if has_same_dim.any():
            matrix = _rescale_rows(as_matrix(vectors.filter(has_same_dim)))
            norms = np.linalg.norm(matrix, axis=1, keepdims=True)
            coordinates[has_same_dim, : len(axes)] = matrix @ axes.T / norms
        offsets = np.arange(len(vectors) + 1) * GRID_DIMENSIONS
        return pa.ListArray.from_arrays(offsets, coordinates.astype(np.float32).ravel())

    return make_batch_udf(project, "array<float>")("vector")


def _compute_bounding_boxes(intervals: DataFrame, group_size: int) -> DataFrame:
    """Compute the bounding box and `kind` range of every `group_size` consecutive intervals."""
    axes = range(GRID_DIMENSIONS)
    return intervals.groupBy(
        expr(f"interval_no div {group_size}").alias("interval_no")
    ).agg(
        F.min("first_kind").alias("first_kind"),
        F.max("last_kind").alias("last_kind"),
        array(*(F.min(col("low")[axis]) for axis in axes)).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in axes)).alias("high"),
    )


def find_candidate_block_pairs(
    sorted_points: DataFrame, n_points: int, block_rows: int, epsilon: float
) -> DataFrame:
    """Find the block pairs (`one` <= `other`) that may contain a link by pruning top-down."""
    point_boxes = sorted_points.selectExpr(
        "position AS interval_no",
        "kind AS first_kind",
        "kind AS last_kind",
        "coordinates AS low",
        "coordinates AS high",
    )
    levels = [materialize_to_parquet(_compute_bounding_boxes(point_boxes, block_rows))]
    while block_rows * _FAN_OUT ** len(levels) < n_points:
        levels.append(
            materialize_to_parquet(_compute_bounding_boxes(levels[-1], _FAN_OUT))
        )

    def compute_gap(axis: int) -> Column:
        a_above, b_above = (
            f"{a}.low[{axis}] - {b}.high[{axis}]" for a, b in ("ab", "ba")
        )
        return expr(f"greatest({a_above}, {b_above}, 0)")

    within_epsilon = (
        sum(compute_gap(axis) ** 2 for axis in range(GRID_DIMENSIONS)) <= epsilon**2
    )
    pairs = sorted_points.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    for level in reversed(levels):
        for side, box_alias in (("one", "a"), ("other", "b")):
            first_child = col(side) * _FAN_OUT
            boxes = level.select(
                col("interval_no").alias(side), struct("*").alias(box_alias)
            )
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = pairs.join(boxes, side)
        is_comparable = expr("one <= other AND a.last_kind >= b.first_kind")
        pairs = pairs.where(is_comparable & within_epsilon).select("one", "other")
    return pairs


def find_candidate_leaf_pairs(
    coordinates: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the leaf pairs that may contain a link, given two equal or disjoint intervals."""

    @functools.cache
    def get_bounding_box(interval: slice) -> tuple[np.ndarray, np.ndarray]:
        return coordinates[interval].min(axis=0), coordinates[interval].max(axis=0)

    def refine(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        if a.stop - a.start < b.stop - b.start:
            a, b = b, a
        (a_low, a_high), (b_low, b_high) = get_bounding_box(a), get_bounding_box(b)
        if np.linalg.norm(np.maximum(a_low - b_high, b_low - a_high).clip(0)) > epsilon:
            return
        if a.stop - a.start <= _LEAF_ROWS:
            yield a, b
            return
        middle = (a.start + a.stop) // 2
        lower = slice(a.start, middle)
        upper = slice(middle, a.stop)
        self_join_pairs = [(lower, lower), (lower, upper), (upper, upper)]
        for pair in self_join_pairs if a == b else [(lower, b), (upper, b)]:
            yield from refine(*pair)

    return refine(left, right)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of linked rows in place, with full path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _link_points(
    points: pa.RecordBatch, left: slice, right: slice, threshold: float
) -> Columns:
    """Return each linked point's link count and union-find root, without emitting all pairs."""
    vectors = _rescale_rows(as_matrix(points["vector"]))
    copy_counts = points["copies"].to_numpy()
    sq_norms = (vectors**2).sum(axis=1)
    link_counts = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    for a, b in find_candidate_leaf_pairs(
        as_matrix(points["coordinates"]), left, right, _cosine_to_epsilon(threshold)
    ):
        is_linked = (
            vectors[a] @ vectors[b].T / np.sqrt(np.outer(sq_norms[a], sq_norms[b]))
            >= threshold
        )
        if a == b:
            is_linked = np.triu(is_linked, 1)
        if is_linked.any():
            link_counts[a] += is_linked @ copy_counts[b]
            link_counts[b] += is_linked.T @ copy_counts[a]
            a_indices, b_indices = np.nonzero(is_linked & (roots[a, None] != roots[b]))
            _union_roots(roots, a_indices + a.start, b_indices + b.start)
    rows = np.flatnonzero(link_counts)
    ids = points["vec_id"]
    return (
        points["fingerprint"].take(rows),
        ids.take(rows),
        ids.take(roots[rows]),
        link_counts[rows],
    )


def _cosine_to_epsilon(threshold: float) -> float:
    """Convert cosine similarity to unit-vector distance, with a margin for coordinate rounding."""
    return math.sqrt(2 - 2 * threshold) + 1e-6


def _find_linked_points(
    sorted_points: DataFrame, n_points: int, block_rows: int, threshold: float
) -> DataFrame:
    """Return `fingerprint`, `node`, `root` and `n_links` per block pair and linked point."""
    tile_assignments = find_candidate_block_pairs(
        sorted_points, n_points, block_rows, _cosine_to_epsilon(threshold)
    ).select(
        (col("one") * math.ceil(n_points / block_rows) + col("other")).alias("tile"),
        (col("one") == col("other")).alias("alone"),
        explode(array_distinct(array("one", "other"))).alias("block"),
    )
    blocks = sorted_points.withColumn("block", expr(f"position div {block_rows}"))

    def find_links(
        batch: pa.RecordBatch, tile_slices: list[slice]
    ) -> Iterator[Columns]:
        for tile in (batch[tile_slice] for tile_slice in tile_slices):
            for points in (
                tile[kind_slice]
                for kind_slice in find_key_runs(tile["kind"].to_numpy())
            ):
                block_slices = find_key_runs(points["block"].to_numpy())
                if len(block_slices) == 2 or points["alone"][0].as_py():
                    yield _link_points(
                        points, block_slices[0], block_slices[-1], threshold
                    )

    schema = "fingerprint binary, node bigint, root bigint, n_links bigint"
    tiles = blocks.join(materialize(tile_assignments).lookup, "block")
    return map_groups(tiles, "tile", find_links, schema, order=["position"])


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    sample_size: int = 2000,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, is at least `threshold`.

    For each row, return `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest id in its connected component) and `kept` (whether the two ids are
    equal). Vectors are compared only if they have the same dimension and, if `within` is given, the
    same value in that column. A row has no links if that column or its id is null, or if its vector
    is null, zero or contains a null or non-finite element. Duplicate rows are treated like any
    other exact duplicates, and sharing an id does not create a link.

    Identical vectors are deduplicated before the join. The principal axes are fitted on at most
    `sample_size` vectors, which affects only performance: without dominant axes, few block pairs
    can be pruned.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vec_id = col(id_col).cast("bigint")
    vector = vector_column(df, vector_col)
    group_key = col(within) if within else lit(0)
    is_eligible = vec_id.isNotNull() & group_key.isNotNull() & is_valid_vector(vector)
    hashes = (
        lpad(F.hex(xxhash64(lit(salt), group_key, vector)), 16, "0") for salt in (1, 2)
    )
    fingerprinted = df.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        xxhash64(group_key, size(vector)).alias("kind"),
        when(is_eligible, unhex(concat(*hashes))).alias("fingerprint"),
    )
    keys = RowKeys.of(fingerprinted, "vec_id")
    keyed = keys.keyed(fingerprinted, "fingerprint")
    points = materialize_to_parquet(
        keyed.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "kind", "vector")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    cells = transform(
        "coordinates", lambda value: floor(value / _cosine_to_epsilon(threshold))
    )
    grid_order = ["kind", "cells", "fingerprint"]
    sorted_points, n_points = with_positions(
        points.withColumn(
            "coordinates",
            _project_onto_principal_axes(sample_matrix(points, sample_size)),
        )
        .withColumn("cells", cells)
        .orderBy(*grid_order)
        .drop("cells")
    )
    linked_points = materialize_to_parquet(
        _find_linked_points(sorted_points, n_points, block_rows, threshold)
    )
    duplicate_counts = points.where("copies > 1").selectExpr(
        "fingerprint", "vec_id", "copies - 1"
    )
    link_counts = (
        linked_points.select("fingerprint", "node", "n_links")
        .union(duplicate_counts)
        .groupBy("fingerprint", "node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    components = connected_components(linked_points.select("node", "root"))
    point_results = materialize(link_counts.join(components.lookup, "node", "left"))
    groups = lookup_join(keyed, point_results, ["fingerprint"], "left").select(
        "vec_id",
        "given_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("component_id", "node", "vec_id").alias("component_id"),
    )
    return keys.named(groups).selectExpr(
        "given_id AS vec_id",
        "n_links",
        "component_id",
        "component_id <=> given_id AS kept",
    )
