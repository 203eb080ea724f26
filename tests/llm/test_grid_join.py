import numpy as np
import pytest

from skylag.llm.grid_join import (
    find_candidate_block_pairs,
    find_candidate_leaf_pairs,
    find_near_duplicate_vectors,
)
from skylag.llm.queries import near_duplicate_embeddings
from skylag.llm.queries_sql import NEAR_DUPLICATE_EMBEDDINGS
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm.made_up import run_corpus_sql, create_df, find_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled vectors in partially connected clusters; a third are exact duplicates."""
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(40, dim))[rng.integers(40, size=1200)]
    vectors += rng.normal(0, 0.16, vectors.shape)
    vectors[::3] = vectors[0]
    return vectors, rng.integers(2, size=len(vectors))


@pytest.mark.parametrize(("length", "block_rows"), [(4, 20), (48, 500)])
def test_links_and_components_match_brute_force(spark, length, block_rows):
    vectors, labels = generate_clustered_vectors(length)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = create_df(
        spark, zip(roots, vectors.tolist(), labels.tolist(), strict=True), SCHEMA
    )
    result = find_near_duplicate_vectors(df, within="label", block_rows=block_rows)
    assert collect_sorted_rows(result) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_query_matches_reference_sql(spark, tmp_path):
    vectors, labels = generate_clustered_vectors(16)
    rows = zip(range(300), vectors.tolist(), labels.tolist(), strict=False)
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = run_corpus_sql(NEAR_DUPLICATE_EMBEDDINGS, tmp_path, "embeddings")
    assert_same_table(
        near_duplicate_embeddings(spark, str(tmp_path)).toArrow(), expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 20)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [5.0, 0.1], 1),
        (2, [5.0, 0.1], 1),
        (3, [1.0, 0.0], 2),
    ]
    rows += [(4, [1.0, 0.0], None), (5, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [(6, [1.0, 0.0, 0.0], 1), (7, [1.0, 0.0, 0.1], 1)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(create_df(spark, rows, SCHEMA), within="label")
    ) == [
        *[(None, 0, None, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)],
        *[
            (3, 0, 3, True),
            (4, 0, 4, True),
            (5, 0, 5, True),
            (6, 1, 6, True),
            (7, 1, 6, False),
        ],
        *[(vec_id, 0, vec_id, True) for vec_id in range(20, 32)],
    ]


def test_duplicate_ids_do_not_link_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.1, 1.0]), (6, [-1.0, 0.1])]
    rows += [(5, vector) for vector in ([1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], None)]
    result = find_near_duplicate_vectors(
        create_df(spark, [(*row, 1) for row in rows], SCHEMA)
    )
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id") == [
        *[(1, 1, 1), (2, 1, 2), (5, 0, 5)],
        *[(5, 1, 1), (5, 1, 2), (5, 1, 5), (6, 1, 5)],
    ]


def test_normalization_handles_extreme_magnitudes(spark):
    rows = [
        (vec_id, [scale, 2 * scale], 1)
        for vec_id, scale in enumerate((1.0, 1e200, 1e-200))
    ]
    result = find_near_duplicate_vectors(
        create_df(spark, [*rows, (3, [1e200, -1e200], 1)], SCHEMA)
    )
    assert collect_sorted_rows(result, "n_links", "component_id") == [
        (0, 3),
        (2, 0),
        (2, 0),
        (2, 0),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(create_df(spark, [], SCHEMA)).count() == 0


def test_distant_blocks_are_pruned(spark):
    collinear_points = spark.range(3000).selectExpr(
        "id AS position",
        "0 AS kind",
        "array(float(id), 0, 0, 0, 0, 0, 0, 0) AS coordinates",
    )
    pairs = collect_sorted_rows(
        find_candidate_block_pairs(collinear_points, 3000, block_rows=10, epsilon=1.5)
    )
    assert pairs == [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]


def test_distant_intervals_are_pruned_within_a_task():
    full_range = slice(0, 4096)
    leaf_pairs = list(
        find_candidate_leaf_pairs(
            np.arange(4096.0)[:, None], full_range, full_range, epsilon=1.5
        )
    )
    assert len(leaf_pairs) == 32 + 31
