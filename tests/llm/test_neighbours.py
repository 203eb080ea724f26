import numpy as np
import pytest

from skylag.llm import neighbours
from skylag.llm.neighbours import OneBitIndex, Quantizer, split_into_waves
from skylag.llm.queries import nearest_embeddings
from skylag.llm.tasks import map_groups
from skylag.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.made_up import create_df


def create_vectors_df(spark, rows):
    return create_df(spark, rows, "vec_id bigint, embedding array<float>")


def recall(results, matrix, query_ids, k):
    """Validate ranks and scores, then return recall@k against exact search."""
    hits = 0
    for query_id in query_ids:
        exact_scores = matrix @ matrix[query_id]
        exact_scores[query_id] = -np.inf
        ranks, ids, actual_scores = zip(
            *(row[1:] for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1))
        assert list(actual_scores) == sorted(actual_scores, reverse=True)
        np.testing.assert_allclose(actual_scores, exact_scores[list(ids)], rtol=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    matrix = np.array([vector for _, vector in embeddings])
    results = collect_sorted_rows(nearest_embeddings(spark, sample_dir))
    assert recall(results, matrix, range(0, len(matrix), 20), 20) >= 0.98


def test_recall_with_varying_norms_nonzero_mean_and_many_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(0.3, 1, (3000, 100)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix = matrix.astype(np.float32).astype(np.float64)
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id < 40"), 10, block_components=50_000
    )
    assert recall(collect_sorted_rows(result_df), matrix, range(40), 10) >= 0.98


@pytest.mark.parametrize("blocks", [1, 4, 5, 32, 33, 5000])
def test_waves_cover_each_block_exactly_once(blocks):
    assert [
        block for wave in split_into_waves(blocks, 4, 100) for block in wave
    ] == list(range(blocks))
    assert max(map(len, split_into_waves(blocks, 4, 100))) <= 100


@pytest.fixture
def rows_by_wave(spark, monkeypatch):
    """Return a function that searches 4000 vectors, checks recall and counts input and output rows per wave."""
    input_counts, output_counts = [], []

    def map_groups_spy(tiles_df, *args, **kwargs):
        candidates = materialize(map_groups(tiles_df, *args, **kwargs))
        input_counts.append(tiles_df.count())
        output_counts.append(candidates.row_count)
        return candidates.rows

    def search(num_blocks, num_queries, k):
        matrix = (
            np.random.default_rng(3)
            .standard_normal((4000, 64), np.float32)
            .astype(float)
        )
        vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
        result_df = OneBitIndex.build(vectors_df).search(
            vectors_df.where(f"vec_id < {num_queries}"),
            k,
            block_components=matrix.size // num_blocks,
        )
        assert (
            recall(collect_sorted_rows(result_df), matrix, range(num_queries), k)
            >= 0.98
        )
        return input_counts, output_counts

    monkeypatch.setattr(neighbours, "map_groups", map_groups_spy)
    return search


def test_few_queries_shuffle_index_once_and_return_few_candidates(rows_by_wave):
    input_counts, output_counts = rows_by_wave(num_blocks=100, num_queries=40, k=10)
    assert sum(input_counts) == 4000 + 100 * 40
    assert sum(output_counts) < 100 * 40 * 10 / 4


def test_many_queries_limit_wave_input_to_about_twice_the_index_size(rows_by_wave):
    input_counts, _ = rows_by_wave(num_blocks=16, num_queries=1000, k=5)
    assert max(input_counts) < 2.2 * 4000 < sum(input_counts) / 3


def test_estimates_are_unbiased_and_within_error_bounds():
    matrix = np.random.default_rng(2).normal(1, 1, (5000, 128))
    quantizer = Quantizer.fit(matrix, seed=0)
    codes = quantizer.encode(matrix)
    assert codes.bits.nbytes == 5000 * 128 // 8
    ((estimate, error),) = quantizer.estimates(codes, matrix[:1])
    exact_scores = matrix @ matrix[0]
    deviations = (estimate - exact_scores) / error
    assert abs(deviations.mean()) < 0.05
    assert 0.7 < deviations.std() < 1.0
    assert np.mean(estimate + 2.5 * error >= np.sort(exact_scores)[-20]) < 0.15


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (5, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (9, [-1.0, 0.0]),
        (9, [-1.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 20)]
    )
    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id NOT IN (2, 3)"), 20
    )
    assert collect_sorted_rows(result_df) == [
        *[(5, 1, 2, 2.0), (5, 2, 3, 2.0), (5, 3, 9, -1.0), (5, 4, 9, -1.0)],
        *[(9, 1, 5, -1.0), (9, 2, 2, -2.0), (9, 3, 3, -2.0)],
    ]


@pytest.mark.parametrize("components", [3000, 100])
def test_returns_smallest_ids_among_duplicate_vectors(spark, components):
    vectors_df = create_vectors_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(1000)]
    )
    query_df = vectors_df.where("vec_id = 1")
    result_df = OneBitIndex.build(vectors_df).search(
        query_df, 3, block_components=components
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_later_waves_are_not_pruned_when_query_has_fewer_than_k_neighbours(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [1.0]), *((vec_id, [-1.0 * vec_id]) for vec_id in range(1, 20))]
    )
    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0"), 20, block_components=1
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (vec_id, vec_id) for vec_id in range(1, 20)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert OneBitIndex.build(vectors_df).search(vectors_df, 5).count() == 0
