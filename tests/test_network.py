import numpy as np
import pytest

from skylag.operators import graph
from skylag.plans.network import airport_importance
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.made_up import create_df


def compute_exact_page_rank(edges):
    airports = sorted({airport for edge in edges for airport in edge})
    node_index = {airport: i for i, airport in enumerate(airports)}
    num_nodes = len(airports)
    adjacency = np.zeros((num_nodes, num_nodes))
    for origin, dest in edges:
        adjacency[node_index[origin], node_index[dest]] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15) / num_nodes,
    )
    return dict(zip(airports, scores, strict=True))


def test_airport_importance_matches_exact_page_rank(spark, data_dir):
    edges = fetch_sql_rows(
        "SELECT origin, dest FROM flights WHERE origin || dest IS NOT NULL", data_dir
    )
    scores = dict(collect_sorted_rows(airport_importance(spark, data_dir)))
    assert scores == pytest.approx(compute_exact_page_rank(edges), abs=1e-9)


def test_page_rank_converges_with_cycle_and_dangling_node(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "d")]
    scores_df = graph.page_rank(
        create_df(spark, edges, "origin string, dest string"), tolerance=1e-3
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        compute_exact_page_rank(edges), abs=1e-3
    )


def test_shortest_paths_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    materialize_calls = []
    original_materialize = graph.materialize

    def materialize_spy(df, **metrics):
        materialize_calls.append(df)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = [("Q0", node, node + 1) for node in range(100)]
    distances_df = graph.shortest_path_lengths(
        create_df(spark, edges, "carrier string, origin int, dest int"), "carrier"
    )
    assert collect_sorted_rows(distances_df) == [
        ("Q0", a, b, b - a) for a in range(101) for b in range(a + 1, 101)
    ]
    assert len(materialize_calls) < 10
