"""Connected components of a graph given as an edge list of integer ids."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from skylag.operators.joins import lookup_join
from skylag.scratch import Materialized, materialize

_EDGES_PER_TASK = 2_000_000


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("component_id")]


def connected_components(edge_list: DataFrame) -> Materialized:
    """Label each `node` of a two-column edge list with its smallest reachable id, `component_id`.

    The smallest node of a component gets no row, and edges with a null endpoint are ignored. Each
    iteration sets a node's parent to its smallest neighbour and replaces edge endpoints with their
    parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components",
    2019), halving the length of a chain. No task collects a whole component, and every iteration
    is materialized.
    """
    is_valid_edge = col("node") > col("component_id")
    endpoints = _orient_edge(*(edge_list[name] for name in edge_list.columns))
    edges = materialize(edge_list.select(*endpoints).where(is_valid_edge).distinct())
    parallelism = edge_list.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(edges.row_count / _EDGES_PER_TASK))
    changed = edges.row_count > 0
    while changed:
        min_neighbours = edges.rows.groupBy("node").agg(
            F.min("component_id").alias("parent")
        )
        parents = materialize(min_neighbours.coalesce(num_partitions))
        neighbour_parents = parents.renamed(node="component_id", parent="above")
        edges_with_parent = lookup_join(edges.rows, parents, ["node"])
        is_non_parent_edge = col("component_id") != col("parent")
        new_src = when(is_non_parent_edge, col("parent")).otherwise(col("node"))
        updated_edges = (
            lookup_join(edges_with_parent, neighbour_parents, ["component_id"], "left")
            .groupBy(*_orient_edge(new_src, coalesce("above", "component_id")))
            .agg(bool_or(is_non_parent_edge | col("above").isNotNull()).alias("moved"))
            .where(is_valid_edge)
        )
        edges = materialize(
            updated_edges.coalesce(num_partitions), moved=bool_or("moved")
        )
        changed = edges.metrics["moved"]
    return edges.select("node", "component_id")
