"""Iterative graph algorithms on the route network. State is materialized to truncate lineage."""

import functools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    when,
)

from skylag.operators.extremes import min_per_group
from skylag.scratch import materialize

# Number of PageRank iterations between checkpoints, where convergence is also tested.
STEPS_PER_CHECK = 8


def shortest_path_lengths(edges: DataFrame, network: str) -> DataFrame:
    """Return the fewest `legs` from each `origin` to every other reachable `dest`, per `network`.

    Runs a breadth-first search from all origins at once, extending only the frontier (the longest
    paths found so far). While frontier paths outnumber the edges, they are extended by one edge.
    Otherwise they are extended by any known path, which doubles the depth, so a sparse graph with
    a large diameter needs few iterations.
    """
    path_key = [network, "origin", "dest"]
    legs = col("legs")
    is_not_loop = col("origin") != col("dest")
    paths = materialize(
        edges.where(is_not_loop).select(*path_key, lit(1).alias("legs")).distinct()
    )
    edge_count = frontier_size = paths.row_count
    depth = 1
    while frontier_size:
        stride = depth if frontier_size <= edge_count else 1
        frontier = (
            paths.rows.where(legs == depth)
            .drop("legs")
            .withColumnRenamed("dest", "stop")
        )
        extensions = paths.lookup.where(legs <= stride).withColumnRenamed(
            "origin", "stop"
        )
        extended_paths = frontier.join(extensions, [network, "stop"]).withColumn(
            "legs", legs + depth
        )
        candidates = paths.rows.unionByName(
            extended_paths.where(is_not_loop).drop("stop")
        )
        depth += stride
        paths = materialize(
            min_per_group(candidates, path_key, "legs"), longest=count_if(legs == depth)
        )
        frontier_size = paths.metrics["longest"]
    return paths.rows


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability of each route.

    Every airport also gets a self-loop so that none is dropped during an iteration. Its
    probability is zero unless the input contains such edges.
    """
    origin, dest = col("origin"), col("dest")
    routes = edges.groupBy("origin", "dest").agg(count("*").alias("links"))
    zero = lit(0).cast("bigint")
    with_self_loops = stack(
        lit(3), origin, dest, "links", origin, origin, zero, dest, dest, zero
    )
    out_degree = F.sum("links").over(Window.partitionBy("origin"))
    return (
        routes.select(with_self_loops.alias("origin", "dest", "links"))
        .groupBy("origin", "dest")
        .agg(F.sum("links").alias("links"))
        .select(
            "origin",
            "dest",
            (damping * col("links") / greatest(out_degree, lit(1))).alias("chance"),
            (out_degree == 0).alias("is_dead_end"),
        )
    )


def _page_rank_step(state: DataFrame, moves: DataFrame) -> DataFrame:
    is_self_loop = col("origin") == col("dest")
    return (
        state.select(col("airport").alias("origin"), "visits")
        .join(moves, "origin")
        .groupBy(col("dest").alias("airport"))
        .agg(
            (1 + F.sum(col("visits") * col("chance"))).alias("visits"),
            F.max(when(is_self_loop, col("visits"))).alias("visits_before"),
            bool_or("is_dead_end").alias("is_dead_end"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `airport` from one row per `origin`-to-`dest` edge.

    Scores are proportional to the solution of `visits = 1 + transitions(visits)`, which needs no
    special handling of dangling nodes. Their L1 error is at most about `tolerance`.
    """
    transitions = materialize(_transition_probabilities(edges, damping))
    airports = transitions.rows.where(col("origin") == col("dest"))
    state = airports.withColumns(
        {"airport": col("origin"), "visits": lit(1 / (1 - damping))}
    )
    teleport_prob = when(col("is_dead_end"), 1.0).otherwise(1 - damping)
    max_iterations = 2 * math.ceil(math.log(tolerance * (1 - damping), damping))

    for _ in range(0, max_iterations, STEPS_PER_CHECK):
        checkpoint = materialize(
            functools.reduce(
                _page_rank_step, [transitions.lookup] * STEPS_PER_CHECK, state
            ),
            total=F.sum("visits"),
            change=F.sum(F.abs(col("visits") - col("visits_before"))),
            jumps=F.sum(col("visits") * teleport_prob),
        )
        total_visits = checkpoint.metrics["total"] or 1.0
        if (checkpoint.metrics["change"] or 0.0) <= tolerance * (
            1 - damping
        ) * total_visits:
            return checkpoint.rows.select(
                "airport", (col("visits") / total_visits).alias("score")
            )
        # Rescale to the steady-state teleport mass (1 per airport) to remove the slowest-decaying error.
        scale = checkpoint.row_count / checkpoint.metrics["jumps"]
        state = checkpoint.rows.withColumn("visits", col("visits") * scale)
    raise ArithmeticError(f"PageRank did not settle within {max_iterations} steps")
