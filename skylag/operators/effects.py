"""Ridge regression of a measure on two categorical factors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    stack,
    struct,
    try_divide,
)

from skylag.scratch import materialize

_TOLERANCE = 1e-13

# Systems with up to this many unknowns are collected to the driver (at most a million entries).
MAX_DENSE_UNKNOWNS = 1000


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with matrix-free, preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    # Normalise the right-hand side so the squared terms below do not overflow.
    scale = np.abs(rhs).max(initial=0) or 1.0
    residual = rhs / scale
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(4 * len(rhs) + 10):
        if error <= _TOLERANCE**2 * initial_error:
            return solution * scale
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    raise ArithmeticError("the effects did not converge")


def _compute_overlap_matrix(
    cells: DataFrame, factor_a: str, factor_b: str, levels: pa.Array, penalty: float
) -> np.ndarray:
    """Compute the coupling between each pair of `factor_a` levels through `factor_b`.

    This is the term subtracted in the Schur complement when `factor_b` is eliminated.
    """
    entries = (
        cells.groupBy(factor_b)
        .agg(
            collect_list(struct(factor_a, "n")).alias("peers"),
            F.sum("n").alias("total"),
        )
        .select("peers", "total", inline("peers").alias("one", "n"))
        .select("one", "n", "total", inline("peers").alias("other", "m"))
        .groupBy("one", "other")
        .agg(F.sum(col("n") / (col("total") + penalty) * col("m")).alias("overlap"))
        .toArrow()
    )
    matrix = np.zeros((len(levels), len(levels)))
    row_idx, col_idx = (
        pc.index_in(entries[name], levels).to_numpy() for name in ("one", "other")
    )
    matrix[row_idx, col_idx] = entries["overlap"].to_numpy()
    return matrix


def fit_two_way_effects(
    df: DataFrame,
    factor_a: str,
    factor_b: str,
    value_col: str,
    penalty: float,
    max_dense_unknowns: int = MAX_DENSE_UNKNOWNS,
) -> DataFrame:
    """Fit the effects of two factors by least squares with an L2 `penalty`.

    Each row is modelled as the overall mean plus the effect of its level in each factor. The
    result has columns `factor`, `code`, `row_count` and `effect`.

    The input is scanned once and aggregated to a count and sum per pair of levels. Given the
    effects of `factor_a`, those of `factor_b` have a closed form, so only the former are unknowns
    and `factor_a` should have the lower cardinality. Systems with up to `max_dense_unknowns` are
    built in one aggregation and solved directly. Larger ones use conjugate gradients with one
    Spark job over the pairs per iteration, so only the coefficient vector reaches the driver.
    """
    cell_stats = df.groupBy(factor_a, factor_b).agg(
        count("*").alias("n"), F.sum(value_col).alias("total")
    )
    cells = materialize(cell_stats, mean=try_divide(F.sum("total"), F.sum("n")))
    n = col("n")
    centred_total = col("total") - n * (cells.metrics["mean"] or 0.0)
    factor_b_window = Window.partitionBy(factor_b)

    def estimate_factor_b_effect(total: Column) -> Column:
        return F.sum(total).over(factor_b_window) / (
            F.sum(n).over(factor_b_window) + penalty
        )

    def collect_residuals(cells_df: DataFrame, total: Column) -> pa.Table:
        """Collect each `factor_a` level's count and residual after removing `factor_b` effects."""
        residuals = cells_df.select(
            factor_a, n, (total - n * estimate_factor_b_effect(total)).alias("rest")
        )
        sums = residuals.groupBy(factor_a).agg(
            F.sum(n).alias("n"), F.sum("rest").alias("rest")
        )
        return sums.toArrow().sort_by(factor_a)

    level_stats = collect_residuals(cells.rows, centred_total)

    def with_effects(effects: np.ndarray) -> DataFrame:
        effects_table = pa.table(
            {factor_a: level_stats[factor_a], "effect": pa.array(effects, pa.float64())}
        )
        return cells.rows.join(df.sparkSession.createDataFrame(effects_table), factor_a)

    def matvec(effects: np.ndarray) -> np.ndarray:
        residuals = collect_residuals(with_effects(effects), n * col("effect"))["rest"]
        return residuals.to_numpy() + penalty * effects

    diagonal = level_stats["n"].to_numpy() + penalty
    rhs = level_stats["rest"].to_numpy()
    if len(level_stats) <= max_dense_unknowns:
        system = np.diag(diagonal) - _compute_overlap_matrix(
            cells.rows, factor_a, factor_b, level_stats[factor_a], penalty
        )
        fitted_df = with_effects(np.linalg.solve(system, rhs))
    else:
        fitted_df = with_effects(_conjugate_gradients(matvec, rhs, diagonal))
    stacked_effects = stack(
        lit(2),
        lit(factor_a),
        factor_a,
        "effect",
        lit(factor_b),
        factor_b,
        "other_effect",
    )
    return (
        fitted_df.withColumn(
            "other_effect", estimate_factor_b_effect(centred_total - n * col("effect"))
        )
        .select("n", stacked_effects.alias("factor", "code", "effect"))
        .groupBy("factor", "code")
        .agg(F.sum("n").alias("row_count"), F.max("effect").alias("effect"))
    )
