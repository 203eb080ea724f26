"""Mergeable sketches whose size is independent of the input size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nth_value,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

# 2 ** 15 registers give a relative standard error of about 0.6 %.
HLL_BITS = 15

FREQUENCY_SUMMARY_SCHEMA = "token string, token_count bigint"


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact `value_count` and an approximate quantile per named level, by group."""
    estimates = percentile_approx(value_col, list(levels.values()), int(1 / rank_error))
    aggregated = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("value_count"), estimates.alias("estimates")
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(levels)
    )
    return aggregated.select(*group_cols, "value_count", *quantile_cols)


def running_distinct_counts(
    df: DataFrame, period_col: str, value_col: str
) -> DataFrame:
    """Compute the exact `value_count` and estimate `distinct_now` and `distinct_so_far` per period.

    The cumulative union merges one HyperLogLog sketch per period, regardless of the row count.
    """
    # Values are hashed first because the sketch would skip the empty string.
    sketch = hll_sketch_agg(xxhash64(value_col), HLL_BITS)
    window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    periods = df.groupBy(period_col).agg(
        F.count("*").alias("value_count"), sketch.alias("sketch")
    )
    return periods.select(
        period_col,
        "value_count",
        hll_sketch_estimate("sketch").alias("distinct_now"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "distinct_so_far"
        ),
    )


def merge_frequencies(
    summary: DataFrame, counts: DataFrame, num_counters: int
) -> DataFrame:
    """Merge exact counts into a Misra-Gries summary of at most `num_counters` tokens.

    All DataFrames use `FREQUENCY_SUMMARY_SCHEMA`; in a summary, the null token holds the total.
    For a total N, no token is undercounted by more than N / (num_counters + 1), regardless of
    merge order (Agarwal et al., "Mergeable Summaries", 2012).
    """
    token = col("token")
    count = col("token_count")
    with_total = counts.withColumn("token", explode(array(token, lit(None))))
    merged = (
        summary.unionByName(with_total)
        .groupBy("token")
        .agg(F.sum(count).alias("token_count"))
    )
    # The total sorts first, then the tokens to keep, then the token whose count is the decrement.
    sort_order = [count.desc(), token.asc_nulls_first()]
    top_tokens = merged.orderBy(*sort_order).limit(num_counters + 2)
    global_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = zeroifnull(nth_value(count, num_counters + 2).over(global_window))
    adjusted_count = when(token.isNull(), count).otherwise(count - decrement)
    return top_tokens.withColumn("token_count", adjusted_count).where(count > 0)


def frequent_tokens(
    summary: DataFrame, min_support: float, num_counters: int
) -> DataFrame:
    """Return candidate heavy hitters, whose fraction of `total_count` may reach `min_support`."""
    token = col("token")
    count = col("token_count")
    total = F.max(when(token.isNull(), count)).over(Window.partitionBy())
    threshold = min_support - 1 / (num_counters + 1)
    return (
        summary.select(
            token, count.alias("estimated_count"), total.alias("total_count")
        )
        .where(token.isNotNull())
        .where(col("estimated_count") >= col("total_count") * threshold)
    )
