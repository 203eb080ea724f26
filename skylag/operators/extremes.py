"""Select the minimum or maximum rows per group without shuffling a whole group to one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from skylag.operators.joins import bloom_prefilter, lookup_join
from skylag.scratch import compact_partitions, materialize, materialize_to_parquet

SORTED_ROWS_PER_TASK = 250_000


def get_latest_records(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key by `order`, with the `totals` columns summed over the group."""
    other_cols = [name for name in rows.columns if name not in (*key, *order, *totals)]
    sum_exprs = [F.sum(name).alias(name) for name in totals]
    latest_df = rows.groupBy(*key).agg(
        F.max(struct(*order, *other_cols)).alias("winner"), *sum_exprs
    )
    return latest_df.select(*key, "winner.*", *totals).select(*rows.columns)


def least(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the lexicographic minimum of the `order` columns per key, plus any `extra_aggs`.

    Each task sorts all of its input rows. For large scans, use `min_row_per_group_large`.
    """
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    min_rows = rows.groupBy(*key).agg(F.min(struct(*order)).alias("winner"), *agg_exprs)
    return min_rows.select(*key, "winner.*", *extra_aggs)


def min_per_group(rows: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the minimum of `value_col` per key."""
    return rows.groupBy(*key).agg(F.min(value_col).alias(value_col))


def filter_to_group_min(
    rows: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Keep rows whose `value_col` equals the group minimum, including ties and duplicates.

    The input is scanned twice. If the minima can be broadcast, the join shuffles no input rows;
    otherwise it shuffles only the candidates that pass a Bloom filter.
    """
    minima = materialize(min_per_group(rows, key, value_col))
    join_keys = [*key, value_col]
    if not minima.fits_broadcast:
        rows = materialize_to_parquet(
            compact_partitions(bloom_prefilter(rows, minima, join_keys))
        )
    return lookup_join(rows, minima, join_keys, "left_semi").select(*rows.columns)


def min_row_per_group_large(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute `least` for inputs too large to sort per task, at the cost of multiple scans.

    The key and the first `order` column must be non-null, and that column must be numeric. A Bloom
    filter keeps the rows at its group minimum, plus a few false positives. Only these candidates
    are sorted, spread evenly over a number of partitions proportional to their count, so ties and
    duplicates cause no skew. `extra_aggs` are computed over all input rows.
    """
    minima = materialize(min_per_group(rows, key, order[0]))
    candidates = materialize(
        bloom_prefilter(rows.select(*key, *order), minima, [*key, order[0]])
    )
    num_partitions = max(1, math.ceil(candidates.row_count / SORTED_ROWS_PER_TASK))
    min_rows = least(
        candidates.numbered("row_no").repartition(num_partitions, "row_no"), key, order
    )
    if not extra_aggs:
        return min_rows
    agg_df = rows.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return min_rows.join(agg_df.hint("merge"), list(key))
