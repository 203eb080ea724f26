"""Stratified random sampling with a fixed sample size per group."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, rand, row_number

from skylag.operators.joins import lookup_join
from skylag.scratch import materialize


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per non-null group (all rows if fewer) and add `group_size`.

    Each row gets a random sort key and the lowest keys are selected. Groups are counted first, so
    keys above a threshold are dropped at the scan and a huge group sorts barely more rows than
    a small one (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    # By the Chernoff bound, fewer than `sample_size` rows pass with probability below exp(-50).
    expected_candidates = sample_size + 10 * math.sqrt(sample_size) + 100
    group_sizes = materialize(df.groupBy(group_col).agg(count("*").alias("group_size")))
    window = Window.partitionBy(group_col).orderBy("ticket")
    return (
        lookup_join(df.withColumn("ticket", rand(seed)), group_sizes, [group_col])
        .where(col("ticket") * col("group_size") < expected_candidates)
        .withColumn("draw", row_number().over(window))
        .where(col("draw") <= sample_size)
        .select(*df.columns, "group_size")
    )
