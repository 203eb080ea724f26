"""Count the comma-separated tokens in stream records.

All counts use map-side partial aggregation, so even a hot key that makes up a third of the stream
reaches its reducer as one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    posexplode,
    size,
    when,
)

from skylag.functions.delimited import tokens
from skylag.functions.times import interval_start

INTERVAL_SECONDS = 2


def explode_tokens(records: DataFrame, *keep: Column | str) -> DataFrame:
    """Return one row per token occurrence, with the `keep` columns followed by `token`."""
    projected = records.select(*keep, "payload")
    return projected.withColumn("token", explode(tokens(col("payload")))).drop(
        "payload"
    )


def token_counts(records: DataFrame) -> DataFrame:
    """Count the occurrences of each token as `token_count`."""
    return explode_tokens(records).groupBy("token").agg(count("*").alias("token_count"))


def interval_counts(
    records: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Compute `token_count` per token and arrival-time interval."""
    start = interval_start(col("arrived_at"), interval_seconds).alias("interval_start")
    return (
        explode_tokens(records, start)
        .groupBy("interval_start", "token")
        .agg(count("*").alias("token_count"))
    )


def token_and_record_counts(records: DataFrame) -> DataFrame:
    """Count each token's occurrences across all deliveries and the distinct records containing it.

    Redeliveries are deduplicated at the record level, which shuffles far less data than a distinct
    count over every occurrence.
    """
    deduplicated = records.groupBy("shard_name", "sequence_no", "payload").agg(
        count("*").alias("deliveries")
    )
    tokenized = deduplicated.select(
        "deliveries", tokens(col("payload")).alias("tokens")
    )
    # Explode all tokens (for `token_count`) followed by the distinct tokens (for `record_count`).
    exploded = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "position", "token"
    )
    in_full_list = col("position") < col("length")
    return (
        tokenized.withColumn("length", size("tokens"))
        .select("deliveries", "length", exploded)
        .groupBy("token")
        .agg(
            F.sum(when(in_full_list, col("deliveries"))).alias("token_count"),
            count_if(~in_full_list).alias("record_count"),
        )
    )
