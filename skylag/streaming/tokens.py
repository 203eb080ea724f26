"""Windowed, cumulative and heavy-hitter token counts over a sharded byte stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from skylag.operators.extremes import get_latest_records
from skylag.operators.sketches import (
    FREQUENCY_SUMMARY_SCHEMA,
    frequent_tokens,
    merge_frequencies,
)
from skylag.operators.tokens import interval_counts, token_counts
from skylag.scratch import Materialized, materialize
from skylag.sinks.stores import Mirror, Stores
from skylag.sinks.tables import BatchId, KeyedTable, Table
from skylag.sources.shards import ShardConnector, open_stream
from skylag.streaming.job import RunningAggregate, UpdatingJob
from skylag.streaming.records import (
    get_application_folder,
    drain_stored_records,
    subscribe,
)

TOKEN_STORE = "token"


class IntervalCounts(UpdatingJob):
    """Count tokens in two-second tumbling windows of arrival time.

    Each micro-batch writes partial counts, which the table sums. No streaming state or watermark
    is needed, and late records are always counted in their original window.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{self.folder}/table",
            "interval_start timestamp_ntz, token string, token_count bigint",
            ["interval_start", "token"],
            totals=["token_count"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("arrived_at", "payload")

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(interval_counts(batch_df), batch_id, unique=True)

    def result(self) -> DataFrame:
        return self.table.read()


class TokenStore(UpdatingJob):
    """Store each token's count for the latest interval in which it appears.

    Each item records its interval, so the store is the only state: one row per token. A
    micro-batch upserts only the items that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        mirror: Mirror | None = None,
    ):
        super().__init__(spark, folder)
        self.stores = Stores(
            spark, f"{self.folder}/stores", mirror, "interval_start timestamp_ntz"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("arrived_at", "payload")

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        counts = interval_counts(batch_df).withColumnRenamed("token", "item_key")
        latest = get_latest_records(counts, ["item_key"], ["interval_start"])
        updates = (
            latest if self.stores.table.is_new() else self._changes(materialize(latest))
        )
        item_columns = {
            "store_name": lit(TOKEN_STORE),
            "item_value": col("token_count"),
        }
        self.stores.put(updates.withColumns(item_columns), batch_id, unique=True)

    def _changes(self, incoming: Materialized) -> DataFrame:
        """Compute upserts: a newer interval replaces the stored count; the same one adds to it."""
        stored = self.stores.table.read(incoming.lookup.select("item_key")).select(
            "item_key",
            col("interval_start").alias("stored_start"),
            col("item_value").cast("bigint").alias("stored_count"),
        )
        start = col("interval_start")
        stored_start = col("stored_start")
        prior_count = when(start == stored_start, col("stored_count")).otherwise(0)
        return (
            incoming.rows.join(stored, "item_key", "left")
            .where(stored_start.isNull() | (start >= stored_start))
            .withColumn("token_count", col("token_count") + prior_count)
        )

    def result(self) -> DataFrame:
        return self.stores.store(TOKEN_STORE)


class RunningCounts(RunningAggregate):
    """Maintain a cumulative count per token since the job's first run."""

    state = "large"
    key = ["token"]
    schema = "token string, token_count bigint"

    def transform(self, source: DataFrame) -> DataFrame:
        return token_counts(source)


class FrequentTokens(UpdatingJob):
    """Track tokens with a relative frequency of at least `share`, using a fixed-size sketch.

    Counts are underestimated by at most `share / 4` of the total token count. Tokens with a
    relative frequency below `0.75 * share` are never reported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, share: float = 0.001
    ):
        super().__init__(spark, folder)
        self.share = share
        self.counters = math.ceil(4 / share)
        self.summary = Table(spark, f"{self.folder}/summary", FREQUENCY_SUMMARY_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("payload")

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        merged = merge_frequencies(
            self.summary.read(), token_counts(batch_df), self.counters
        )
        self.summary.replace(merged, batch_id)

    def result(self) -> DataFrame:
        return frequent_tokens(self.summary.read(), self.share, self.counters)


def start_token_store(
    spark: SparkSession,
    application: str,
    stream: str,
    location: str,
    *,
    target: str | None = None,
    start: str = "earliest",
    interval: str | None = None,
    connector: ShardConnector | None = None,
    mirror: Mirror | None = None,
) -> tuple[TokenStore, StreamingQuery]:
    """Start a query that counts tokens in the sharded `stream` at `location`.

    The checkpoint and store are persisted in `<target>/<application>`. `target` defaults to
    `spark.checkpoint.dir`; a ValueError is raised if neither is set. Reusing an application name
    resumes from its checkpoint, while a different name consumes the stream independently.
    """
    required_args = {"application": application, "stream": stream, "location": location}
    if missing := [name for name, value in required_args.items() if not value]:
        raise ValueError(f"missing arguments: {', '.join(missing)}")
    job = TokenStore(spark, get_application_folder(spark, application, target), mirror)
    records = subscribe(job, open_stream(stream, location, connector), start)
    return job, job.start(records, interval)


def stream_token_interval_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tokens in the sharded stream per two-second window, retaining the full history."""
    return drain_stored_records(IntervalCounts(spark, output_dir), data_dir)


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the heavy hitters (at least 0.1% of all tokens) using a fixed-size sketch."""
    return drain_stored_records(FrequentTokens(spark, output_dir), data_dir)
