"""Message topics. Every backend returns the columns of `flight_messages`."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from skylag.files import SharedPath
from skylag.functions.times import (
    calendar_day,
    utc_now,
    instant_to_utc_ntz,
    timestamp_ntz_literal,
)
from skylag.schema import TABLE_SCHEMAS
from skylag.sources.tables import stream_files

MESSAGE_SCHEMA = TABLE_SCHEMAS["flight_messages"]


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""

    def read(self, spark: SparkSession, since: date = date.min) -> DataFrame:
        """Batch-read the topic's current messages appended on or after the date `since`."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Append one message per `payload`, blocking until all are written."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports one publisher at a time."""

    path: str
    options: Mapping[str, str] | None = None

    # Low bits of `monotonically_increasing_id` that hold the row number, below the partition ID.
    OFFSET_BITS = 33

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, MESSAGE_SCHEMA, self.options)

    def read(self, spark: SparkSession, since: date = date.min) -> DataFrame:
        messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        is_recent = col("appended_at").cast("date") >= calendar_day(since)
        return messages_df if since == date.min else messages_df.where(is_recent)

    def publish(self, payloads_df: DataFrame) -> None:
        """Append to a new topic partition per task, so IDs stay unique without a shuffle."""
        first_partition = self._next_partition(payloads_df.sparkSession)
        payloads_df.select(
            (
                monotonically_increasing_id() + (first_partition << self.OFFSET_BITS)
            ).alias("message_id"),
            (spark_partition_id() + first_partition).alias("partition_no"),
            timestamp_ntz_literal(utc_now()).alias("appended_at"),
            "payload",
        ).write.mode("append").parquet(self.path)

    def _next_partition(self, spark: SparkSession) -> int:
        if not SharedPath(spark, self.path).exists():
            return 0
        (max_id,) = self.read(spark).agg(F.max("message_id")).first()
        return 0 if max_id is None else (max_id >> self.OFFSET_BITS) + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka` package on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    # Low bits of a message ID that hold the offset. The high bits hold the partition.
    OFFSET_BITS = 46

    # Splits large Kafka partitions across tasks and caps a micro-batch at one full task per core.
    MESSAGES_PER_TASK = 5_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        max_offsets = spark.sparkContext.defaultParallelism * self.MESSAGES_PER_TASK
        options = {"maxOffsetsPerTrigger": str(max_offsets), **self._subscription()}
        return self._messages(spark.readStream.load(format="kafka", **options))

    def read(self, spark: SparkSession, since: date = date.min) -> DataFrame:
        epoch_seconds = max(0, int(datetime.combine(since, time(), UTC).timestamp()))
        options = self._subscription() | {
            "startingTimestamp": str(1000 * epoch_seconds),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return self._messages(spark.read.load(format="kafka", **options))

    def publish(self, payloads_df: DataFrame) -> None:
        sink_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        values_df = payloads_df.select(col("payload").alias("value"))
        values_df.write.save(
            format="kafka", mode="append", **{**sink_options, **self.options}
        )

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.MESSAGES_PER_TASK),
            **self.options,
        }

    def _messages(self, records_df: DataFrame) -> DataFrame:
        partition_base_id = shiftleft(col("partition").cast("bigint"), self.OFFSET_BITS)
        return records_df.select(
            (partition_base_id + col("offset")).alias("message_id"),
            col("partition").alias("partition_no"),
            instant_to_utc_ntz(col("timestamp")).alias("appended_at"),
            col("value").alias("payload"),
        )


def open_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open a Kafka topic for `kafka://host:port,host:port/name`, or a folder topic otherwise."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(uri, options)
    topic_name = parsed_uri.path.strip("/")
    if not parsed_uri.netloc or not topic_name:
        raise ValueError(f"expected kafka://servers/topic, got {uri}")
    return KafkaTopic(parsed_uri.netloc, topic_name, options or {})
