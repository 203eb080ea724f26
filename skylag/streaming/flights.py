"""Streaming ingestion of the flight topic into tables, with or without deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, sha2, unhex, when

from skylag.operators.fields import TYPED_FLIGHT_SCHEMA, to_typed_records
from skylag.operators.messages import decode_flights, is_void
from skylag.schema import FIELDS, TABLE_SCHEMAS
from skylag.scratch import compact_partitions
from skylag.sinks.tables import BatchId, DatePartitionedTable, Table
from skylag.sources.tables import stream_table
from skylag.streaming.job import AppendingJob, UpdatingJob, cached


class FlightLanding(UpdatingJob):
    """Ingests each message exactly once: typed and partitioned by flight date, or quarantined raw."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"message_id bigint, outcome string, {TYPED_FLIGHT_SCHEMA}"
        self.landed = DatePartitionedTable(
            spark, f"{self.folder}/landed", schema, day="flight_date"
        )
        self.quarantine = Table(
            spark, f"{self.folder}/quarantine", f"{schema}, payload binary"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        decoded = decode_flights(source, keep=["message_id", "payload"])
        flagged = decoded.withColumn("is_void", is_void())
        is_date_null = col("flight_date").isNull()
        outcome = (
            when(col("is_void"), "void")
            .when(is_date_null, "bad_date")
            .otherwise("landed")
        )
        return to_typed_records(
            flagged, keep=["message_id", "payload", "is_void"]
        ).withColumns(
            {"outcome": outcome, "payload": when(is_date_null, col("payload"))}
        )

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        is_valid = col("outcome") == "landed"
        with cached(rows):
            self.landed.append(rows.where(is_valid), batch)
            self.quarantine.append(compact_partitions(rows.where(~is_valid)), batch)

    def result(self) -> DataFrame:
        """Return every message with its `outcome`: `landed`, `bad_date` or `void`."""
        return self.landed.read().unionByName(self.quarantine.read().drop("payload"))


def _deduplicate_batch_payloads(messages: DataFrame) -> DataFrame:
    """Return the payloads, deduplicated within each Arrow batch.

    Streaming `dropDuplicates` has no map-side step. This pass reduces the duplicates of a hot
    payload by a factor of about 10,000 before they are shuffled to the single task for its hash.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["payload"].unique()], schema=batch.schema)

    return messages.select("payload").mapInArrow(deduplicate, "payload binary")


class DistinctMessages(AppendingJob):
    """Emits the first occurrence of each payload that contains a flight.

    Duplicates can arrive arbitrarily late, so payload hashes are kept in state indefinitely.
    """

    state = "large"
    schema = f"payload_hash string, {TABLE_SCHEMAS['flights']}"

    def transform(self, source: DataFrame) -> DataFrame:
        hashed = _deduplicate_batch_payloads(source).withColumn(
            "digest", unhex(sha2("payload", 256))
        )
        return (
            decode_flights(hashed, keep=["digest"])
            .where(~is_void())
            .dropDuplicates(["digest"])
            .select(lower(F.hex("digest")).alias("payload_hash"), *FIELDS)
        )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each distinct flight message once, dropping duplicates caused by retries."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return DistinctMessages(spark, output_dir).drain(messages).result()
