"""Ingestion jobs that move flights between export files, the topic and the history table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from skylag.functions.conditions import all_not_null
from skylag.operators.extremes import get_latest_records
from skylag.operators.fields import to_typed_records
from skylag.operators.joins import lookup_join, intersect_keys
from skylag.operators.messages import decode_flights, encode_flights, is_void
from skylag.schema import FIELDS, FLIGHT_KEY, MESSAGE_ORDER
from skylag.scratch import materialize, new_scratch_path, temporary_scratch
from skylag.sinks.quarantine import QuarantineResult, write_with_quarantine
from skylag.sources.exports import parse_csv_lines, split_lines
from skylag.sources.tables import read_table
from skylag.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Counts of the lines sent and quarantined by `publish_lines`."""

    sent: int = 0
    quarantined: int = 0


def publish_lines(lines: DataFrame, topic: Topic, quarantine_dir: str) -> PublishResult:
    """Publish one message per export line, appending short and blank lines to `quarantine_dir`.

    Fields are sent unchanged, leaving validation to consumers. The lines are read and split once.
    Rejected lines are quarantined only after all messages are written, so retrying a failed
    publish does not duplicate them.
    """
    is_rejected = col("reason").isNotNull()
    with temporary_scratch(lines.sparkSession):
        parsed = materialize(
            split_lines(lines).withColumn(
                "line_text", when(is_rejected, col("line_text"))
            ),
            sent=count_if(~is_rejected),
            quarantined=count_if(is_rejected),
        )
        topic.publish(encode_flights(parsed.rows.where(~is_rejected)))
        rejected_lines = parsed.rows.where(is_rejected).select(*lines.columns, "reason")
        rejected_lines.write.parquet(quarantine_dir, "append")
    result = PublishResult(
        **{name: count or 0 for name, count in parsed.metrics.items()}
    )
    log.info(
        "sent %d messages and quarantined %d lines", result.sent, result.quarantined
    )
    return result


def read_published_flights(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the topic and return each `message` as text, with its twelve decoded fields."""
    messages = topic.read(spark).withColumn("message", col("payload").cast("string"))
    return decode_flights(messages, keep=["message"])


def load_csv_lines(lines: DataFrame, output_dir: str) -> QuarantineResult:
    """Parse export lines as CSV, write the flights and quarantine malformed lines."""
    return write_with_quarantine(parse_csv_lines(lines), output_dir, raw="line_text")


def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, departure and delays of every stored flight; invalid values become null."""
    return to_typed_records(read_table(spark, data_dir, "flights"))


def decode_flight_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every message; if all twelve fields are null, flag it and quarantine the payload."""
    output_dir = output_dir or new_scratch_path(spark, "decoded")
    messages = read_table(spark, data_dir, "flight_messages")
    decoded = decode_flights(messages, keep=["message_id", "payload"])
    flagged = decoded.withColumn("reason", when(is_void(), "void"))
    result = write_with_quarantine(flagged, f"{output_dir}/messages", raw="payload")
    all_messages = result.accepted.unionByName(
        result.quarantined.drop("payload", "reason")
    )
    return all_messages.withColumn("is_void", is_void())


def replay_flights_to_topic(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Republish the flight history so consumers can rebuild state, then read the topic back."""
    topic = topic or FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish(encode_flights(read_table(spark, data_dir, "flights")))
    return read_published_flights(spark, topic)


def merge_reports(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert each flight's latest report into the history and add an `outcome` column.

    Matching flights are found using only the key columns. As long as there are few matches, this
    avoids shuffling the wide history rows.
    """
    latest = materialize(
        get_latest_records(reports, FLIGHT_KEY, MESSAGE_ORDER).select(*FIELDS)
    ).rows
    matched_keys = materialize(intersect_keys(flights, latest, FLIGHT_KEY))
    unchanged = lookup_join(flights, matched_keys, FLIGHT_KEY, "left_anti")
    updated_keys = matched_keys.lookup.withColumn("outcome", lit("updated"))
    upserts = latest.join(updated_keys, FLIGHT_KEY, "left").fillna(
        {"outcome": "inserted"}
    )
    return (
        unchanged.withColumn("outcome", lit("kept"))
        .unionByName(upserts)
        .select(*FIELDS, "outcome")
    )


def merge_flight_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each flight's latest report from the topic into the history and write the result.

    Messages with an incomplete flight key are quarantined.
    """
    output_dir = output_dir or new_scratch_path(spark, "history")
    messages = read_table(spark, data_dir, "flight_messages")
    decoded = decode_flights(messages, keep=[*MESSAGE_ORDER, "payload"])
    flagged = decoded.withColumn(
        "reason", when(~all_not_null(FLIGHT_KEY), "no_flight_key")
    )
    reports = write_with_quarantine(
        flagged, f"{output_dir}/messages", raw="payload"
    ).accepted
    merged = merge_reports(read_table(spark, data_dir, "flights"), reports)
    return materialize(merged, f"{output_dir}/flights.parquet").rows


def unpublished_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export lines whose twelve fields match no message, so they can be republished."""
    # A comma inside a message field adds a delimiter, so the key cannot match a twelve-field line.
    join_key = concat_ws(",", *FIELDS).alias("content")
    flights = decode_flights(read_table(spark, data_dir, "flight_messages"))
    published = materialize(
        flights.where(all_not_null(FIELDS)).select(join_key).distinct()
    )
    lines = read_table(spark, data_dir, "flight_lines")
    valid_lines = (
        split_lines(lines)
        .where(col("reason").isNull())
        .select(*lines.columns, join_key)
    )
    return lookup_join(valid_lines, published, ["content"], "left_anti").drop("content")
