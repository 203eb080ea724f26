"""Data quality metrics for the input feeds: export files, topic messages and shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    struct,
    try_subtract,
    when,
)

from skylag.functions.parsing import parse_date, parse_delay
from skylag.functions.times import SECONDS_PER_HOUR, interval_start
from skylag.operators.messages import parse_flight_reports, member_names
from skylag.schema import FLIGHT_KEY, MESSAGE_ORDER, WIRE_NAMES
from skylag.sources.exports import split_lines
from skylag.sources.tables import read_table


def export_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export file: how many lines publishing would reject, and the date range.

    Lines containing quotes are also counted, because the publisher treats quotes as literal text.
    """
    lines = split_lines(read_table(spark, data_dir, "flight_lines"))
    reason, day = col("reason"), col("day")
    is_accepted = reason.isNull()
    return (
        lines.withColumn("day", when(is_accepted, parse_date(col("flight_date"))))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count(reason).alias("rejected_count"),
            count_if(is_accepted & col("line_text").contains('"')).alias(
                "quoted_count"
            ),
            (count_if(is_accepted) - count(day)).alias("undated_count"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def message_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each JSON member name, when it was seen and whether it is declared.

    Consumers silently ignore unknown members, so a field renamed by a producer only shows up here.
    """
    messages = read_table(spark, data_dir, "flight_messages")
    schema_stats = messages.groupBy(member_names(col("payload")).alias("members")).agg(
        count("*").alias("messages"),
        F.min("appended_at").alias("first"),
        F.max("appended_at").alias("last"),
    )
    return (
        schema_stats.withColumn("member", explode_outer(array_distinct("members")))
        .dropna(subset="member")
        .groupBy(
            "member", col("member").isin(*WIRE_NAMES.values()).alias("is_declared")
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean change and mean lag of arrival delay corrections per carrier.

    This shows which carriers' initial reports should be treated as provisional, and for how long.
    """
    reports = parse_flight_reports(
        read_table(spark, data_dir, "flight_messages"), ["arr_delay"]
    )
    report = struct(*MESSAGE_ORDER, parse_delay(col("arr_delay")).alias("delay"))
    flights = (
        reports.withColumn("report", report)
        .groupBy(*FLIGHT_KEY)
        .agg(F.min("report").alias("first"), F.max("report").alias("last"))
    )
    first, last = col("first"), col("last")
    is_corrected = ~first["delay"].eqNullSafe(last["delay"])
    lag_seconds = (last["appended_at"] - first["appended_at"]).cast("bigint")
    return flights.groupBy("unique_carrier").agg(
        count("*").alias("flight_count"),
        count_if(is_corrected).alias("corrected_count"),
        avg(when(is_corrected, last["delay"] - first["delay"])).alias("avg_change"),
        avg(when(is_corrected, lag_seconds / SECONDS_PER_HOUR)).alias(
            "avg_hours_later"
        ),
    )


def shard_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record count, redeliveries, missing sequence numbers and peak throughput per shard."""
    records = (
        read_table(spark, data_dir, "shard_records")
        .groupBy("shard_name", "sequence_no")
        .agg(count("*").alias("deliveries"), F.min("arrived_at").alias("arrived_at"))
    )
    per_second_stats = records.groupBy(
        "shard_name", interval_start(col("arrived_at"), 1)
    ).agg(
        count("*").alias("records"),
        F.sum("deliveries").alias("deliveries"),
        F.min("sequence_no").alias("first"),
        F.max("sequence_no").alias("last"),
    )
    record_count = F.sum("records")
    return per_second_stats.groupBy("shard_name").agg(
        record_count.alias("record_count"),
        (F.sum("deliveries") - record_count).alias("redelivery_count"),
        (try_subtract(F.max("last"), F.min("first")) - record_count + 1).alias(
            "missing_count"
        ),
        F.max("records").alias("peak_per_second"),
    )
