"""Jobs that clean flight records, and repair and redrive quarantined messages."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    pmod,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from skylag.functions.conditions import all_not_null
from skylag.functions.parsing import (
    parse_actual_clock,
    parse_clock,
    parse_date,
    parse_delay,
)
from skylag.functions.times import MINUTES_PER_DAY, to_timestamp_ntz
from skylag.operators.fields import select_evaluated_once
from skylag.operators.joins import lookup_join
from skylag.operators.messages import decode_flights, decode_leniently, encode_flights
from skylag.schema import FIELDS, FLIGHT_KEY
from skylag.scratch import compact_partitions, materialize, new_scratch_path
from skylag.sinks.tables import Table
from skylag.sources.tables import read_table
from skylag.sources.topics import FolderTopic, Topic

# Clock times have no date, so assume that a flight is at most this many minutes early.
MAX_EARLY_MINUTES = 120

_RAW_MESSAGE_SCHEMA = "message_id bigint, payload binary"


def _normalize_code(col_name: str) -> Column:
    upper = translate(trim(col_name), string.ascii_lowercase, string.ascii_uppercase)
    return nullif(upper, lit(""))


def _impute_delay(event: str) -> Column:
    """Return the reported `dep` or `arr` delay, falling back to one derived from clock times."""
    diff_minutes = parse_actual_clock(col(f"{event}_time")) - parse_clock(
        col(f"crs_{event}_time")
    )
    imputed_delay = (
        pmod(diff_minutes + MAX_EARLY_MINUTES, MINUTES_PER_DAY) - MAX_EARLY_MINUTES
    )
    return coalesce(parse_delay(col(f"{event}_delay")), imputed_delay)


def clean_flight_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated flight history with normalized codes and imputed delays.

    Rows missing a valid date or a code, and all rows of a flight with conflicting records, are
    written unchanged to the `quarantine` directory with a rejection reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "clean-history")
    flight_date = parse_date(col("flight_date"))
    cleaned_cols = {
        "flight_date": flight_date,
        **{
            name: _normalize_code(name)
            for name in ("unique_carrier", "flight_num", "origin", "dest")
        },
        "sched_dep": to_timestamp_ntz(flight_date, parse_clock(col("crs_dep_time"))),
        "dep_delay": _impute_delay("dep"),
        "arr_delay": _impute_delay("arr"),
    }
    flights = read_table(spark, data_dir, "flights").withColumn("raw", struct(*FIELDS))
    cleaned = select_evaluated_once(flights, ["raw"], **cleaned_cols)
    is_valid = all_not_null([*FLIGHT_KEY, "dest"])
    versions = materialize(cleaned.where(is_valid).groupBy(*cleaned_cols).count()).rows
    conflicting_keys = materialize(
        versions.groupBy(*FLIGHT_KEY)
        .agg(count("*").alias("versions"))
        .where("versions > 1")
    )
    reason = when(~is_valid, "unusable").when(col("versions") > 1, "conflicting")
    flagged = lookup_join(cleaned, conflicting_keys, FLIGHT_KEY, "left").select(
        "raw.*", reason.alias("reason")
    )
    compact_partitions(flagged.dropna(subset="reason")).write.parquet(
        f"{output_dir}/quarantine"
    )
    consistent = lookup_join(versions, conflicting_keys, FLIGHT_KEY, "left_anti")
    history = consistent.select(*cleaned_cols, col("count").alias("row_count"))
    return materialize(history, f"{output_dir}/history").rows


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return `message_id` and a re-encoded `payload` for messages with a recoverable flight date.

    JSON keys are case-insensitive, the payload may be a CSV export line, and the date may be
    formatted as MM/dd/yyyy or yyyyMMdd.
    """
    iso_date = regexp_replace(
        "flight_date", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"
    )
    iso_date = regexp_replace(
        iso_date, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
    )
    flights = decode_leniently(messages, ["message_id"]).withColumn(
        "flight_date", iso_date
    )
    valid_flights = flights.where(parse_date(col("flight_date")).isNotNull())
    return encode_flights(valid_flights, ["message_id"])


def redrive(quarantine: Table, republished: Table, topic: Topic) -> None:
    """Republish repairable messages and move them from `quarantine` to `republished`.

    A message is sent twice only if a crash occurs between publishing and recording it.
    """

    def read_pending() -> DataFrame:
        return quarantine.read().join(republished.read(), "message_id", "left_anti")

    repaired = materialize(repair_messages(read_pending())).rows
    topic.publish(repaired)
    republished.append(repaired)
    quarantine.replace(read_pending())


def redrive_quarantined_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Quarantine messages without a valid flight date, and republish those that can be repaired.

    Each such message is reported as `republished`, with its repaired fields, or as `dead`. Reruns
    on the same output directory process only new messages.
    """
    output_dir = output_dir or new_scratch_path(spark, "redrive")
    quarantine, republished = (
        Table(spark, f"{output_dir}/{name}", _RAW_MESSAGE_SCHEMA)
        for name in ("quarantine", "republished")
    )
    messages = read_table(spark, data_dir, "flight_messages")
    decoded = decode_flights(messages, ["flight_date"], keep=["message_id", "payload"])
    invalid = decoded.where(parse_date(col("flight_date")).isNull())
    processed = quarantine.read().union(republished.read())
    quarantine.append(
        compact_partitions(invalid.join(processed, "message_id", "left_anti"))
    )
    redrive(quarantine, republished, topic or FolderTopic(f"{output_dir}/topic"))

    redriven = republished.read().withColumn("outcome", lit("republished"))
    dead_letters = quarantine.read().select("message_id", lit("dead").alias("outcome"))
    flights = decode_flights(redriven, keep=["message_id", "outcome"])
    return flights.unionByName(dead_letters, allowMissingColumns=True)
