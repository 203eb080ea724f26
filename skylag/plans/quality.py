"""Data quality reports: unparseable fields, inconsistent values and late-arriving messages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    trim,
)

from skylag.functions.times import MINUTES_PER_DAY, iso_weekday
from skylag.operators.fields import PARSERS, parse_flights
from skylag.operators.messages import decode_flights
from skylag.sources.tables import read_table


def _aggregate_checks_by_carrier(flights: DataFrame, checks: list[Column]) -> DataFrame:
    """Compute all checks in one aggregation, then explode to one row per carrier and check."""
    carriers = flights.groupBy("unique_carrier").agg(array(*checks).alias("findings"))
    return carriers.select("unique_carrier", inline("findings"))


def _build_field_counts(field: str) -> Column:
    value = col(field)
    blank_count = count_if(trim(value) == "")
    valid_count = count(PARSERS[field](value))
    return struct(
        lit(field).alias("field_name"),
        (count("*") - count(value)).alias("null_count"),
        blank_count.alias("blank_count"),
        (count(value) - blank_count - valid_count).alias("invalid_count"),
        valid_count.alias("valid_count"),
    )


def flight_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, invalid and valid values per carrier and date, time or delay field.

    This exposes the values that the rankings silently skip.
    """
    flights = read_table(spark, data_dir, "flights")
    return _aggregate_checks_by_carrier(
        flights, [_build_field_counts(field) for field in PARSERS]
    )


def _is_delay_inconsistent(
    scheduled_col: str, delay_col: str, actual_col: str
) -> Column:
    return (
        col(scheduled_col) + col(delay_col) - col(actual_col)
    ) % MINUTES_PER_DAY != 0


def flight_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per carrier between weekday and date, and between delay and clock times."""
    # A check evaluates to null when an input is missing or invalid, so that row is not tested.
    failure_conditions = {
        "weekday": col("day_of_week") != iso_weekday(col("flight_date")).cast("string"),
        "departure": _is_delay_inconsistent("crs_dep_time", "dep_delay", "dep_time"),
        "arrival": _is_delay_inconsistent("crs_arr_time", "arr_delay", "arr_time"),
    }
    checks = [
        struct(
            lit(name).alias("check_name"),
            count(failed).alias("tested_count"),
            count_if(failed).alias("failed_count"),
        )
        for name, failed in failure_conditions.items()
    ]
    flights = read_table(spark, data_dir, "flights")
    parsed = parse_flights(
        flights, optional=["unique_carrier", "day_of_week", *PARSERS]
    )
    return _aggregate_checks_by_carrier(parsed, checks)


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and cumulative share by lag in days from flight date to topic append.

    This shows how long a streaming job must wait to reach a given level of completeness.
    """
    messages = read_table(spark, data_dir, "flight_messages")
    decoded = decode_flights(messages, ["flight_date"], keep=["appended_at"])
    lag_days = datediff(col("appended_at").cast("date"), "flight_date")
    lag_counts = (
        parse_flights(decoded, ["appended_at", "flight_date"])
        .groupBy(lag_days.alias("lag_days"))
        .agg(count("*").alias("message_count"))
    )
    # Unpartitioned windows are safe here: there is one row per lag, bounded by the date range.
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("message_count").over(cumulative_window) / F.sum(
        "message_count"
    ).over(total_window)
    return lag_counts.withColumn("share_within", share)
