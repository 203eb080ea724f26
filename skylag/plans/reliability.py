"""Reliability reports: cancellations, diversions, chronic lateness and ranking significance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    lead,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_samp,
    when,
)

from skylag.functions.parsing import parse_actual_clock
from skylag.operators.fields import scheduled_departure, parse_flights
from skylag.operators.joins import lookup_join
from skylag.operators.ranking import with_ranks
from skylag.schema import LATE_THRESHOLD_MINUTES, ROUTE
from skylag.scratch import materialize
from skylag.sources.tables import read_table

SERVICE_KEY = ["unique_carrier", "flight_num", *ROUTE]
ACTUAL_TIME_COLUMNS = ["dep_time", "arr_time"]

# A lead is significant if it exceeds the z-score and both carriers meet the minimum sample size.
SIGNIFICANCE_Z_SCORE = 1.96
SIGNIFICANCE_MIN_FLIGHTS = 30


def _classify_outcomes(
    flights: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Parse flights with a valid date and derive an `outcome` from their delays and actual times.

    The outcome is `on_time`, `late`, `unreadable` (arrived with an unknown delay), `diverted`
    (departed but did not arrive) or `cancelled`.
    """
    flagged = flights.withColumns(
        {
            f"has_{name}": parse_actual_clock(col(name)).isNotNull()
            for name in ACTUAL_TIME_COLUMNS
        }
    )
    indicator_cols = ["dep_delay", "arr_delay", "has_dep_time", "has_arr_time"]
    outcome = (
        when(col("arr_delay") < LATE_THRESHOLD_MINUTES, "on_time")
        .when(col("arr_delay").isNotNull(), "late")
        .when(col("has_arr_time"), "unreadable")
        .when(col("has_dep_time") | col("dep_delay").isNotNull(), "diverted")
        .otherwise("cancelled")
    )
    parsed = parse_flights(
        flagged, ["flight_date", *required], [*optional, *indicator_cols]
    )
    return parsed.withColumn("outcome", outcome)


def _count(outcome: str) -> Column:
    return count_if(col("outcome") == outcome)


def carrier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers each month by the share of their scheduled flights that arrived on time.

    Unlike a mean, the share does not improve when late flights are cancelled or diverted. Flights
    that arrived with an unknown delay are counted separately and excluded from the share; a
    carrier with only such flights has a null share and ranks last.
    """
    reported_outcomes = ("late", "diverted", "cancelled", "unreadable")
    on_time_share = try_divide(_count("on_time"), count("*") - _count("unreadable"))
    monthly_stats = (
        _classify_outcomes(read_table(spark, data_dir, "flights"), ["unique_carrier"])
        .groupBy(trunc("flight_date", "month").alias("month_start"), "unique_carrier")
        .agg(
            count("*").alias("flight_count"),
            *(
                _count(outcome).alias(f"{outcome}_count")
                for outcome in reported_outcomes
            ),
            on_time_share.alias("on_time_share"),
        )
    )
    sort_key = coalesce(-col("on_time_share"), lit(1))
    return with_ranks(monthly_stats, ["month_start"], "unique_carrier", by=sort_key)


def chronically_late_services(
    spark: SparkSession, data_dir: str, min_flights: int = 10
) -> DataFrame:
    """Return services with at least `min_flights` flights and an on-time share below 50%.

    Each row includes the on-time share of its route. Flights that arrived with an unknown delay
    are excluded.
    """
    service_stats = materialize(
        _classify_outcomes(read_table(spark, data_dir, "flights"), SERVICE_KEY)
        .where(col("outcome") != "unreadable")
        .groupBy(*SERVICE_KEY)
        .agg(
            count("*").alias("flight_count"),
            _count("on_time").alias("on_time"),
            F.max("flight_date").alias("last_flown"),
        )
    ).rows
    route_share = (F.sum("on_time") / F.sum("flight_count")).alias(
        "route_on_time_share"
    )
    route_stats = materialize(service_stats.groupBy(*ROUTE).agg(route_share))
    late_services = service_stats.withColumn(
        "on_time_share", col("on_time") / col("flight_count")
    ).where((col("flight_count") >= min_flights) & (col("on_time_share") < 0.5))
    return lookup_join(late_services, route_stats, ROUTE).select(
        *SERVICE_KEY,
        "last_flown",
        "flight_count",
        "on_time_share",
        "route_on_time_share",
    )


def route_leader_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each route's most punctual carrier has a significant lead over the runner-up.

    Carriers need at least two arrivals to qualify, and routes without a runner-up are omitted.
    The test uses Welch's standard error for the difference in means.
    """
    flights = read_table(spark, data_dir, "flights")
    carrier_stats = (
        parse_flights(flights, [*ROUTE, "unique_carrier", "arr_delay"])
        .groupBy(*ROUTE, "unique_carrier")
        .agg(
            avg("arr_delay").alias("mean"),
            count("*").alias("flights"),
            (var_samp("arr_delay") / count("*")).alias("variance"),
        )
        .where(col("flights") > 1)
    )
    rank_window = Window.partitionBy(*ROUTE).orderBy("mean", "unique_carrier")
    runner_up = lead(struct("unique_carrier", "mean", "flights", "variance")).over(
        rank_window
    )
    mean_diff = col("rival.mean") - col("mean")
    std_error = sqrt(col("rival.variance") + col("variance"))
    has_min_flights = least("flights", "rival.flights") >= SIGNIFICANCE_MIN_FLIGHTS
    return (
        carrier_stats.withColumns(
            {"place": row_number().over(rank_window), "rival": runner_up}
        )
        .where((col("place") == 1) & col("rival").isNotNull())
        .select(
            *ROUTE,
            col("unique_carrier").alias("leader"),
            col("rival.unique_carrier").alias("runner_up"),
            mean_diff.alias("lead_minutes"),
            std_error.alias("standard_error"),
            (has_min_flights & (mean_diff > SIGNIFICANCE_Z_SCORE * std_error)).alias(
                "is_clear"
            ),
        )
    )


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled flight to the next flight that departed on its route, with the wait.

    Ties on scheduled time go to the least delayed flight. Flights are pre-aggregated to one row
    per route and scheduled minute, so window size is bounded by the date range even on busy routes.
    """
    id_cols = ["unique_carrier", "flight_num"]
    join_keys = [*ROUTE, "sched_dep"]
    flights = _classify_outcomes(
        read_table(spark, data_dir, "flights"), [*ROUTE, "crs_dep_time"], id_cols
    )
    flights = flights.withColumn("sched_dep", scheduled_departure())
    candidate = when(
        col("dep_delay").isNotNull(), struct("sched_dep", "dep_delay", *id_cols)
    )
    route_window = Window.partitionBy(*ROUTE).orderBy(desc("sched_dep"))
    next_flight = last("offer", True).over(
        route_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_minutes = (col("next.sched_dep") - col("sched_dep")).cast("bigint") / 60
    replacements = (
        flights.groupBy(*join_keys)
        .agg(F.min(candidate).alias("offer"), _count("cancelled").alias("cancelled"))
        .withColumn("next", next_flight)
        .where("cancelled > 0")
        .select(
            *join_keys,
            col("next.unique_carrier").alias("next_carrier"),
            col("next.flight_num").alias("next_flight_num"),
            col("next.sched_dep").alias("next_sched_dep"),
            (gap_minutes + col("next.dep_delay")).alias("wait_minutes"),
        )
    )
    cancelled = flights.where(col("outcome") == "cancelled").select(
        *id_cols, *join_keys
    )
    rebooked = lookup_join(cancelled, materialize(replacements), join_keys)
    return rebooked.select(*id_cols, *replacements.columns)
