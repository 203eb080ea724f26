"""Punctuality rankings by mean delay over the stored flight history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from skylag.functions.times import hour_of
from skylag.operators.fields import parse_flights
from skylag.operators.joins import lookup_join
from skylag.operators.ranking import (
    CARRIER,
    ORIGIN_CARRIER,
    ORIGIN_DEST,
    ROUTE_CARRIER,
    WEEKDAY,
    delay_totals,
    pooled_mean,
    rank_flights,
    with_ranks,
)
from skylag.schema import ROUTE
from skylag.scratch import materialize, new_scratch_path
from skylag.sources.tables import read_table

DELAY_COLUMNS = ["dep_delay", "arr_delay"]
SUMMARY_DIMENSIONS = ["day_of_week", "unique_carrier", "origin", "dest"]
SUMMARY_LEVELS = {
    "weekday": WEEKDAY.codes,
    "carrier": CARRIER.codes,
    "origin_carrier": ORIGIN_CARRIER.codes,
    "route": ROUTE,
    "route_carrier": ROUTE_CARRIER.codes,
}


def weekday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days of the week by mean arrival delay, including null and invalid weekday values."""
    return rank_flights(read_table(spark, data_dir, "flights"), WEEKDAY)


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven carriers with the lowest mean arrival delay; null means rank first."""
    return rank_flights(read_table(spark, data_dir, "flights"), CARRIER)


def best_carriers_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean departure delay for each origin."""
    return rank_flights(read_table(spark, data_dir, "flights"), ORIGIN_CARRIER)


def best_dests_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations with the lowest mean departure delay for each origin."""
    return rank_flights(read_table(spark, data_dir, "flights"), ORIGIN_DEST)


def best_carriers_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay for each route."""
    return rank_flights(read_table(spark, data_dir, "flights"), ROUTE_CARRIER)


def watched_route_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten carriers for each route in the `watched_routes` table."""
    watched = materialize(
        read_table(spark, data_dir, "watched_routes").dropna().distinct()
    )
    flights = lookup_join(
        read_table(spark, data_dir, "flights"), watched, ROUTE, "left_semi"
    )
    return rank_flights(flights, ROUTE_CARRIER)


def origin_hour_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scheduled departure hours by mean departure delay for each origin."""
    flights = read_table(spark, data_dir, "flights")
    hourly_delays = (
        parse_flights(flights, ["origin", "crs_dep_time", "dep_delay"])
        .groupBy("origin", hour_of(col("crs_dep_time")).alias("dep_hour"))
        .agg(count("*").alias("flight_count"), avg("dep_delay").alias("avg_delay"))
    )
    return with_ranks(hourly_delays, ["origin"], "dep_hour")


def _build_endpoint_struct(airport_col: str, delay_col: str) -> Column:
    return struct(
        col(airport_col).alias("airport"),
        lit(airport_col == "origin").alias("departs"),
        col(f"{delay_col}_sum").alias("delay_sum"),
        col(f"{delay_col}_count").alias("delay_count"),
    )


def airport_traffic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by departures plus arrivals, with the mean delay in each direction."""

    def sum_for(col_name: str, is_departure: bool) -> Column:
        return F.sum(when(col("departs") == is_departure, col(col_name)).otherwise(0))

    route_totals = delay_totals(
        read_table(spark, data_dir, "flights"), ROUTE, DELAY_COLUMNS
    )
    endpoints = array(
        _build_endpoint_struct("origin", "dep_delay"),
        _build_endpoint_struct("dest", "arr_delay"),
    )
    metrics = {
        "departures": sum_for("flight_count", True),
        "arrivals": sum_for("flight_count", False),
        "avg_dep_delay": try_divide(
            sum_for("delay_sum", True), sum_for("delay_count", True)
        ),
        "avg_arr_delay": try_divide(
            sum_for("delay_sum", False), sum_for("delay_count", False)
        ),
    }
    airports = (
        route_totals.select("flight_count", inline(endpoints))
        .where(col("airport").isNotNull())
        .groupBy("airport")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    ranked = with_ranks(
        airports, [], "airport", by=-(col("departures") + col("arrivals"))
    )
    return ranked.select("airport", "place", *metrics)


def _build_summary_level_struct(name: str, group_cols: list[str]) -> Column:
    dimensions = (
        when(lit(dim in group_cols), col(dim)).alias(dim) for dim in SUMMARY_DIMENSIONS
    )
    return struct(lit(name).alias("summary_level"), *dimensions)


def summarize_levels(flights: DataFrame) -> DataFrame:
    """Aggregate once at the finest grain, then roll up counts and mean delays to every level."""
    base_totals = delay_totals(flights, SUMMARY_DIMENSIONS, DELAY_COLUMNS)
    levels = array(
        *(
            _build_summary_level_struct(name, group_cols)
            for name, group_cols in SUMMARY_LEVELS.items()
        )
    )
    return (
        base_totals.select(
            inline(levels), *base_totals.drop(*SUMMARY_DIMENSIONS).columns
        )
        .groupBy("summary_level", *SUMMARY_DIMENSIONS)
        .agg(
            F.sum("flight_count").alias("flight_count"),
            *(
                pooled_mean(delay_col).alias(f"avg_{delay_col}")
                for delay_col in DELAY_COLUMNS
            ),
        )
    )


def delay_summary_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table of flight counts and mean delays at every level that the rankings use."""
    output_dir = output_dir or new_scratch_path(spark, "summary")
    summary = summarize_levels(read_table(spark, data_dir, "flights"))
    return materialize(summary, f"{output_dir}/delay_summary").rows
