"""Delay trends and peer comparisons. Window functions run only on pre-aggregated data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    lag,
    trunc,
    unix_date,
    when,
)

from skylag.operators.fields import parse_flights
from skylag.operators.ranking import with_ranks
from skylag.schema import ROUTE
from skylag.sources.tables import read_table

TRAILING_DAYS = 28


def _aggregate_arrival_delays(flights: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        parse_flights(flights, [*group_cols, "arr_delay"])
        .groupBy(*group_cols)
        .agg(count("*").alias("flights"), F.sum("arr_delay").alias("minutes"))
    )


def monthly_carrier_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers each month by mean arrival delay, including their previous month's rank."""
    flights = read_table(spark, data_dir, "flights")
    monthly_delays = (
        parse_flights(flights, ["unique_carrier", "flight_date", "arr_delay"])
        .groupBy(trunc("flight_date", "month").alias("month_start"), "unique_carrier")
        .agg(avg("arr_delay").alias("avg_delay"))
    )
    carrier_window = Window.partitionBy("unique_carrier").orderBy("month_start")
    is_consecutive = lag("month_start").over(carrier_window) == add_months(
        "month_start", -1
    )
    previous_rank = when(is_consecutive, lag("place").over(carrier_window))
    ranked = with_ranks(monthly_delays, ["month_start"], "unique_carrier")
    return ranked.withColumn("previous_place", previous_rank)


def route_adjusted_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's mean arrival delay with the overall mean on the same routes and days.

    Only route-days with at least two carriers are included, which controls for the airports a
    carrier serves.
    """
    route_day_cols = [*ROUTE, "flight_date"]
    totals = _aggregate_arrival_delays(
        read_table(spark, data_dir, "flights"), [*route_day_cols, "unique_carrier"]
    )
    peer_window = Window.partitionBy(*route_day_cols)
    benchmarked = totals.withColumns(
        {
            "carriers": count("*").over(peer_window),
            "benchmark": F.sum("minutes").over(peer_window)
            / F.sum("flights").over(peer_window),
        }
    ).where(col("carriers") > 1)
    flight_count = F.sum("flights")
    return benchmarked.groupBy("unique_carrier").agg(
        flight_count.alias("flight_count"),
        (F.sum("minutes") / flight_count).alias("avg_delay"),
        (F.sum(col("benchmark") * col("flights")) / flight_count).alias(
            "expected_delay"
        ),
    )


def trailing_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's daily mean arrival delay and the 28-day rolling mean ending that day."""
    daily_totals = _aggregate_arrival_delays(
        read_table(spark, data_dir, "flights"), [*ROUTE, "flight_date"]
    )
    window = (
        Window.partitionBy(*ROUTE)
        .orderBy("day_number")
        .rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    )
    return daily_totals.withColumn("day_number", unix_date("flight_date")).select(
        *ROUTE,
        "flight_date",
        (col("minutes") / col("flights")).alias("day_delay"),
        F.sum("flights").over(window).alias("trailing_count"),
        (F.sum("minutes").over(window) / F.sum("flights").over(window)).alias(
            "trailing_delay"
        ),
    )
