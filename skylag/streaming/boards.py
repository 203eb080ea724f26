"""Running delay aggregates in keyed tables. Each micro-batch upserts only the changed groups.

No watermark is set, so late messages are always included. The state is one small row per group
and grows with the number of routes and days, not with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window

from skylag.operators.fields import parse_flights
from skylag.operators.messages import decode_flights
from skylag.operators.ranking import ROUTE_CARRIER, mean_delays, with_ranks
from skylag.sources.tables import stream_table
from skylag.streaming.job import RunningAggregate

SLIDING_DAYS = 7


class RouteCarrierMeans(RunningAggregate):
    """Mean arrival delay per route and carrier."""

    key = ROUTE_CARRIER.codes
    schema = (
        "origin string, dest string, unique_carrier string, "
        "avg_delay double, flight_count bigint, delay_count bigint"
    )

    def transform(self, source: DataFrame) -> DataFrame:
        flights = decode_flights(source, [*self.key, "arr_delay"]).where(
            ROUTE_CARRIER.competes()
        )
        return mean_delays(flights, self.key, "arr_delay")


class DailyOriginDelay(RunningAggregate):
    """Departure counts and delay statistics per origin airport and flight date."""

    key = ["flight_date", "origin"]
    schema = (
        "flight_date date, origin string, flight_count bigint, delay_count bigint, "
        "avg_delay double, max_delay double"
    )

    def transform(self, source: DataFrame) -> DataFrame:
        flights = parse_flights(
            decode_flights(source, [*self.key, "dep_delay"]), self.key, ["dep_delay"]
        )
        return flights.groupBy(*self.key).agg(
            count("*").alias("flight_count"),
            count("dep_delay").alias("delay_count"),
            avg("dep_delay").alias("avg_delay"),
            F.max("dep_delay").alias("max_delay"),
        )


class SlidingCarrierDelay(RunningAggregate):
    """Mean arrival delay per carrier over a seven-day sliding window on `appended_at`."""

    key = ["window_start", "unique_carrier"]
    schema = (
        "window_start date, unique_carrier string, delay_count bigint, avg_delay double"
    )

    def transform(self, source: DataFrame) -> DataFrame:
        fields = ["unique_carrier", "arr_delay"]
        flights = parse_flights(
            decode_flights(source, fields, ["appended_at"]), ["appended_at", *fields]
        )
        sliding_window = window("appended_at", f"{SLIDING_DAYS} days", "1 day")
        return (
            flights.groupBy(sliding_window, "unique_carrier")
            .agg(count("*").alias("delay_count"), avg("arr_delay").alias("avg_delay"))
            .withColumn("window_start", col("window.start").cast("date"))
        )

    def result(self) -> DataFrame:
        return with_ranks(super().result(), ["window_start"], "unique_carrier")


def stream_route_carrier_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running mean arrival delay per route and carrier."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return RouteCarrierMeans(spark, output_dir).drain(messages).result()


def stream_daily_origin_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily departure delay statistics per airport; late messages update past days."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return DailyOriginDelay(spark, output_dir).drain(messages).result()


def stream_sliding_carrier_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank carriers by the mean arrival delay reported in each seven-day window, sliding daily."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return SlidingCarrierDelay(spark, output_dir).drain(messages).result()
