"""Append-only itineraries built from messages that arrive within the allowed lateness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from skylag.functions.times import calendar_day
from skylag.operators.itineraries import REPORT_SCHEMA, pair_legs
from skylag.operators.legs import (
    LEG_FIELDS,
    LEG_SCHEMA,
    DEFAULT_TRIP_RULES,
    TripRules,
    connection_columns,
    is_valid_leg,
    flights_to_legs,
    materialize_best_legs,
)
from skylag.sinks.tables import BatchId, Table
from skylag.sources.topics import Topic
from skylag.streaming.closing import WAIT_DAYS, ClosingJob


class TimelyItineraries(ClosingJob):
    """Append itineraries once both legs' daily windows have closed, then evict their state."""

    fields = LEG_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        wait_days: int = WAIT_DAYS,
        rules: TripRules = DEFAULT_TRIP_RULES,
        *,
        topic: Topic | None = None,
    ):
        super().__init__(spark, folder, topic, wait_days)
        self.rules = rules
        self.report = Table(spark, f"{self.folder}/report", REPORT_SCHEMA)
        self.open_legs = Table(spark, f"{self.folder}/open_legs", LEG_SCHEMA)

    def selection(self) -> str:
        return f"{self.wait_days}, {self.rules}"

    def advance(
        self, flights: DataFrame, first_open_day: date, batch_id: BatchId
    ) -> None:
        legs = flights_to_legs(flights, self.rules).where(is_valid_leg())
        best_legs = materialize_best_legs(legs.unionByName(self.open_legs.read()))
        last_leg_day = date_add(
            connection_columns(self.rules)["travel_date"], self.rules.stay_days
        )
        is_closed = last_leg_day < calendar_day(first_open_day)
        # Write the report before evicting its legs from state, so a replay can still read them.
        if not best_legs.rows.where(is_closed).isEmpty():
            self.report.append(
                pair_legs(best_legs.where(is_closed), self.rules), batch_id
            )
        self.open_legs.replace(best_legs.rows.where(~is_closed), batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


def stream_timely_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each itinerary once, using messages that arrive within two days of the flight date."""
    return TimelyItineraries.over_stored_topic(spark, data_dir, output_dir)
