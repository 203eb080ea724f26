"""Two-leg trips in 2008: the best morning flight, then the best afternoon flight two days later.

The best flight has the lowest arrival delay for its route and day. All tied flights are retained.
"""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skylag.functions.conditions import any_of
from skylag.operators import journeys
from skylag.operators.fields import scheduled_departure
from skylag.operators.itineraries import REPORT_COLUMNS, pair_legs
from skylag.operators.legs import (
    DEFAULT_TRIP_RULES,
    best_legs,
    candidate_legs,
    distinct_trips,
    filter_legs_for_trips,
    materialize_best_legs,
    valid_legs,
)
from skylag.scratch import materialize
from skylag.sources.tables import read_table
from skylag.watchlist import TRIPS

WATCHED_DATE_STRINGS = tuple(f"{day:%d/%m/%Y}" for *_, day in TRIPS)
ROUND_TRIP_TOP_N = 10
FLEXIBLE_STAYS = range(1, 8)
MAX_JOURNEY_LEGS = 4


def _read_usable_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_legs(read_table(spark, data_dir, "flights"))


def _select_leg_report(legs: DataFrame) -> DataFrame:
    code_columns = ["origin", "dest", "unique_carrier", "flight_num"]
    return legs.select("leg", *code_columns, scheduled_departure(), "arr_delay")


def leg_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 2008 flights as first legs (departing by noon) and second legs (noon or later)."""
    return _select_leg_report(candidate_legs(read_table(spark, data_dir, "flights")))


def least_delayed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least delayed first and second legs per route and day."""
    return _select_leg_report(best_legs(_read_usable_legs(spark, data_dir)))


def two_leg_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itineraries, each with a key built from its airports and travel date."""
    return pair_legs(materialize_best_legs(_read_usable_legs(spark, data_dir))).drop(
        "travel_date"
    )


def requested_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The itineraries of the trips in `itinerary_requests`, once however often they are asked."""
    trips = materialize(
        distinct_trips(read_table(spark, data_dir, "itinerary_requests"))
    )
    requested_legs = filter_legs_for_trips(
        _read_usable_legs(spark, data_dir), trips.rows
    )
    return pair_legs(materialize_best_legs(requested_legs), trips=trips).drop(
        "itinerary_key"
    )


def _build_date_filter(texts: Sequence[str]) -> Column:
    """Build a date filter for raw flights, matching all rows if any text lacks a full date."""
    flight_dates = []
    for text in texts:
        date_match = re.search(r"\d\d/\d\d/\d{4}", text)
        try:
            day = datetime.strptime(
                date_match[0] if date_match else "", "%d/%m/%Y"
            ).date()
        except ValueError:
            return lit(True)
        flight_dates += [str(day), str(day + timedelta(DEFAULT_TRIP_RULES.stay_days))]
    return col("flight_date").isin(flight_dates)


def itineraries_by_depart_text(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = WATCHED_DATE_STRINGS
) -> DataFrame:
    """Return itineraries whose first departure, as `HH:mm dd/MM/yyyy`, contains any of `texts`."""
    flights = read_table(spark, data_dir, "flights").where(_build_date_filter(texts))
    matches_text = any_of(col("depart_1").contains(text) for text in texts)
    itineraries = pair_legs(
        materialize_best_legs(valid_legs(flights)), first_leg_filter=matches_text
    )
    return itineraries.select(*REPORT_COLUMNS)


def best_via_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stopover with the lowest total delay per origin, destination and travel date."""
    return journeys.best_stopovers(_read_usable_legs(spark, data_dir))


def best_day_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best travel date and mean total delay per origin, stopover and destination."""
    return journeys.best_days(_read_usable_legs(spark, data_dir))


def best_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's ten two-day round-trip destinations with the lowest mean delay."""
    return journeys.best_return_trips(
        _read_usable_legs(spark, data_dir), ROUND_TRIP_TOP_N
    )


def via_itinerary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate itinerary counts and delays by stopover and month."""
    return journeys.stopover_months(_read_usable_legs(spark, data_dir))


def flexible_stay_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stay of one to seven days that minimizes total delay for each request."""
    requests = read_table(spark, data_dir, "itinerary_requests")
    return journeys.best_stays(
        _read_usable_legs(spark, data_dir), requests, FLEXIBLE_STAYS
    )


def least_delay_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs (up to four, via any stopovers), then the lowest delay, per request."""
    flights = read_table(spark, data_dir, "flights")
    requests = read_table(spark, data_dir, "itinerary_requests")
    return journeys.shortest_journeys(flights, requests, MAX_JOURNEY_LEGS)


def unserved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with no matching morning or afternoon flight, per route and leg."""
    requests = read_table(spark, data_dir, "itinerary_requests")
    return journeys.missing_legs(_read_usable_legs(spark, data_dir), requests)
