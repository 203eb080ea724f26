"""Derive candidate legs for two-leg trips and select those with the lowest delay."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, stack, when

from skylag.functions.conditions import all_not_null, is_in_tuples
from skylag.operators.extremes import min_per_group, filter_to_group_min
from skylag.operators.fields import parse_flights
from skylag.operators.joins import lookup_join
from skylag.schema import FLIGHT_KEY
from skylag.scratch import Materialized, compact_partitions, materialize

FIRST, SECOND = 1, 2

# Grouping key for a slot: the set of flights compared when selecting the best leg.
SLOT_KEY = ["leg", "origin", "dest", "flight_date"]

# Flights with the same slot and departure time share a key in the itinerary store.
DEPARTURE_KEY = [*SLOT_KEY, "crs_dep_time"]

# Join key between first and second legs.
CONNECTION_KEY = ["via", "travel_date"]

TRIP_KEY = ["origin", "via", "dest", "travel_date"]

# Flight columns needed to build legs.
LEG_FIELDS = [*FLIGHT_KEY, "dest", "crs_dep_time", "arr_delay"]

LEG_SCHEMA = (
    "leg int, origin string, dest string, flight_date date, unique_carrier string, "
    "flight_num string, crs_dep_time int, arr_delay double"
)

Trip = tuple[str, str, str, date]


@dataclass(frozen=True)
class TripRules:
    """Scheduling constraints for a two-leg trip.

    Both legs fly between `first_day` and `last_day`, `stay_days` apart. First legs are scheduled
    at or before `split_minute` and second legs at or after it, so a flight at exactly that time
    can be either.
    """

    first_day: date = date(2008, 1, 1)
    last_day: date = date(2008, 12, 31)
    split_minute: int = 12 * 60
    stay_days: int = 2

    def in_period(self) -> Column:
        """Check that `flight_date` is within the period, inclusive.

        Valid date strings sort chronologically, so this also works on raw data and can be pushed
        down to the scan.
        """
        return col("flight_date").between(str(self.first_day), str(self.last_day))


DEFAULT_TRIP_RULES = TripRules()


def flights_to_legs(
    flights: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Explode each typed flight into one `LEG_SCHEMA` row per leg its schedule qualifies for."""
    leg_numbers = (
        when(col("crs_dep_time") < rules.split_minute, lit([FIRST]))
        .when(col("crs_dep_time") > rules.split_minute, lit([SECOND]))
        .otherwise(lit([FIRST, SECOND]))
    )
    return (
        flights.where(rules.in_period() & col("crs_dep_time").isNotNull())
        .withColumn("leg", explode(leg_numbers))
        .select(*SLOT_KEY, "unique_carrier", "flight_num", "crs_dep_time", "arr_delay")
    )


def candidate_legs(
    flights: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Build legs from raw flights, dropping flights outside the period before parsing."""
    return flights_to_legs(
        parse_flights(flights.where(rules.in_period()), optional=LEG_FIELDS), rules
    )


def is_valid_leg() -> Column:
    """Check that a leg's airports and arrival delay are non-null."""
    return all_not_null(["origin", "dest", "arr_delay"])


def valid_legs(flights: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES) -> DataFrame:
    return candidate_legs(flights, rules).where(is_valid_leg())


def min_delay_per_slot(legs: DataFrame) -> DataFrame:
    """Return the minimum `arr_delay` per slot. Output scales with routes and days, not flights."""
    return min_per_group(legs, SLOT_KEY, "arr_delay")


def best_legs(legs: DataFrame) -> DataFrame:
    """Return all legs with the minimum delay in their slot."""
    return filter_to_group_min(legs, SLOT_KEY, "arr_delay")


def materialize_best_legs(legs: DataFrame) -> Materialized:
    """Materialize the `best_legs` for joining into itineraries."""
    return materialize(compact_partitions(best_legs(legs)))


def connection_columns(rules: TripRules = DEFAULT_TRIP_RULES) -> dict[str, Column]:
    """Return expressions for the stopover and travel date of the trips a leg can belong to."""
    is_first = col("leg") == FIRST
    return {
        "via": when(is_first, col("dest")).otherwise(col("origin")),
        "travel_date": date_sub(
            "flight_date", when(is_first, 0).otherwise(rules.stay_days)
        ),
    }


def select_first_legs(
    legs: DataFrame, *keep: Column | str, **detail_exprs: Column
) -> DataFrame:
    """Project first legs to trip columns: origin, via, travel_date and `<name>_1` per detail."""
    return legs.where(col("leg") == FIRST).select(
        "origin",
        col("dest").alias("via"),
        col("flight_date").alias("travel_date"),
        *keep,
        *(expr.alias(f"{name}_1") for name, expr in detail_exprs.items()),
    )


def select_second_legs(
    legs: DataFrame, rules: TripRules, *keep: Column | str, **detail_exprs: Column
) -> DataFrame:
    """Project second legs to trip columns: via, dest, travel_date and `<name>_2` per detail."""
    return legs.where(col("leg") == SECOND).select(
        col("origin").alias("via"),
        "dest",
        date_sub("flight_date", rules.stay_days).alias("travel_date"),
        *keep,
        *(expr.alias(f"{name}_2") for name, expr in detail_exprs.items()),
    )


def distinct_trips(requests: DataFrame) -> DataFrame:
    """Deduplicate the requested trips, dropping those with a null key column."""
    return requests.select(*TRIP_KEY).where(all_not_null(TRIP_KEY)).distinct()


def required_slots(
    trips: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Return two rows per trip, holding the `SLOT_KEY` of each leg."""
    second_leg_date = date_add("travel_date", rules.stay_days)
    stacked_slots = stack(
        lit(2),
        *(lit(FIRST), "origin", "via", "travel_date"),
        *(lit(SECOND), "via", "dest", second_leg_date),
    )
    return trips.select(stacked_slots.alias(*SLOT_KEY))


def filter_legs_for_trips(
    legs: DataFrame, trips: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Filter legs to the slots required by `trips`."""
    slots = materialize(required_slots(trips, rules).dropna().distinct())
    return lookup_join(legs, slots, SLOT_KEY, "left_semi")


def filter_flights_for_trips(
    flights: DataFrame, trips: Iterable[Trip], rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Filter raw flights to the routes and dates of a small list of trips."""
    route_days = []
    for origin, via, dest, travel_date in trips:
        route_days.append((origin, via, str(travel_date)))
        route_days.append((via, dest, str(travel_date + timedelta(rules.stay_days))))
    return flights.where(is_in_tuples(["origin", "dest", "flight_date"], route_days))
