"""Join the best legs into itineraries, as report rows or key-value store items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, when

from skylag.functions.conditions import all_not_null
from skylag.functions.text import (
    format_date,
    format_departure,
    format_flight_label,
    build_composite_key,
    format_double,
)
from skylag.operators.joins import lookup_join, tiled_join
from skylag.operators.legs import (
    CONNECTION_KEY,
    DEFAULT_TRIP_RULES,
    TRIP_KEY,
    TripRules,
    select_first_legs,
    select_second_legs,
    distinct_trips,
)
from skylag.scratch import Materialized, materialize

ITINERARY_STORE = "itinerary"

REPORT_SCHEMA = (
    "origin string, via string, dest string, flight_1 string, depart_1 string, delay_1 double, "
    "flight_2 string, depart_2 string, delay_2 double"
)
REPORT_COLUMNS = [column.split()[0] for column in REPORT_SCHEMA.split(", ")]


def _departure_label() -> Column:
    return format_departure(col("flight_date"), col("crs_dep_time"))


def pair_legs(
    best_legs: Materialized,
    rules: TripRules = DEFAULT_TRIP_RULES,
    *,
    trips: Materialized | None = None,
    first_leg_filter: Column | None = None,
) -> DataFrame:
    """Join `best_legs` into itineraries with `travel_date`, `REPORT_COLUMNS` and `itinerary_key`.

    A table of distinct `trips` or a predicate on the first leg's report columns restricts the
    result before the legs are joined. Labels are formatted once per leg, not once per pair.
    """
    legs = best_legs.numbered("row_no")
    detail_exprs = {
        "flight": format_flight_label(col("unique_carrier"), col("flight_num")),
        "depart": _departure_label(),
        "delay": col("arr_delay"),
    }
    first_legs = select_first_legs(
        legs, "row_no", format_date(col("flight_date")).alias("day"), **detail_exprs
    )
    second_legs = select_second_legs(legs, rules, "row_no", **detail_exprs)
    join_keys = CONNECTION_KEY
    if first_leg_filter is not None:
        first_legs = first_legs.where(first_leg_filter)
    if trips is not None:
        first_legs = lookup_join(first_legs, trips, ["origin", *CONNECTION_KEY])
        join_keys = [*CONNECTION_KEY, "dest"]
    itinerary_key = build_composite_key("origin", "via", "dest", "day").alias(
        "itinerary_key"
    )
    return tiled_join(first_legs, second_legs, join_keys).select(
        "travel_date", *REPORT_COLUMNS, itinerary_key
    )


def build_itinerary_items(
    departures: DataFrame,
    rules: TripRules = DEFAULT_TRIP_RULES,
    trip_filter: Column | None = None,
) -> DataFrame:
    """Build itinerary store items from the best departures.

    Expects one row per `DEPARTURE_KEY`, with its `arr_delay`. The item key concatenates the three
    airports and both departures; the value concatenates both delays.
    """
    legs = materialize(departures).numbered("row_no")
    detail_exprs = {
        "depart": _departure_label(),
        "delay": format_double(col("arr_delay")),
    }
    itineraries = tiled_join(
        select_first_legs(legs, "row_no", **detail_exprs),
        select_second_legs(legs, rules, "row_no", **detail_exprs),
        CONNECTION_KEY,
    )
    return (
        itineraries if trip_filter is None else itineraries.where(trip_filter)
    ).select(
        lit(ITINERARY_STORE).alias("store_name"),
        build_composite_key("origin", "via", "dest", "depart_1", "depart_2").alias(
            "item_key"
        ),
        concat_ws(",", "delay_1", "delay_2").alias("item_value"),
    )


def trip_of_key(item_key: Column) -> Column:
    """Strip the clock times from an item key, leaving the part shared by a trip's itineraries."""
    return regexp_replace(item_key, r"\d\d:\d\d (?=\d\d/\d\d/\d{4})", "")


def resolve_trip_requests(
    requests: DataFrame,
    selected_legs: Materialized,
    detail_cols: Sequence[str],
    rules: TripRules,
) -> DataFrame:
    """Return one result per request, given `selected_legs` with one flight per slot.

    `status` is `incomplete`, `no_first_leg`, `no_second_leg` or `found`. The `detail_cols` appear
    as `<name>_1` and `<name>_2` and are null unless the trip is found. If `selected_legs` is too
    large to broadcast, trips are deduplicated first so frequently requested ones cause no skew.
    """
    requested_trips = requests.select("request_id", *TRIP_KEY)
    if selected_legs.fits_broadcast:
        return _join_selected_legs(
            requested_trips, selected_legs, detail_cols, rules
        ).drop(*TRIP_KEY)
    resolved_trips = materialize(
        _join_selected_legs(
            distinct_trips(requested_trips), selected_legs, detail_cols, rules
        )
    )
    return (
        lookup_join(requested_trips, resolved_trips, TRIP_KEY, "left")
        .fillna({"status": "incomplete"})
        .drop(*TRIP_KEY)
    )


def _join_selected_legs(
    trips: DataFrame,
    selected_legs: Materialized,
    detail_cols: Sequence[str],
    rules: TripRules,
) -> DataFrame:
    leg_exprs = {name: col(name) for name in ["leg", *detail_cols]}
    status = (
        when(~all_not_null(TRIP_KEY), "incomplete")
        .when(col("leg_1").isNull(), "no_first_leg")
        .when(col("leg_2").isNull(), "no_second_leg")
        .otherwise("found")
    )
    is_found = col("status") == "found"
    output_cols = [f"{name}_{leg}" for leg in (1, 2) for name in detail_cols]
    return (
        trips.join(
            select_first_legs(selected_legs.lookup, **leg_exprs),
            ["origin", *CONNECTION_KEY],
            "left",
        )
        .join(
            select_second_legs(selected_legs.lookup, rules, **leg_exprs),
            ["dest", *CONNECTION_KEY],
            "left",
        )
        .withColumn("status", status)
        .withColumns({name: when(is_found, col(name)) for name in output_cols})
        .select(*trips.columns, "status", *output_cols)
    )
