"""Recommend flights for a trip using only data available before the trip."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    stack,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from skylag.functions.text import format_flight_label
from skylag.functions.times import hour_of
from skylag.operators.extremes import min_row_per_group_large
from skylag.operators.fields import scheduled_departure
from skylag.operators.itineraries import resolve_trip_requests
from skylag.operators.joins import lookup_join
from skylag.operators.legs import (
    FIRST,
    SLOT_KEY,
    TripRules,
    candidate_legs,
    connection_columns,
    filter_legs_for_trips,
)
from skylag.schema import ROUTE
from skylag.scratch import materialize, materialize_to_parquet
from skylag.sources.tables import read_table

UNBOUNDED_DATE_RULES = TripRules(first_day=date.min, last_day=date.max)

# Ordered coarse to fine. Each level's mean is shrunk towards the previous level's estimate.
GROUPING_LEVELS = (
    ["hour"],
    ["hour", "unique_carrier"],
    ["hour", "unique_carrier", *ROUTE],
)

# Prior weight: a level outweighs the previous one once it has more than this many flights.
PRIOR_FLIGHTS = 50

# The first flight in ascending order of these columns is recommended.
PREFERENCE_ORDER = ["expected_delay", "crs_dep_time", "unique_carrier", "flight_num"]


def with_expected_delay(
    timetable: DataFrame,
    rules: TripRules = UNBOUNDED_DATE_RULES,
    *,
    wanted: DataFrame | None = None
) -> DataFrame:
    """Add `expected_delay` to candidate legs, estimated from the months before their trip starts.

    This is equivalent to retraining the model on the first of every month.
    Training uses the whole timetable, even if only the `wanted` subset is returned.
    """
    group_cols = [*GROUPING_LEVELS[-1], "month"]
    trip_month = unix_date(trunc(connection_columns(rules)["travel_date"], "month"))
    dep_minute = col("crs_dep_time")
    time_features = {"hour": hour_of(dep_minute), "month": trip_month}
    legs = timetable.withColumns(time_features)
    # A flight at the split time appears as both leg types but must count only once in training.
    label = when(
        (col("leg") == FIRST) | (dep_minute > rules.split_minute), col("arr_delay")
    )
    # A leg is training data for its flight month and is scored in the month its trip starts.
    flight_month = unix_date(trunc("flight_date", "month")).alias("flight_month")
    null = lit(None)
    stacked = stack(lit(2), "flight_month", "flights", "minutes", "month", null, null)
    monthly_totals = (
        legs.groupBy(*group_cols, flight_month)
        .agg(count(label).alias("flights"), F.sum(label).alias("minutes"))
        .select(*GROUPING_LEVELS[-1], stacked.alias("month", "flights", "minutes"))
        .groupBy(*group_cols)
        .agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
    )
    estimate = lit(0.0)
    for level in GROUPING_LEVELS:
        window = Window.partitionBy(*level).orderBy("month")
        prior_months = window.rangeBetween(Window.unboundedPreceding, -1)
        delay_sum = zeroifnull(F.sum("minutes").over(prior_months))
        flight_count = zeroifnull(F.sum("flights").over(prior_months))
        estimate = (delay_sum + PRIOR_FLIGHTS * estimate) / (
            flight_count + PRIOR_FLIGHTS
        )
    model = materialize(
        monthly_totals.select(*group_cols, estimate.alias("expected_delay"))
    )
    target_legs = legs if wanted is None else wanted.withColumns(time_features)
    return lookup_join(target_legs, model, group_cols).select(
        *timetable.columns, "expected_delay"
    )


def bookable_legs(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the scheduled flights that match the requests, with their `expected_delay`.

    Cancelled flights are included, since cancellations are unknown at booking time.
    Legs are materialized after each lookup so that no task holds more than one broadcast table.
    """
    timetable = candidate_legs(flights, UNBOUNDED_DATE_RULES).dropna(
        subset=[*ROUTE, "unique_carrier", "flight_num"]
    )
    matching_legs = materialize_to_parquet(
        filter_legs_for_trips(timetable, requests, UNBOUNDED_DATE_RULES)
    )
    return materialize_to_parquet(with_expected_delay(timetable, wanted=matching_legs))


def learn_itinerary_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's two flights with the lowest expected delay, or the reason none match.

    Ties go to the earlier departure. Delays from the trip's own month or later are never used.
    """
    requests = read_table(spark, data_dir, "itinerary_requests")
    legs = bookable_legs(read_table(spark, data_dir, "flights"), requests)
    best_legs = min_row_per_group_large(legs, SLOT_KEY, PREFERENCE_ORDER)
    label = format_flight_label(col("unique_carrier"), col("flight_num")).alias(
        "flight"
    )
    departure = scheduled_departure().alias("depart")
    recommended = materialize(
        best_legs.select(*SLOT_KEY, label, departure, "expected_delay")
    )
    return resolve_trip_requests(
        requests,
        recommended,
        ["flight", "depart", "expected_delay"],
        UNBOUNDED_DATE_RULES,
    )


def itinerary_choice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations by month against random and best-in-hindsight baselines.

    Each requested route and half-day slot counts once, and only if the recommended flight and at
    least one other arrived.
    """
    requests = read_table(spark, data_dir, "itinerary_requests")
    recommended = min_row_per_group_large(
        bookable_legs(read_table(spark, data_dir, "flights"), requests),
        SLOT_KEY,
        [*PREFERENCE_ORDER, "arr_delay"],
        arrivals=count("arr_delay"),
        random=avg("arr_delay"),
        hindsight=F.min("arr_delay"),
    )
    return (
        recommended.where(col("arr_delay").isNotNull() & (col("arrivals") > 1))
        .groupBy(trunc("flight_date", "month").alias("month_start"))
        .agg(
            count("*").alias("choice_count"),
            avg("expected_delay").alias("expected_delay"),
            avg("arr_delay").alias("recommended_delay"),
            avg("random").alias("random_delay"),
            avg("hindsight").alias("hindsight_delay"),
        )
    )
