"""Journey searches based on the minimum delay per route and day.

These operate on one row per route and day, so after the first aggregation their cost depends on
the size of the network rather than the number of flights.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    trunc,
    when,
)

from skylag.operators.extremes import min_per_group, least
from skylag.operators.fields import parse_flights
from skylag.operators.joins import lookup_join, repartition_for_fanout
from skylag.operators.legs import (
    CONNECTION_KEY,
    FIRST,
    SECOND,
    SLOT_KEY,
    DEFAULT_TRIP_RULES,
    TRIP_KEY,
    TripRules,
    select_first_legs,
    select_second_legs,
    best_legs,
    connection_columns,
    distinct_trips,
    min_delay_per_slot,
    required_slots,
)
from skylag.operators.ranking import with_ranks
from skylag.scratch import materialize


def min_trip_delays(
    legs: DataFrame, partition_cols: list[str], rules: TripRules
) -> DataFrame:
    """Return the minimum `total_delay` per trip, partitioned by the first leg's `partition_cols`.

    Trips far outnumber slots. Repartitioning the slots before the join lets a downstream
    aggregation on those columns run without shuffling the trips.
    """
    slots = materialize(min_delay_per_slot(legs))
    first_legs = repartition_for_fanout(
        select_first_legs(slots.rows, delay=col("arr_delay")), *partition_cols
    )
    second_legs = select_second_legs(slots.lookup, rules, delay=col("arr_delay"))
    total_delay = col("delay_1") + col("delay_2")
    return first_legs.join(second_legs, CONNECTION_KEY).select(
        *TRIP_KEY, total_delay.alias("total_delay")
    )


def best_stopovers(legs: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES) -> DataFrame:
    """Return the lowest-delay `via` and the `via_count` per origin, dest and travel date.

    Round trips are excluded.
    """
    trips = min_trip_delays(legs, ["origin", "travel_date"], rules)
    one_way_trips = trips.where(col("origin") != col("dest"))
    group_cols = ["origin", "dest", "travel_date"]
    best_trips = least(
        one_way_trips, group_cols, ["total_delay", "via"], via_count=count("*")
    )
    return best_trips.select(*group_cols, "via", "total_delay", "via_count")


def best_days(legs: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES) -> DataFrame:
    """Return the earliest lowest-delay date and the mean total delay per origin, via and dest."""
    group_cols = ["origin", "via", "dest"]
    best_trips = least(
        min_trip_delays(legs, ["origin", "via"], rules),
        group_cols,
        ["total_delay", "travel_date"],
        day_count=count("*"),
        avg_total_delay=avg("total_delay"),
    )
    return best_trips.select(
        *group_cols, "travel_date", "total_delay", "day_count", "avg_total_delay"
    )


def _delay_for_leg(leg: int) -> Column:
    return when(col("leg") == leg, col("arr_delay"))


def best_return_trips(
    legs: DataFrame, top_n: int, rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Return the `top_n` stopovers with the lowest mean round-trip delay per home airport.

    Both legs of a round trip fall into the same group, so no join is needed.
    """
    home_airport = when(col("leg") == FIRST, col("origin")).otherwise(col("dest"))
    total_delay = F.min(_delay_for_leg(FIRST)) + F.min(_delay_for_leg(SECOND))
    avg_delays = (
        legs.withColumns({**connection_columns(rules), "origin": home_airport})
        .groupBy("origin", *CONNECTION_KEY)
        .agg(total_delay.alias("total_delay"))
        .where(col("total_delay").isNotNull())
        .groupBy("origin", "via")
        .agg(count("*").alias("day_count"), avg("total_delay").alias("avg_total_delay"))
    )
    ranked_df = with_ranks(avg_delays, ["origin"], "via", top_n, by="avg_total_delay")
    return ranked_df.select("origin", "via", "place", "day_count", "avg_total_delay")


def stopover_months(
    legs: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Return the itinerary count and the mean and minimum total delay per stopover and month.

    Every first leg of a connection pairs with every second leg, so all three metrics can be
    derived from each side's count, sum and minimum without joining the legs.
    """
    first_delay = _delay_for_leg(FIRST)
    second_delay = _delay_for_leg(SECOND)
    daily_stats = (
        best_legs(legs)
        .withColumns(connection_columns(rules))
        .groupBy(*CONNECTION_KEY)
        .agg(
            (count(first_delay) * count(second_delay)).alias("pairs"),
            (
                F.sum(first_delay) * count(second_delay)
                + F.sum(second_delay) * count(first_delay)
            ).alias("total"),
            (F.min(first_delay) + F.min(second_delay)).alias("least"),
        )
        .where(col("pairs") > 0)
    )
    return daily_stats.groupBy(
        "via", trunc("travel_date", "month").alias("month_start")
    ).agg(
        F.sum("pairs").alias("itinerary_count"),
        (F.sum("total") / F.sum("pairs")).alias("avg_total_delay"),
        F.min("least").alias("min_total_delay"),
    )


def best_stays(legs: DataFrame, requests: DataFrame, stay_lengths: range) -> DataFrame:
    """Return the stay length with the lowest total delay for each request.

    Ties go to the shortest stay. Requests with no available option are omitted.
    """
    slots = materialize(min_delay_per_slot(legs))
    first_legs = select_first_legs(slots.lookup, delay=col("arr_delay"))
    second_legs = select_second_legs(
        slots.lookup, TripRules(stay_days=0), delay=col("arr_delay")
    )
    options = (
        distinct_trips(requests)
        .join(first_legs, ["origin", *CONNECTION_KEY])
        .withColumn("stay_days", explode(lit(list(stay_lengths))))
        .withColumn("onward", date_add("travel_date", "stay_days"))
        .join(
            second_legs.withColumnRenamed("travel_date", "onward"),
            ["via", "dest", "onward"],
        )
        .withColumn("total_delay", col("delay_1") + col("delay_2"))
    )
    best_options = least(
        options, TRIP_KEY, ["total_delay", "stay_days"], option_count=count("*")
    )
    matched_requests = lookup_join(requests, materialize(best_options), TRIP_KEY)
    return matched_requests.select(
        "request_id", "stay_days", "total_delay", "option_count"
    )


def missing_legs(
    legs: DataFrame, requests: DataFrame, rules: TripRules = DEFAULT_TRIP_RULES
) -> DataFrame:
    """Count total and unserved requests for each route and leg number with unserved demand."""
    demand = (
        required_slots(requests, rules)
        .dropna()
        .where(rules.in_period())
        .groupBy(*SLOT_KEY)
        .count()
    )
    unserved_count = when(col("arr_delay").isNull(), col("count"))
    return (
        demand.join(min_delay_per_slot(legs), SLOT_KEY, "left")
        .groupBy("origin", "dest", "leg")
        .agg(
            F.sum("count").alias("request_count"),
            F.sum(unserved_count).alias("unserved_count"),
            count(unserved_count).alias("unserved_days"),
        )
        .where(col("unserved_days") > 0)
    )


def shortest_journeys(
    flights: DataFrame,
    requests: DataFrame,
    max_legs: int,
    rules: TripRules = DEFAULT_TRIP_RULES,
) -> DataFrame:
    """Return each request's fewest `legs` from origin to dest, and their minimum `total_delay`.

    Legs may depart at any time of day. Requests with the same origin and date share a breadth-first
    search, which keeps only the minimum delay to each airport and stops once all are resolved.
    """
    search_key = ["origin", "travel_date"]
    journey_key = [*search_key, "dest"]
    route_day_key = ["origin", "dest", "flight_date"]
    valid_flights = parse_flights(
        flights.where(rules.in_period()), [*route_day_key, "arr_delay"]
    )
    edges = materialize(min_per_group(valid_flights, route_day_key, "arr_delay"))
    unresolved = materialize(requests.select(*journey_key).dropna().distinct())
    initial_state = {"dest": col("origin"), "total_delay": lit(0.0)}
    frontier = unresolved.rows.select(*search_key).distinct().withColumns(initial_state)

    results = []
    for leg in range(1, max_legs + 1):
        next_legs = edges.lookup.select(
            col("origin").alias("stop"),
            date_sub("flight_date", rules.stay_days * (leg - 1)).alias("travel_date"),
            "dest",
            "arr_delay",
        )
        extended_paths = (
            repartition_for_fanout(
                frontier.join(unresolved.lookup, search_key, "left_semi"), *search_key
            )
            .withColumnRenamed("dest", "stop")
            .join(next_legs, ["stop", "travel_date"])
            .withColumn("total_delay", col("total_delay") + col("arr_delay"))
        )
        frontier = min_per_group(extended_paths, journey_key, "total_delay")
        if leg < max_legs:
            frontier = materialize(frontier).rows
        matched_df = frontier.join(unresolved.lookup, journey_key, "left_semi")
        results.append(matched_df.withColumn("legs", lit(leg)))
        if leg < max_legs:
            unresolved = materialize(
                unresolved.rows.join(matched_df, journey_key, "left_anti")
            )

    resolved = materialize(functools.reduce(DataFrame.unionByName, results))
    return lookup_join(requests, resolved, journey_key, "left").select(
        "request_id", "legs", "total_delay"
    )
