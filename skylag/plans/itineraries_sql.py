"""Reference SQL for the queries in `itineraries`."""

from skylag.plans.common_sql import (
    FLIGHTS,
    REPORT_COLUMNS,
    best_legs,
    build_itineraries_sql,
    legs,
    place,
    all_not_null,
)
from skylag.watchlist import TRIPS

_LEG_COLUMNS = (
    "leg, origin, dest, unique_carrier, flight_num, sched_dep, arr AS arr_delay"
)
_ITINERARIES = build_itineraries_sql(FLIGHTS)
_TRIPS = f"(SELECT DISTINCT origin, via, dest, travel_date, total FROM {_ITINERARIES})"

LEG_CANDIDATES = f"SELECT {_LEG_COLUMNS} FROM {legs(FLIGHTS)}"

LEAST_DELAYED_LEGS = f"SELECT {_LEG_COLUMNS} FROM {best_legs(FLIGHTS)}"

TWO_LEG_ITINERARIES = f"""
    SELECT {REPORT_COLUMNS},
        concat_ws('-', origin, via, dest, strftime(travel_date, '%d-%m-%Y')) AS itinerary_key
    FROM {_ITINERARIES}"""

REQUESTED_ITINERARIES = f"""
    SELECT travel_date, {REPORT_COLUMNS}
    FROM {_ITINERARIES} SEMI JOIN itinerary_requests USING (origin, via, dest, travel_date)"""

ITINERARIES_BY_DEPART_TEXT = f"""
    SELECT {REPORT_COLUMNS} FROM {_ITINERARIES}
    WHERE {" OR ".join(f"depart_1 LIKE '%{day:%d/%m/%Y}%'" for *_, day in TRIPS)}"""

BEST_VIA_PER_TRIP = f"""
    SELECT origin, dest, travel_date, first(via ORDER BY total, via) AS via,
        min(total) AS total_delay, count(*) AS via_count
    FROM {_TRIPS} WHERE origin <> dest GROUP BY origin, dest, travel_date"""

BEST_DAY_PER_PATH = f"""
    SELECT origin, via, dest, first(travel_date ORDER BY total, travel_date) AS travel_date,
        min(total) AS total_delay, count(*) AS day_count, avg(total) AS avg_total_delay
    FROM {_TRIPS} GROUP BY origin, via, dest"""

BEST_ROUND_TRIPS = f"""
    SELECT origin, via, {place("origin", "avg(total), via")}, count(*) AS day_count,
        avg(total) AS avg_total_delay
    FROM {_TRIPS} WHERE origin = dest GROUP BY origin, via QUALIFY place <= 10"""

VIA_ITINERARY_TOTALS = f"""
    SELECT via, CAST(date_trunc('month', travel_date) AS DATE) AS month_start,
        count(*) AS itinerary_count, avg(total) AS avg_total_delay, min(total) AS min_total_delay
    FROM {_ITINERARIES} GROUP BY via, month_start"""

FLEXIBLE_STAY_ITINERARIES = f"""
    WITH best AS (SELECT DISTINCT leg, origin, dest, flight_day, arr FROM {best_legs(FLIGHTS)}),
    stopovers AS MATERIALIZED (
        SELECT request_id, via, r.dest, travel_date, arr FROM itinerary_requests r
        JOIN best a ON a.leg = 1 AND a.origin = r.origin AND a.dest = r.via
            AND a.flight_day = r.travel_date),
    options AS (
        SELECT request_id, CAST(b.flight_day - s.travel_date AS INTEGER) AS stay,
            s.arr + b.arr AS total
        FROM stopovers s JOIN best b ON b.leg = 2 AND b.origin = s.via AND b.dest = s.dest
        WHERE stay BETWEEN 1 AND 7)
    SELECT request_id, first(stay ORDER BY total, stay) AS stay_days, min(total) AS total_delay,
        count(*) AS option_count
    FROM options GROUP BY request_id"""

LEAST_DELAY_JOURNEYS = f"""
    WITH RECURSIVE hops AS MATERIALIZED (
        SELECT origin, dest, flight_day, arr FROM {FLIGHTS}
        WHERE year(flight_day) = 2008 AND {all_not_null("origin, dest, arr")}),
    journeys AS (
        SELECT DISTINCT origin, travel_date, origin AS dest, 0 AS legs, CAST(0 AS DOUBLE) AS total
        FROM itinerary_requests
        UNION ALL
        SELECT j.origin, j.travel_date, hops.dest, j.legs + 1, min(j.total + hops.arr)
        FROM journeys j JOIN hops ON hops.origin = j.dest
            AND hops.flight_day = j.travel_date + 2 * j.legs
        WHERE j.legs < 4 GROUP BY ALL)
    SELECT request_id, min(legs) AS legs, arg_min(total, legs) AS total_delay
    FROM itinerary_requests
    LEFT JOIN (SELECT * FROM journeys WHERE legs > 0) USING (origin, dest, travel_date)
    GROUP BY request_id"""

UNSERVED_DEMAND = f"""
    WITH needs AS (
        SELECT 1 AS leg, origin, via AS dest, travel_date AS flight_day FROM itinerary_requests
        UNION ALL SELECT 2, via, dest, travel_date + 2 FROM itinerary_requests),
    served AS (SELECT DISTINCT leg, origin, dest, flight_day, arr FROM {best_legs(FLIGHTS)})
    SELECT origin, dest, leg, count(*) AS request_count,
        count(*) FILTER (arr IS NULL) AS unserved_count,
        count(DISTINCT flight_day) FILTER (arr IS NULL) AS unserved_days
    FROM needs LEFT JOIN served USING (leg, origin, dest, flight_day)
    WHERE year(flight_day) = 2008 AND {all_not_null("origin, dest")}
    GROUP BY ALL HAVING unserved_count > 0"""
