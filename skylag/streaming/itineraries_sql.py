"""SQL equivalents of the final results of the `itineraries` jobs."""

from skylag.plans.common_sql import (
    FLIGHTS,
    MESSAGES,
    REPORT_COLUMNS,
    best_legs,
    build_itineraries_sql,
    build_itinerary_items_sql,
    listed,
    all_not_null,
)
from skylag.watchlist import TRIPS

STREAM_ITINERARY_STORE = build_itinerary_items_sql(
    MESSAGES, listed("origin, via, dest, travel_date", TRIPS)
)

STREAM_ALL_ITINERARIES = (
    f"SELECT {REPORT_COLUMNS} FROM {build_itineraries_sql(MESSAGES)}"
)

STREAM_REQUEST_ANSWERS = f"""
    WITH best AS (
        SELECT leg, origin, dest, flight_day, arr, min(sched_dep) AS depart
        FROM {best_legs(FLIGHTS)} GROUP BY ALL)
    SELECT request_id,
        CASE WHEN NOT ({all_not_null("r.origin, r.via, r.dest, r.travel_date")}) THEN 'incomplete'
            WHEN a.arr IS NULL THEN 'no_first_leg' WHEN b.arr IS NULL THEN 'no_second_leg'
            ELSE 'found' END AS status,
        if(status = 'found', a.depart, NULL) AS depart_1,
        if(status = 'found', a.arr, NULL) AS delay_1,
        if(status = 'found', b.depart, NULL) AS depart_2,
        if(status = 'found', b.arr, NULL) AS delay_2
    FROM itinerary_requests r
    LEFT JOIN best a ON a.leg = 1 AND a.origin = r.origin AND a.dest = r.via
        AND a.flight_day = r.travel_date
    LEFT JOIN best b ON b.leg = 2 AND b.origin = r.via AND b.dest = r.dest
        AND b.flight_day = r.travel_date + 2"""
