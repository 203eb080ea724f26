"""SQL equivalents of the `rankings` plans."""

from skylag.plans.common_sql import FLIGHTS, place, all_not_null, ranking

WEEKDAY_RANKING = ranking(FLIGHTS, "", "day_of_week", "arr", None)
CARRIER_RANKING = ranking(FLIGHTS, "", "unique_carrier", "arr", 11)
BEST_CARRIERS_PER_ORIGIN = ranking(FLIGHTS, "origin", "unique_carrier", "dep", 10)
BEST_DESTS_PER_ORIGIN = ranking(FLIGHTS, "origin", "dest", "dep", 10)
BEST_CARRIERS_PER_ROUTE = ranking(FLIGHTS, "origin, dest", "unique_carrier", "arr", 10)

WATCHED_ROUTE_RANKINGS = ranking(
    f"{FLIGHTS} SEMI JOIN watched_routes USING (origin, dest)",
    "origin, dest",
    "unique_carrier",
    "arr",
    10,
)

ORIGIN_HOUR_DELAY = f"""
    SELECT origin, dep_minute // 60 AS dep_hour, count(*) AS flight_count, avg(dep) AS avg_delay,
        {place("origin", "avg_delay, dep_hour")}
    FROM {FLIGHTS} WHERE {all_not_null("origin, dep_minute, dep")} GROUP BY origin, dep_hour"""

AIRPORT_TRAFFIC_RANKING = f"""
    WITH leaving AS (
        SELECT origin AS airport, count(*) AS leaves, avg(dep) AS avg_dep_delay
        FROM {FLIGHTS} WHERE origin IS NOT NULL GROUP BY origin),
    landing AS (
        SELECT dest AS airport, count(*) AS lands, avg(arr) AS avg_arr_delay
        FROM {FLIGHTS} WHERE dest IS NOT NULL GROUP BY dest),
    traffic AS (
        SELECT airport, coalesce(leaves, 0) AS departures, coalesce(lands, 0) AS arrivals,
            avg_dep_delay, avg_arr_delay
        FROM leaving FULL JOIN landing USING (airport))
    SELECT airport, {place("", "departures + arrivals DESC, airport")}, * EXCLUDE (airport)
    FROM traffic"""

DELAY_SUMMARY_LEVELS = f"""
    SELECT CASE grouping(day_of_week, unique_carrier, origin, dest)
            WHEN 7 THEN 'weekday' WHEN 11 THEN 'carrier' WHEN 9 THEN 'origin_carrier'
            WHEN 12 THEN 'route' WHEN 8 THEN 'route_carrier' END AS summary_level,
        day_of_week, unique_carrier, origin, dest,
        count(*) AS flight_count, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay
    FROM {FLIGHTS}
    GROUP BY GROUPING SETS (day_of_week, unique_carrier, (origin, unique_carrier), (origin, dest),
        (origin, dest, unique_carrier))"""
