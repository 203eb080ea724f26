"""SQL equivalents of the `reliability` plans."""

from skylag.plans.common_sql import FLIGHTS, parse_actual_clock, place, all_not_null

_FLIGHT_OUTCOMES = f"""(
    SELECT *, coalesce(dep, {parse_actual_clock("dep_time")}) IS NOT NULL AS departed,
        coalesce(arr, {parse_actual_clock("arr_time")}) IS NOT NULL AS landed,
        landed AND arr IS NULL AS unreadable
    FROM {FLIGHTS})"""
_ON_TIME_SHARE = (
    "count(*) FILTER (arr < 15) / nullif(count(*) FILTER (NOT unreadable), 0)"
)

CARRIER_RELIABILITY = f"""
    SELECT CAST(date_trunc('month', flight_day) AS DATE) AS month_start, unique_carrier,
        count(*) AS flight_count, count(*) FILTER (arr >= 15) AS late_count,
        count(*) FILTER (departed AND NOT landed) AS diverted_count,
        count(*) FILTER (NOT departed AND NOT landed) AS cancelled_count,
        count(*) FILTER (unreadable) AS unreadable_count, {_ON_TIME_SHARE} AS on_time_share,
        {place("month_start", "on_time_share IS NULL, on_time_share DESC, unique_carrier")}
    FROM {_FLIGHT_OUTCOMES} WHERE {all_not_null("flight_day, unique_carrier")}
    GROUP BY month_start, unique_carrier"""

_SERVICE_KEY = "unique_carrier, flight_num, origin, dest"
CHRONICALLY_LATE_SERVICES = f"""
    WITH kept AS (
        SELECT * FROM {_FLIGHT_OUTCOMES} WHERE {all_not_null(f"{_SERVICE_KEY}, flight_day")} AND NOT unreadable),
    services AS (
        SELECT {_SERVICE_KEY}, max(flight_day) AS last_flown, count(*) AS flight_count,
            {_ON_TIME_SHARE} AS on_time_share
        FROM kept GROUP BY ALL),
    routes AS (SELECT origin, dest, {_ON_TIME_SHARE} AS route_on_time_share FROM kept GROUP BY ALL)
    SELECT * FROM services JOIN routes USING (origin, dest)
    WHERE flight_count >= 10 AND on_time_share < 0.5"""

ROUTE_LEADER_CONFIDENCE = f"""
    WITH carriers AS (
        SELECT origin, dest, unique_carrier, avg(arr) AS mean, count(*) AS n,
            var_samp(arr) AS variance, {place("origin, dest", "mean, unique_carrier")}
        FROM {FLIGHTS} WHERE {all_not_null("origin, dest, unique_carrier, arr")}
        GROUP BY origin, dest, unique_carrier HAVING n > 1)
    SELECT origin, dest, a.unique_carrier AS leader, b.unique_carrier AS runner_up,
        b.mean - a.mean AS lead_minutes,
        sqrt(a.variance / a.n + b.variance / b.n) AS standard_error,
        least(a.n, b.n) >= 30 AND lead_minutes > 1.96 * standard_error AS is_clear
    FROM carriers a JOIN carriers b USING (origin, dest) WHERE a.place = 1 AND b.place = 2"""

REBOOK_CANCELLED_FLIGHTS = f"""
    WITH kept AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM {_FLIGHT_OUTCOMES}
        WHERE {all_not_null("origin, dest, sched_dep")})
    SELECT a.unique_carrier, a.flight_num, a.origin, a.dest, a.sched_dep,
        b.unique_carrier AS next_carrier, b.flight_num AS next_flight_num,
        b.sched_dep AS next_sched_dep,
        date_diff('minute', a.sched_dep, b.sched_dep) + b.dep AS wait_minutes
    FROM (SELECT * FROM kept WHERE NOT departed AND NOT landed) a
    LEFT JOIN (SELECT * FROM kept WHERE dep IS NOT NULL) b
        ON a.origin = b.origin AND a.dest = b.dest AND b.sched_dep > a.sched_dep
    QUALIFY row_number() OVER (
        PARTITION BY a.row_no
        ORDER BY b.sched_dep, b.dep, b.unique_carrier NULLS FIRST, b.flight_num NULLS FIRST) = 1"""
