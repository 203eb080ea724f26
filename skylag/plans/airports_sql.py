"""SQL equivalents of the queries in `airports`."""

from skylag.plans.common_sql import FLIGHTS, all_not_null

AIRPORT_DISRUPTION_SPELLS = f"""
    WITH kept AS (
        SELECT origin, flight_day, dep, avg(dep) OVER (PARTITION BY origin) AS usual
        FROM {FLIGHTS} WHERE {all_not_null("origin, flight_day, dep")}),
    bad AS (
        SELECT origin, flight_day FROM kept GROUP BY origin, flight_day, usual
        HAVING count(*) >= 3 AND avg(dep) - usual >= 30),
    starts AS (
        SELECT origin, flight_day AS first_day FROM bad
        EXCEPT SELECT origin, flight_day + 1 FROM bad)
    SELECT bad.origin, first_day, count(DISTINCT flight_day) AS day_count, count(*) AS flight_count,
        avg(dep) AS avg_delay, max(usual) AS usual_delay
    FROM bad JOIN kept USING (origin, flight_day)
    ASOF JOIN starts ON starts.origin = bad.origin AND flight_day >= first_day
    GROUP BY ALL"""

AIRPORT_DEPARTURE_BACKLOG = f"""
    WITH known AS (SELECT * FROM {FLIGHTS} WHERE {all_not_null("origin, sched_dep, dep")}),
    instants AS (
        SELECT origin, sched_dep AS instant FROM known
        UNION SELECT origin, CAST(flight_day AS TIMESTAMP) FROM known),
    moments AS (
        SELECT origin, instant, count(*) AS overdue FROM instants JOIN known USING (origin)
        WHERE sched_dep <= instant AND date_diff('minute', sched_dep, instant) < dep GROUP BY ALL)
    SELECT origin, CAST(instant AS DATE) AS flight_date, max(overdue) AS peak_overdue,
        first(instant ORDER BY overdue DESC, instant) AS peak_at
    FROM moments GROUP BY ALL"""

MISSED_CONNECTION_RISK = f"""
    WITH departures AS (
        SELECT row_number() OVER () AS departure, origin, flight_day, dep
        FROM {FLIGHTS} WHERE dep IS NOT NULL),
    chances AS (
        SELECT d.origin AS via, layover_minutes, departure,
            avg(CAST(round_even(a.arr, 0) + 30 > layover_minutes + round_even(d.dep, 0) AS INTEGER))
                AS chance
        FROM (SELECT *, unnest([45, 60, 90, 120, 180]) AS layover_minutes FROM departures) d
        JOIN {FLIGHTS} a ON a.dest = d.origin AND a.flight_day = d.flight_day
        WHERE a.arr IS NOT NULL GROUP BY ALL)
    SELECT via, layover_minutes, count(*) AS departure_count, avg(chance) AS miss_chance
    FROM chances GROUP BY ALL"""
