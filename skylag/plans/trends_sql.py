"""SQL equivalents of the `trends` plans."""

from skylag.plans.common_sql import FLIGHTS, place, all_not_null

MONTHLY_CARRIER_PLACES = f"""
    WITH places AS (
        SELECT CAST(date_trunc('month', flight_day) AS DATE) AS month_start, unique_carrier,
            avg(arr) AS avg_delay, {place("month_start", "avg_delay, unique_carrier")}
        FROM {FLIGHTS} WHERE {all_not_null("unique_carrier, flight_day, arr")}
        GROUP BY month_start, unique_carrier)
    SELECT this.*, earlier.place AS previous_place
    FROM places this LEFT JOIN places earlier ON earlier.unique_carrier = this.unique_carrier
        AND earlier.month_start + INTERVAL 1 MONTH = this.month_start"""

ROUTE_ADJUSTED_CARRIER_DELAY = f"""
    SELECT unique_carrier, count(*) AS flight_count, avg(arr) AS avg_delay,
        avg(benchmark) AS expected_delay
    FROM (
        SELECT unique_carrier, arr, avg(arr) OVER rivals AS benchmark
        FROM {FLIGHTS} WHERE {all_not_null("unique_carrier, origin, dest, flight_day, arr")}
        WINDOW rivals AS (PARTITION BY origin, dest, flight_day)
        QUALIFY min(unique_carrier) OVER rivals < max(unique_carrier) OVER rivals)
    GROUP BY unique_carrier"""

TRAILING_ROUTE_DELAY = f"""
    SELECT DISTINCT ON (origin, dest, flight_day) origin, dest, flight_day AS flight_date,
        avg(arr) OVER (PARTITION BY origin, dest, flight_day) AS day_delay,
        count(*) OVER weeks AS trailing_count, avg(arr) OVER weeks AS trailing_delay
    FROM {FLIGHTS} WHERE {all_not_null("origin, dest, flight_day, arr")}
    WINDOW weeks AS (PARTITION BY origin, dest ORDER BY flight_day
        RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)"""
