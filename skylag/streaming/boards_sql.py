"""SQL equivalents of the final results of the `boards` jobs."""

from skylag.plans.common_sql import MESSAGES, place, all_not_null

STREAM_ROUTE_CARRIER_MEANS = f"""
    SELECT origin, dest, unique_carrier, avg(arr) AS avg_delay, count(*) AS flight_count,
        count(arr) AS delay_count
    FROM {MESSAGES} WHERE {all_not_null("origin, dest, unique_carrier")} GROUP BY ALL"""

STREAM_DAILY_ORIGIN_DELAY = f"""
    SELECT flight_day AS flight_date, origin, count(*) AS flight_count, count(dep) AS delay_count,
        avg(dep) AS avg_delay, max(dep) AS max_delay
    FROM {MESSAGES} WHERE {all_not_null("flight_day, origin")} GROUP BY flight_day, origin"""

STREAM_SLIDING_CARRIER_DELAY = f"""
    SELECT window_start, unique_carrier, count(*) AS delay_count, avg(arr) AS avg_delay,
        {place("window_start", "avg_delay, unique_carrier")}
    FROM (
        SELECT CAST(appended_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
            unique_carrier, arr
        FROM {MESSAGES} WHERE {all_not_null("unique_carrier, arr")})
    GROUP BY window_start, unique_carrier"""
