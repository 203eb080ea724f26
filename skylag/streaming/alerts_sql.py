"""SQL equivalent of the final output of the `alerts` streaming job."""

from skylag.plans.common_sql import FLIGHT_KEY, MESSAGES, all_not_null

STREAM_DELAY_ALERTS = f"""
    WITH newest AS (
        SELECT * FROM {MESSAGES}
        WHERE {all_not_null(FLIGHT_KEY)} AND CAST(appended_at AS DATE) - flight_day BETWEEN 0 AND 2
        QUALIFY row_number() OVER (
            PARTITION BY {FLIGHT_KEY} ORDER BY appended_at DESC, message_id DESC) = 1)
    SELECT flight_day AS flight_date, origin, count(dep) AS flight_count,
        count(*) FILTER (dep >= 15) AS late_count, max(dep) AS max_delay
    FROM newest GROUP BY ALL HAVING late_count >= 3 AND late_count >= flight_count / 2"""
