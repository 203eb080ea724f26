"""Reference SQL for the queries in `feeds`."""

from skylag.plans.common_sql import (
    FLIGHT_KEY,
    MESSAGES,
    JSON_OBJECTS,
    SPLIT_LINES,
    all_not_null,
    with_typed_columns,
)
from skylag.schema import WIRE_NAMES

EXPORT_FILE_PROFILE = f"""
    SELECT file_name, count(*) AS line_count, count(*) - count(sent.line_text) AS rejected_count,
        count(*) FILTER (contains(sent.line_text, '"')) AS quoted_count,
        count(sent.line_text) FILTER (flight_day IS NULL) AS undated_count,
        min(flight_day) AS first_day, max(flight_day) AS last_day
    FROM flight_lines LEFT JOIN {with_typed_columns(SPLIT_LINES)} sent USING (line_id, file_name)
    GROUP BY file_name"""

MESSAGE_MEMBER_DRIFT = f"""
    SELECT member, member IN {list(WIRE_NAMES.values())} AS is_declared,
        count(DISTINCT message_id) AS message_count,
        min(appended_at) AS first_seen, max(appended_at) AS last_seen
    FROM (SELECT message_id, appended_at, unnest(json_keys(object)) AS member FROM {JSON_OBJECTS})
    GROUP BY member"""

CORRECTION_IMPACT = f"""
    WITH reports AS (
        SELECT unique_carrier,
            first(arr ORDER BY appended_at, message_id) AS first_delay,
            last(arr ORDER BY appended_at, message_id) AS last_delay,
            first_delay IS DISTINCT FROM last_delay AS corrected,
            date_sub('second', min(appended_at), max(appended_at)) / 3600 AS hours
        FROM {MESSAGES} WHERE {all_not_null(FLIGHT_KEY)} GROUP BY {FLIGHT_KEY})
    SELECT unique_carrier, count(*) AS flight_count, count(*) FILTER (corrected) AS corrected_count,
        avg(last_delay - first_delay) FILTER (corrected) AS avg_change,
        avg(hours) FILTER (corrected) AS avg_hours_later
    FROM reports GROUP BY unique_carrier"""

SHARD_DELIVERY_HEALTH = """
    SELECT shard_name, count(DISTINCT sequence_no) AS record_count,
        count(*) - record_count AS redelivery_count,
        max(sequence_no) - min(sequence_no) + 1 - record_count AS missing_count,
        max(in_second) AS peak_per_second
    FROM (
        SELECT *, count(DISTINCT sequence_no) OVER (
            PARTITION BY shard_name, date_trunc('second', arrived_at)) AS in_second
        FROM shard_records)
    GROUP BY shard_name"""
