"""Reference SQL for the queries in `ingest`."""

from skylag.plans.common_sql import (
    ALL_FIELDS,
    DECODED_MESSAGES,
    FLIGHT_KEY,
    FLIGHTS,
    LATEST_REPORTS,
    SPLIT_LINES,
)
from skylag.schema import WIRE_NAMES

_JSON_OBJECT_ARGS = ", ".join(
    f"'{member}', {field}" for field, member in WIRE_NAMES.items()
)
MESSAGE_TEXT = f"CAST(json_object({_JSON_OBJECT_ARGS}) AS VARCHAR) AS message"

TYPED_COLUMNS = """day_of_week, flight_day AS flight_date, unique_carrier, flight_num, origin, dest,
    sched_dep, dep AS dep_delay, arr AS arr_delay"""

TYPED_FLIGHTS = f"SELECT {TYPED_COLUMNS} FROM {FLIGHTS}"

DECODE_FLIGHT_MESSAGES = (
    f"SELECT message_id, {ALL_FIELDS}, is_void FROM {DECODED_MESSAGES}"
)

REPLAY_FLIGHTS_TO_TOPIC = f"SELECT {MESSAGE_TEXT}, {ALL_FIELDS} FROM flights"

MERGE_FLIGHT_HISTORY = f"""
    WITH latest AS {LATEST_REPORTS}
    SELECT {ALL_FIELDS}, 'kept' AS outcome FROM flights ANTI JOIN latest USING ({FLIGHT_KEY})
    UNION ALL SELECT {ALL_FIELDS}, 'updated' FROM latest SEMI JOIN flights USING ({FLIGHT_KEY})
    UNION ALL SELECT {ALL_FIELDS}, 'inserted' FROM latest ANTI JOIN flights USING ({FLIGHT_KEY})"""

UNPUBLISHED_LINES = f"""
    SELECT line_id, file_name, line_text
    FROM {SPLIT_LINES} lines ANTI JOIN {DECODED_MESSAGES} messages USING ({ALL_FIELDS})"""
