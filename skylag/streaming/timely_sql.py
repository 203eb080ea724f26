"""Reference SQL for the final result of `timely`."""

from skylag.plans.common_sql import MESSAGES, REPORT_COLUMNS, build_itineraries_sql

_TIMELY_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE CAST(appended_at AS DATE) - flight_day BETWEEN 0 AND 2)"

STREAM_TIMELY_ITINERARIES = (
    f"SELECT {REPORT_COLUMNS} FROM {build_itineraries_sql(_TIMELY_MESSAGES)}"
)
