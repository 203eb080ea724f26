"""SQL equivalents of the `repairs` plans."""

import string

from skylag.plans.common_sql import (
    FLIGHT_KEY,
    FLIGHTS,
    MESSAGES,
    JSON_OBJECTS,
    parse_actual_clock,
    clock,
    day,
    all_not_null,
)
from skylag.schema import FIELDS, WIRE_NAMES


def _build_imputed_delay_sql(event: str) -> str:
    diff_minutes = (
        f"{parse_actual_clock(f'{event}_time')} - {clock(f'crs_{event}_time')}"
    )
    return f"coalesce({event}, ({diff_minutes} + 1560) % 1440 - 120) AS {event}_delay"


_NORMALIZED_CODES = ", ".join(
    f"nullif(translate(trim({col_name}, ' '), '{string.ascii_lowercase}', "
    f"'{string.ascii_uppercase}'), '') AS {col_name}"
    for col_name in ("unique_carrier", "flight_num", "origin", "dest")
)
CLEAN_FLIGHT_HISTORY = f"""
    WITH cleaned AS (
        SELECT flight_day AS flight_date, {_NORMALIZED_CODES}, sched_dep, {_build_imputed_delay_sql("dep")}, {_build_imputed_delay_sql("arr")}
        FROM {FLIGHTS}),
    versions AS (
        SELECT *, count(*) AS row_count FROM cleaned
        WHERE {all_not_null(f"{FLIGHT_KEY}, dest")} GROUP BY ALL)
    SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY {FLIGHT_KEY}) = 1"""

_RECOVERED_FIELDS = ", ".join(
    f"if(is_line, pieces[{position}], contents[list_position(names, '{json_key.lower()}')]) AS {field}"
    for position, (field, json_key) in enumerate(WIRE_NAMES.items(), start=1)
)
_FIELDS_IF_DATED = ", ".join(
    f"if(is_dated, {field}, NULL) AS {field}" for field in FIELDS
)
REDRIVE_QUARANTINED_MESSAGES = rf"""
    WITH undated AS (
        SELECT message_id, string_split(text, ',') AS pieces,
            len(pieces) = 12 AND NOT contains(text, '"') AS is_line,
            [lower(name) FOR name IN list_reverse(json_keys(object))] AS names,
            list_reverse(json_extract_string(object, '$.*')) AS contents
        FROM {JSON_OBJECTS}
        WHERE message_id IN (SELECT message_id FROM {MESSAGES} WHERE flight_day IS NULL)),
    salvaged AS (
        SELECT * REPLACE (regexp_replace(
            regexp_replace(flight_date, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3\1\2'),
            '^(\d\d\d\d)(\d\d)(\d\d)$', '\1-\2-\3') AS flight_date)
        FROM (SELECT message_id, {_RECOVERED_FIELDS} FROM undated))
    SELECT message_id, if(is_dated, 'republished', 'dead') AS outcome, {_FIELDS_IF_DATED}
    FROM (SELECT *, {day("flight_date")} IS NOT NULL AS is_dated FROM salvaged)"""
