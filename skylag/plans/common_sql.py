"""Shared SQL fragments for the `*_sql` modules.

Those modules are DuckDB reference implementations of the corresponding Spark queries. They share
no logic with the Spark code and are written for clarity, not speed; the tests compare the two.
"""

from collections.abc import Iterable, Sequence

from skylag.schema import FIELDS, WIRE_NAMES

ALL_FIELDS = ", ".join(FIELDS)
FLIGHT_KEY = "flight_date, unique_carrier, flight_num, origin"
REPORT_COLUMNS = (
    "origin, via, dest, flight_1, depart_1, delay_1, flight_2, depart_2, delay_2"
)


def delay(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?0*[0-9]{{1,308}}(\.[0-9]+)?') "
        f"THEN CAST(trim({text}, ' ') AS DOUBLE) END"
    )


def day(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {text} >= '0001' THEN TRY_CAST({text} AS DATE) END"
    )


def clock(text: str) -> str:
    digits = f"lpad(nullif(trim({text}, ' '), ''), 4, '0')"
    return (
        f"CASE WHEN regexp_full_match({digits}, '([01][0-9]|2[0-3])[0-5][0-9]') "
        f"THEN CAST({digits} AS INTEGER) // 100 * 60 + CAST({digits} AS INTEGER) % 100 END"
    )


def parse_actual_clock(text: str) -> str:
    return f"CASE WHEN trim({text}, ' ') LIKE '2400%' THEN 1440 ELSE {clock(text)} END"


def all_not_null(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


def listed(columns: str, rows: Iterable[Sequence[object]]) -> str:
    names = columns.split(", ")
    predicates = (
        " AND ".join(
            f"{name} = '{value}'" for name, value in zip(names, row, strict=True)
        )
        for row in rows
    )
    return f"({' OR '.join(predicates)})"


def with_typed_columns(flights: str) -> str:
    """Build a subquery that adds `flight_day`, `dep_minute`, `sched_dep`, `dep` and `arr`."""
    return f"""(
        SELECT *, {day("flight_date")} AS flight_day, {clock("crs_dep_time")} AS dep_minute,
            CAST(flight_day AS TIMESTAMP) + to_minutes(dep_minute) AS sched_dep,
            {delay("dep_delay")} AS dep, {delay("arr_delay")} AS arr
        FROM {flights})"""


FLIGHTS = with_typed_columns("flights")

# DuckDB accepts trailing commas, NaN and infinities outside strings, which JSON does not.
_STRICT_JSON_PREDICATE = r"""NOT regexp_matches(
    regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[}\]]|(?i:nan|inf)')"""
_MEMBER_COLUMNS = ", ".join(
    f"contents[list_position(names, '{member}')] AS {field}"
    for field, member in WIRE_NAMES.items()
)
JSON_OBJECTS = f"""(
    SELECT *, CASE WHEN json_valid(text) AND {_STRICT_JSON_PREDICATE} THEN text ELSE '{{}}' END AS object
    FROM (SELECT *, try(decode(payload)) AS text FROM flight_messages))"""
DECODED_MESSAGES = f"""(
    WITH members AS (
        SELECT *, list_reverse(json_keys(object)) AS names,
            list_reverse(json_extract_string(object, '$.*')) AS contents
        FROM {JSON_OBJECTS})
    SELECT message_id, partition_no, appended_at, payload, {_MEMBER_COLUMNS},
        coalesce({ALL_FIELDS}) IS NULL AS is_void
    FROM members)"""
MESSAGES = with_typed_columns(DECODED_MESSAGES)

LATEST_REPORTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY {FLIGHT_KEY}) AS message_count
    FROM {MESSAGES} WHERE {all_not_null(FLIGHT_KEY)}
    QUALIFY row_number() OVER (
        PARTITION BY {FLIGHT_KEY} ORDER BY appended_at DESC, message_id DESC) = 1)"""

_SPLIT_FIELD_COLUMNS = ", ".join(
    f"pieces[{index}] AS {field}" for index, field in enumerate(FIELDS, start=1)
)
SPLIT_LINES = f"""(
    SELECT line_id, file_name, line_text, {_SPLIT_FIELD_COLUMNS}
    FROM (SELECT *, string_split(line_text, ',') AS pieces FROM flight_lines)
    WHERE len(pieces) >= 12)"""

# Matches one hex-encoded UTF-8 sequence, complete or truncated, or any other single byte.
_UTF8_CHAR_HEX_PATTERN = (
    "(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|E[1-9ABCEF][89AB]|ED[89]).(?:[89AB].)?"
    "|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|.."
)
RECORDS = f"""(
    SELECT *, coalesce(try(decode(payload)), array_to_string(
        [coalesce(try(decode(unhex(piece))), chr(65533))
            FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_CHAR_HEX_PATTERN}')], '')) AS record_text
    FROM shard_records)"""
TOKENS = f"""(
    SELECT shard_name, sequence_no, arrived_at,
        unnest(string_split(rtrim(record_text, ','), ',')) AS token
    FROM {RECORDS} WHERE NOT regexp_full_match(record_text, ',+'))"""


def place(partition_by: str, order_by: str) -> str:
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    nulls_first = ", ".join(f"{term} NULLS FIRST" for term in order_by.split(", "))
    return f"CAST(row_number() OVER ({partition_clause} ORDER BY {nulls_first}) AS INTEGER) AS place"


def ranking(
    flights: str,
    partition_by: str,
    entity: str,
    metric: str,
    top_n: int | None,
    where: str = "true",
) -> str:
    """Build a query that ranks `entity` by the mean of `dep` or `arr` over typed flights."""
    group_keys = f"{partition_by}, {entity}" if partition_by else entity
    return f"""
        SELECT {group_keys}, {place(partition_by, f"avg({metric}), {entity}")}, avg({metric}) AS avg_delay,
            count(*) AS flight_count, count({metric}) AS delay_count
        FROM {flights} WHERE {all_not_null(group_keys) if partition_by else "true"} AND {where}
        GROUP BY {group_keys} {f"QUALIFY place <= {top_n}" if top_n else ""}"""


def legs(flights: str) -> str:
    """Build a subquery that selects candidate first and second legs in 2008 from typed flights."""
    return f"""(
        WITH in_period AS (SELECT * FROM {flights} WHERE year(flight_day) = 2008)
        SELECT 1 AS leg, * FROM in_period WHERE dep_minute <= 720
        UNION ALL SELECT 2, * FROM in_period WHERE dep_minute >= 720)"""


def best_legs(flights: str) -> str:
    return f"""(
        SELECT * FROM {legs(flights)} WHERE {all_not_null("origin, dest, arr")}
        QUALIFY arr = min(arr) OVER (PARTITION BY leg, origin, dest, flight_day))"""


def build_itineraries_sql(flights: str) -> str:
    return f"""(
        WITH best AS (
            SELECT leg, origin, dest, flight_day, arr, sched_dep,
                unique_carrier || ' ' || flight_num AS flight,
                strftime(sched_dep, '%H:%M %d/%m/%Y') AS depart
            FROM {best_legs(flights)})
        SELECT a.flight_day AS travel_date, a.origin, a.dest AS via, b.dest,
            a.flight AS flight_1, a.depart AS depart_1, a.arr AS delay_1,
            b.flight AS flight_2, b.depart AS depart_2, b.arr AS delay_2, a.arr + b.arr AS total
        FROM best a JOIN best b ON b.origin = a.dest AND b.flight_day = a.flight_day + 2
        WHERE a.leg = 1 AND b.leg = 2)"""


def build_itinerary_items_sql(flights: str, where: str) -> str:
    def format_delay(column: str) -> str:
        return f"CASE WHEN {column} = 0 THEN '0.0' ELSE CAST({column} AS VARCHAR) END"

    return f"""
        SELECT DISTINCT concat_ws('-', origin, via, dest, depart_1, depart_2) AS item_key,
            {format_delay("delay_1")} || ',' || {format_delay("delay_2")} AS item_value
        FROM {build_itineraries_sql(flights)} WHERE {where}"""
