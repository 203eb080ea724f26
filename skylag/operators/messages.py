"""Serialize flights to JSON messages and deserialize them, in batch or streaming DataFrames."""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    json_array_length,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    split,
    struct,
    substring_index,
    to_json,
    translate,
    try_element_at,
    when,
)

from skylag.functions.conditions import all_of, all_not_null, any_of
from skylag.operators.fields import select_evaluated_once
from skylag.schema import FIELDS, FLIGHT_KEY, MESSAGE_ORDER, WIRE_NAMES

# The canonical publisher layout: all twelve members in order, each a printable ASCII token.
_CANONICAL_MEMBERS_PATTERN = ", ?".join(
    f'"{member}": ?"[#-~]*"' for member in WIRE_NAMES.values()
)

# Up to this many fields, splitting a canonical message on quotes is faster than parsing it.
_FEW_FIELDS = 6

# The parser would normalize numeric literals (12.00 to 12.0), so each is quoted and wrapped in
# markers that are stripped after parsing. The pattern skips strings and never matches a key.
_NUMBER_MARKER = "<bare-7f3c9a1e5d2b4c68>"
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^-"0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*+:)"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def encode_flights(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each flight to a JSON `payload` with all twelve members, including nulls."""
    record = struct(*(col(field).alias(member) for field, member in WIRE_NAMES.items()))
    message = to_json(record, {"ignoreNullFields": "false"})
    return flights.select(*keep, message.cast("binary").alias("payload"))


def _has_no_trailing_content(payload: Column) -> Column:
    """Check that no content follows the first JSON object, since `from_json` would ignore it.

    This holds trivially if there is no closing brace before the last byte. Otherwise the payload
    must parse as exactly one array element, and as two when another element is appended.
    """
    has_early_brace = F.contains(payload.substr(lit(1), length(payload) - 1), lit(b"}"))
    prefix = concat(lit("["), payload.cast("string"))
    size, padded_size = (
        json_array_length(concat(prefix, lit(end))) for end in ("]", ",0]")
    )
    return ~has_early_brace | ((size == 1) & (padded_size == 2))


def _parse_payload(payload: Column, schema: str) -> Column:
    text = payload.cast("string")
    valid_text = when(is_valid_utf8(text) & _has_no_trailing_content(payload), text)
    marked_text = regexp_replace(
        valid_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return from_json(marked_text, schema, _STRICT_JSON_OPTIONS)


def _strip_number_markers(value: Column) -> Column:
    """Restore the original numeric literals in a parsed value, including nested ones."""
    stripped = regexp_replace(
        value, f'"?{_NUMBER_MARKER}([^<]*+){_NUMBER_MARKER}"?', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), stripped).otherwise(value)


def _has_canonical_layout(payload: Column) -> Column:
    has_layout = payload.cast("string").rlike(
        rf"\A\{{{_CANONICAL_MEMBERS_PATTERN}\}}\z"
    )
    return has_layout & ~F.contains(payload, lit(b"\\"))


def _extract_canonical_field(payload: Column, field: str) -> Column:
    """Extract a canonical message's field by counting quotes (4 per member) from the nearer end."""
    text = payload.cast("string")
    fields_before = FIELDS.index(field)
    fields_after = FIELDS[::-1].index(field)
    if fields_before < fields_after:
        return substring_index(
            substring_index(text, '"', 4 * fields_before + 4), '"', -1
        )
    return substring_index(substring_index(text, '"', -(4 * fields_after + 2)), '"', 1)


def member_names(payload: Column) -> Column:
    """Return a payload's top-level member names, or null if it is not a well-formed object."""
    return map_keys(_parse_payload(payload, "map<string, string>"))


def decode_flights(
    messages: DataFrame, fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into the `keep` columns followed by the flight's `fields` as strings.

    A payload that is not exactly one well-formed UTF-8 JSON object yields nulls.
    """
    payload = col("payload")
    members = [*(WIRE_NAMES[field] for field in fields), "corrupt"]
    parsed = _parse_payload(payload, ", ".join(f"{name} string" for name in members))
    if len(fields) <= _FEW_FIELDS:
        extracted = [
            *(_extract_canonical_field(payload, field) for field in fields),
            lit(None),
        ]
        canonical_record = struct(*map(Column.alias, extracted, members))
        parsed = when(_has_canonical_layout(payload), canonical_record).otherwise(
            parsed
        )
    record = col("record")
    is_valid = record["corrupt"].isNull()
    values = (
        when(is_valid, _strip_number_markers(record[WIRE_NAMES[name]])).alias(name)
        for name in fields
    )
    return select_evaluated_once(messages, keep, record=parsed).select(*keep, *values)


def decode_leniently(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode like `decode_flights`, but ignore key case and also accept unquoted CSV lines."""
    text = col("payload").cast("string")
    members = col("members")
    csv_values = col("pieces")
    parsed = select_evaluated_once(
        messages,
        keep,
        members=map_entries(_parse_payload(col("payload"), "map<string, string>")),
        pieces=when(is_valid_utf8(text) & ~text.contains('"'), split(text, ",")),
    )

    def extract_field(field: str) -> Column:
        def matches_field(entry: Column) -> Column:
            name = translate(
                entry["key"], string.ascii_uppercase, string.ascii_lowercase
            )
            return name == WIRE_NAMES[field].lower()

        last_match = try_element_at(F.filter(members, matches_field), lit(-1))["value"]
        csv_value = when(
            F.size(csv_values) == len(FIELDS), get(csv_values, FIELDS.index(field))
        )
        return coalesce(csv_value, _strip_number_markers(last_match))

    return select_evaluated_once(
        parsed, keep, **{field: extract_field(field) for field in FIELDS}
    )


def is_void() -> Column:
    """Check whether all twelve decoded fields are null."""
    return coalesce(*FIELDS).isNull()


def parse_flight_reports(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ordering columns, flight key and `fields` of messages with a complete key."""
    decoded = decode_flights(messages, [*FLIGHT_KEY, *fields], keep=MESSAGE_ORDER)
    return decoded.where(all_not_null(FLIGHT_KEY))


def prefilter_by_codes(
    messages: DataFrame, code_sets: Iterable[Sequence[str]]
) -> DataFrame:
    """Drop messages that cannot contain all the codes of any one set, without parsing them.

    JSON encodes letters either literally or with a backslash escape, so there are no false
    negatives. The remaining messages still have to be decoded and filtered.
    """

    def contains(text: str) -> Column:
        return F.contains("payload", lit(text.encode()))

    term_sets = sorted(
        {tuple(sorted(filter(str.isalpha, codes))) for codes in code_sets}
    )
    return messages.where(
        any_of(all_of(map(contains, terms)) for terms in term_sets) | contains("\\")
    )
