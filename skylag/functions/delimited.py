"""Split comma-separated text: export lines into fields and stream payloads into tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_CSV_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_plain_fields(line: Column, num_fields: int) -> Column:
    """Split on commas into the first `num_fields` fields plus the remainder, ignoring quoting."""
    return split(line, ",", num_fields + 1)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE_PATTERN), fields
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if its value is empty."""
    inner_text = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(inner_text, lit('""'), lit('"')))
        .otherwise(field)
    )


def payload_text(payload: Column) -> Column:
    """Decode a payload as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def tokens(payload: Column) -> Column:
    """Split a payload on commas, dropping trailing empty tokens.

    An empty payload yields one empty token; a payload containing only commas yields none.
    """
    text = payload_text(payload)
    trimmed = rtrim(text, lit(","))
    return (
        when(~payload.cast("string").endswith(","), split(text, ","))
        .when(trimmed != "", split(trimmed, ","))
        .otherwise(array())
    )
