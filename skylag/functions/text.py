"""String formatting for reports and for store keys and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    month,
    when,
    year,
)

from skylag.functions.times import hour_of

KEY_SEPARATOR = "-"

# Placeholder written to a ranking store for a group with no valid delays.
NULL_MEAN_TEXT = "None"

_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def build_composite_key(*parts: Column | str) -> Column:
    return concat_ws(KEY_SEPARATOR, *parts)


def format_double(number: Column) -> Column:
    """Format a double at full precision, with at least one decimal and no scientific notation."""
    text = number.cast("string")
    fixed_point = call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))
    return when(text.contains("E"), fixed_point).otherwise(text)


def mean_text(mean: Column) -> Column:
    return coalesce(format_double(mean), lit(NULL_MEAN_TEXT))


def format_flight_label(carrier: Column, flight_number: Column) -> Column:
    """Format a flight label such as `Q0 1234`, returning null if either part is null."""
    return concat(carrier, lit(" "), flight_number)


def _zero_pad(number: Column, width: int = 2) -> Column:
    return lpad(number.cast("string"), width, "0")


def format_date(day: Column, separator: str = "-") -> Column:
    """Format a date as `dd-MM-yyyy`, using the given separator."""
    return concat_ws(
        separator, _zero_pad(F.day(day)), _zero_pad(month(day)), _zero_pad(year(day), 4)
    )


def format_departure(day: Column, minutes: Column) -> Column:
    """Format a local departure time as `HH:mm dd/MM/yyyy`.

    Avoids `date_format`, which shifts times that fall in a DST gap of the session time zone.
    """
    time_text = concat_ws(":", _zero_pad(hour_of(minutes)), _zero_pad(minutes % 60))
    return concat_ws(" ", time_text, format_date(day, "/"))
