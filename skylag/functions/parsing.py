"""Strict parsers for delays, dates and times of day. Invalid input yields null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

_DELAY_PATTERN = r"\A *+[+-]?(?=[0-9])0*+[0-9]{0,308}+(?:\.[0-9]++)? *+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK_PATTERN = r"\A(?:(?:[01]?[0-9]|2[0-3])?[0-5])?[0-9]\z"


def parse_delay(text: Column) -> Column:
    """Parse a delay in minutes from a plain decimal, which may be signed and padded with spaces.

    Values with 309 or more integer digits can overflow a double and are treated as invalid.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal delays are formatted identically.
    return when(text.rlike(_DELAY_PATTERN), text.cast("double") + 0.0)


def parse_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_clock(text: Column) -> Column:
    """Parse `HHmm` as minutes since midnight. Leading zeros are optional; seconds are ignored."""
    digits = trim(text).substr(1, 4)
    hhmm = digits.cast("int")
    return when(
        digits.rlike(_CLOCK_PATTERN), (hhmm / 100).cast("int") * 60 + hhmm % 100
    )


def parse_actual_clock(text: Column) -> Column:
    """Parse an actual departure or arrival time like `parse_clock`, allowing 2400 for midnight."""
    return when(trim(text).startswith("2400"), 24 * 60).otherwise(parse_clock(text))
