"""Parse raw string flight fields into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from skylag.functions.conditions import all_not_null
from skylag.functions.parsing import parse_clock, parse_date, parse_delay
from skylag.functions.times import to_timestamp_ntz

PARSERS = {
    "flight_date": parse_date,
    "crs_dep_time": parse_clock,
    "dep_time": parse_clock,
    "dep_delay": parse_delay,
    "crs_arr_time": parse_clock,
    "arr_time": parse_clock,
    "arr_delay": parse_delay,
}

TYPED_FLIGHT_SCHEMA = (
    "day_of_week string, flight_date date, unique_carrier string, flight_num string, "
    "origin string, dest string, sched_dep timestamp_ntz, dep_delay double, arr_delay double"
)


def select_evaluated_once(
    rows: DataFrame, keep: Sequence[str], **exprs: Column
) -> DataFrame:
    """Select the `keep` columns and the expensive `exprs`, evaluating each only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it. The
    optimiser does not do this for generator output, so the values are passed through a generator.
    """
    projected_df = rows.select(
        *keep, *(expr.alias(name) for name, expr in exprs.items())
    )
    return (
        projected_df.select(*keep, inline(array(struct(*exprs))))
        if exprs
        else projected_df
    )


def parse_flights(
    flights: DataFrame, required: Sequence[str] = (), optional: Sequence[str] = ()
) -> DataFrame:
    """Select columns, parse any dates, times and delays among them, and drop invalid rows.

    Clock times become minutes since midnight. A row is kept if all its `required` columns are
    non-null and valid; invalid `optional` values become null. Columns that are already typed, as
    in the landing table, pass through unchanged.
    """
    selected_cols = [*required, *optional]
    unparsed_cols = {
        name for name, dtype in flights.dtypes if dtype == "string" and name in PARSERS
    }
    parse_exprs = {
        name: PARSERS[name](col(name))
        for name in selected_cols
        if name in unparsed_cols
    }
    passthrough_cols = [name for name in selected_cols if name not in parse_exprs]
    is_valid = all_not_null(required)
    return (
        select_evaluated_once(flights.where(is_valid), passthrough_cols, **parse_exprs)
        .where(is_valid)
        .select(*selected_cols)
    )


def scheduled_departure() -> Column:
    """Build the timezone-naive `sched_dep` from a typed flight's date and scheduled time."""
    return to_timestamp_ntz(col("flight_date"), col("crs_dep_time")).alias("sched_dep")


def to_typed_records(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert every flight to `TYPED_FLIGHT_SCHEMA`, preceded by the `keep` columns."""
    leading_cols = [*keep, "day_of_week", "flight_date", "unique_carrier", "flight_num"]
    route_cols = ["origin", "dest"]
    delay_cols = ["dep_delay", "arr_delay"]
    parsed_df = parse_flights(
        flights, optional=[*leading_cols, *route_cols, "crs_dep_time", *delay_cols]
    )
    return parsed_df.select(
        *leading_cols, *route_cols, scheduled_departure(), *delay_cols
    )
