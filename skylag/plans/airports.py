"""Airport reports: disruption periods, departure backlogs and missed-connection risk.

Flights are pre-aggregated by day or minute, so window partition sizes are bounded by the time
range rather than by an airport's traffic.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    date_from_unix_date,
    explode_outer,
    floor,
    inline,
    lit,
    pmod,
    rint,
    row_number,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from skylag.functions.times import MINUTES_PER_DAY, to_timestamp_ntz
from skylag.operators.extremes import least
from skylag.operators.fields import parse_flights
from skylag.sources.tables import read_table

LAYOVER_MINUTES = (45, 60, 90, 120, 180)

# Minimum connection time: how long a passenger needs to get from one gate to the next.
CHANGE_MINUTES = 30

# Minutes from the Unix epoch to the end of year 9999, after which no flight can be scheduled.
_CALENDAR_END_MINUTES = ((date.max - date(1970, 1, 1)).days + 1) * MINUTES_PER_DAY


def airport_disruption_spells(
    spark: SparkSession, data_dir: str, min_flights: int = 3, min_excess: float = 30
) -> DataFrame:
    """Find each airport's runs of consecutive disrupted days with at least `min_flights` each.

    A disrupted day has a mean departure delay at least `min_excess` minutes above the airport mean.
    """
    daily_totals = (
        parse_flights(
            read_table(spark, data_dir, "flights"),
            ["origin", "flight_date", "dep_delay"],
        )
        .groupBy("origin", "flight_date")
        .agg(F.count("*").alias("flights"), F.sum("dep_delay").alias("minutes"))
    )
    window = Window.partitionBy("origin")
    baseline_delay = F.sum("minutes").over(window) / F.sum("flights").over(window)
    excess_delay = col("minutes") / col("flights") - col("usual_delay")
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    island_id = unix_date("flight_date") - row_number().over(
        window.orderBy("flight_date")
    )
    return (
        daily_totals.withColumn("usual_delay", baseline_delay)
        .where((col("flights") >= min_flights) & (excess_delay >= min_excess))
        .withColumn("spell", island_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("flight_date").alias("first_day"),
            F.count("*").alias("day_count"),
            F.sum("flights").alias("flight_count"),
            (F.sum("minutes") / F.sum("flights")).alias("avg_delay"),
            F.max("usual_delay").alias("usual_delay"),
        )
        .drop("spell")
    )


def airport_departure_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of overdue flights per airport and day, and when it was first reached.

    A flight is overdue from its scheduled time until it departs, even across several days.
    A day is included if a flight with a known delay was scheduled on it and any flight was
    overdue. Used for gate and lounge capacity planning.
    """
    group_cols = ["origin", "flight_date"]
    flights = parse_flights(
        read_table(spark, data_dir, "flights"),
        [*group_cols, "crs_dep_time", "dep_delay"],
    )
    midnight = unix_date("flight_date").cast("bigint") * MINUTES_PER_DAY
    overdue_start = when(col("dep_delay") > 0, midnight + col("crs_dep_time"))
    overdue_end = overdue_start + col("dep_delay")
    # A zero-delta event at midnight carries the backlog over from previous days.
    events = stack(
        lit(3),
        *(midnight, lit(0)),
        *(overdue_start, lit(1)),
        *(when(overdue_end < _CALENDAR_END_MINUTES, ceil(overdue_end)), lit(-1)),
    )
    event_time = col("moment")
    delta = col("change")
    backlog = (
        flights.select("origin", events.alias("moment", "change"))
        .where(event_time.isNotNull())
        .groupBy("origin", event_time)
        .agg(F.sum(delta).alias("net"), bool_or(delta == 0).alias("opens_day"))
        .withColumns(
            {
                "most_first": -F.sum("net").over(
                    Window.partitionBy("origin").orderBy(event_time)
                ),
                "flight_date": date_from_unix_date(
                    floor(event_time / MINUTES_PER_DAY).cast("int")
                ),
                "minute": pmod(event_time, MINUTES_PER_DAY),
            }
        )
    )
    peaks = least(
        backlog, group_cols, ["most_first", "minute"], is_served=bool_or("opens_day")
    )
    peaks = peaks.where(col("is_served") & (col("most_first") < 0))
    return peaks.select(
        *group_cols,
        (-col("most_first")).alias("peak_overdue"),
        to_timestamp_ntz(col("flight_date"), col("minute")).alias("peak_at"),
    )


def _movement(airport_col: str, delay_col: str) -> Column:
    return struct(
        col(airport_col).alias("via"),
        rint(delay_col).alias("delay"),
        lit(airport_col == "dest").alias("arrives"),
    )


def missed_connection_risk(
    spark: SparkSession, data_dir: str, layovers: Sequence[int] = LAYOVER_MINUTES
) -> DataFrame:
    """Estimate the probability of a missed connection per airport and layover duration.

    Each departure is compared with all same-day arrivals, since disruptions delay both. To avoid
    a pairwise join, a cumulative count over arrival delays, rounded to whole minutes, gives the
    number of arrivals that make the connection.
    """
    flights = read_table(spark, data_dir, "flights")
    group_cols = ["via", "flight_date"]
    movements = array(_movement("dest", "arr_delay"), _movement("origin", "dep_delay"))
    is_arrival = col("arrives")
    count = col("count")
    delay_counts = (
        parse_flights(
            flights, ["flight_date"], ["origin", "dest", "dep_delay", "arr_delay"]
        )
        .select("flight_date", inline(movements))
        .dropna()
        .groupBy(*group_cols, "delay", "arrives")
        .count()
        .withColumn(
            "layover_minutes", explode_outer(when(~is_arrival, lit(list(layovers))))
        )
    )
    # Sort arrivals by their delay, and departures by the maximum arrival delay they allow.
    sort_key = col("delay") + zeroifnull(col("layover_minutes") - CHANGE_MINUTES)
    arrivals = F.sum(when(is_arrival, count).otherwise(0))
    window = Window.partitionBy(*group_cols)
    connection_rate = try_divide(
        arrivals.over(window.orderBy(sort_key)), arrivals.over(window)
    )
    return (
        delay_counts.withColumn("in_time", connection_rate)
        .dropna()
        .groupBy("via", "layover_minutes")
        .agg(
            F.sum(count).alias("departure_count"),
            (F.sum(count * (1 - col("in_time"))) / F.sum(count)).alias("miss_chance"),
        )
    )
