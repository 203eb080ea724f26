"""Rank groups of flights by mean delay.

Flights are always aggregated to one row per group before sorting. Map-side partial aggregation
prevents skew from busy airports, and the ranking windows run over groups rather than individual
flights.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from skylag.functions.conditions import all_not_null, any_of, is_in_tuples
from skylag.functions.text import build_composite_key, mean_text
from skylag.operators.fields import parse_flights

# The scope code of a ranking that is not partitioned by airport or route.
GLOBAL_SCOPE = "all"

LEADERBOARD_SCHEMA = (
    "ranking string, scope_code string, place int, ranked_code string, avg_delay double"
)


@dataclass(frozen=True)
class Ranking:
    """A ranking of the top `places` values of `ranked` per `scope`, by lowest mean `delay`.

    `places=None` keeps all ranks and `watched=None` all scopes. A group needs `min_delays` valid
    delays to be ranked; a group with none has a null mean and sorts first.
    """

    name: str
    scope: tuple[str, ...]
    ranked: str
    delay: str
    places: int | None
    watched: tuple[tuple[str, ...], ...] | None = None
    min_delays: int = 0

    @property
    def codes(self) -> list[str]:
        return [*self.scope, self.ranked]

    def watching(self, scopes: Iterable[str | Sequence[str]]) -> Self:
        """Return a copy of this ranking restricted to the given airports or routes."""
        scope_keys = tuple(
            (scope,) if isinstance(scope, str) else tuple(scope) for scope in scopes
        )
        if any(len(scope) != len(self.scope) for scope in scope_keys):
            raise ValueError(f"the scopes of {self.name} consist of {self.scope}")
        return replace(self, watched=scope_keys)

    def competes(self) -> Column:
        """Check flight eligibility. Scoped rankings use codes as keys, so none may be null."""
        if not self.scope:
            return lit(True)
        if self.watched is None:
            return all_not_null(self.codes)
        return all_not_null(self.codes) & is_in_tuples(self.scope, self.watched)


WEEKDAY = Ranking("weekday", (), "day_of_week", "arr_delay", None)
CARRIER = Ranking("carrier", (), "unique_carrier", "arr_delay", 11)
ORIGIN_CARRIER = Ranking(
    "origin_carrier", ("origin",), "unique_carrier", "dep_delay", 10
)
ORIGIN_DEST = Ranking("origin_dest", ("origin",), "dest", "dep_delay", 10)
ROUTE_CARRIER = Ranking(
    "route_carrier", ("origin", "dest"), "unique_carrier", "arr_delay", 10
)


def mean_delays(
    flights: DataFrame, group_cols: Sequence[str], delay_col: str
) -> DataFrame:
    """Aggregate untyped flights into `avg_delay`, `flight_count` and the valid `delay_count`."""
    return (
        parse_flights(flights, optional=[*group_cols, delay_col])
        .groupBy(*group_cols)
        .agg(
            avg(delay_col).alias("avg_delay"),
            count("*").alias("flight_count"),
            count(delay_col).alias("delay_count"),
        )
    )


def with_ranks(
    groups: DataFrame,
    scope_cols: Sequence[str],
    ranked_col: str,
    top_n: int | None = None,
    by: Column | str = "avg_delay",
) -> DataFrame:
    """Add a 1-based `place` per scope: ascending, nulls first, ties broken by `ranked_col`."""
    window = Window.partitionBy(*scope_cols).orderBy(
        asc_nulls_first(by), asc_nulls_first(ranked_col)
    )
    ranked = groups.withColumn("place", row_number().over(window))
    return ranked if top_n is None else ranked.where(col("place") <= top_n)


def rank_flights(flights: DataFrame, ranking: Ranking) -> DataFrame:
    """Compute a ranking from untyped flights."""
    means = mean_delays(flights.where(ranking.competes()), ranking.codes, ranking.delay)
    eligible = means.where(col("delay_count") >= ranking.min_delays)
    ranked = with_ranks(eligible, ranking.scope, ranking.ranked, ranking.places)
    return ranked.select(
        *ranking.codes, "place", "avg_delay", "flight_count", "delay_count"
    )


def delay_totals(
    flights: DataFrame, group_cols: Sequence[str], delay_cols: Sequence[str]
) -> DataFrame:
    """Compute additive totals per group: `flight_count`, `<delay>_sum` and `<delay>_count`."""
    sums = [F.sum(delay_col).alias(f"{delay_col}_sum") for delay_col in delay_cols]
    counts = [count(delay_col).alias(f"{delay_col}_count") for delay_col in delay_cols]
    parsed = parse_flights(flights, optional=[*group_cols, *delay_cols])
    return parsed.groupBy(*group_cols).agg(
        count("*").alias("flight_count"), *sums, *counts
    )


def pooled_mean(delay_col: str) -> Column:
    """Return an aggregate expression for the overall mean across `delay_totals` rows."""
    return try_divide(F.sum(f"{delay_col}_sum"), F.sum(f"{delay_col}_count"))


def required_fields(rankings: Sequence[Ranking]) -> tuple[list[str], list[str]]:
    """Return the grouping columns and delay columns that the rankings read."""
    group_cols = sorted({name for ranking in rankings for name in ranking.codes})
    return group_cols, sorted({ranking.delay for ranking in rankings})


def ranking_totals(flights: DataFrame, rankings: Sequence[Ranking]) -> DataFrame:
    """Compute `entry_totals` from untyped flights. These totals are the only streaming state."""
    group_cols, delay_cols = required_fields(rankings)
    eligible = flights.where(any_of(ranking.competes() for ranking in rankings))
    sums = (col(name).alias(f"{name}_sum") for name in delay_cols)
    counts = (
        col(name).isNotNull().cast("int").alias(f"{name}_count") for name in delay_cols
    )
    per_flight = parse_flights(eligible, optional=[*group_cols, *delay_cols]).select(
        *group_cols, *sums, *counts
    )
    return entry_totals(per_flight, rankings)


def _ranking_entry(ranking: Ranking) -> Column:
    entry = struct(
        lit(ranking.name).alias("ranking"),
        array(*ranking.scope or [lit(GLOBAL_SCOPE)]).alias("scope"),
        col(ranking.ranked).alias("ranked_code"),
        col(f"{ranking.delay}_sum").alias("delay_sum"),
        col(f"{ranking.delay}_count").alias("delay_count"),
    )
    return when(ranking.competes(), entry)


def entry_totals(
    totals: DataFrame, rankings: Sequence[Ranking], per: Sequence[str] = ()
) -> DataFrame:
    """Roll up `delay_totals` sums and counts by ranking, scope, ranked code and `per` columns."""
    return (
        totals.select(*per, inline(array(*map(_ranking_entry, rankings))))
        .where(col("ranking").isNotNull())
        .groupBy(*per, "ranking", "scope", "ranked_code")
        .agg(*(F.sum(name).alias(name) for name in ("delay_sum", "delay_count")))
    )


def build_leaderboard(
    entries: DataFrame, rankings: Sequence[Ranking], per: Sequence[str] = ()
) -> DataFrame:
    """Build a single leaderboard for several rankings from their `entry_totals`.

    Entries are ranked separately for each combination of the additional `per` columns.
    """

    def get_setting(name: str) -> Column:
        values = (
            when(col("ranking") == spec.name, getattr(spec, name)) for spec in rankings
        )
        return coalesce(*values).cast("int")

    means = entries.where(col("delay_count") >= get_setting("min_delays")).withColumns(
        {
            "avg_delay": try_divide("delay_sum", "delay_count"),
            "places": get_setting("places"),
        }
    )
    # A constant limit lets Spark prune groups outside the top N before the shuffle.
    limits = [ranking.places for ranking in rankings]
    max_rank = None if None in limits else max(limits)
    return (
        with_ranks(means, [*per, "ranking", "scope"], "ranked_code", max_rank)
        .where(col("places").isNull() | (col("place") <= col("places")))
        .withColumn("scope_code", build_composite_key("scope"))
        .select(*per, "ranking", "scope_code", "place", "ranked_code", "avg_delay")
    )


def build_leaderboard_items(leaderboard: DataFrame, *keep: str) -> DataFrame:
    """Convert a leaderboard to store items: keys like `LGA-BOS-Q0`, with the mean as a string."""
    return leaderboard.select(
        *keep,
        col("ranking").alias("store_name"),
        build_composite_key("scope_code", "ranked_code").alias("item_key"),
        mean_text(col("avg_delay")).alias("item_value"),
    )
