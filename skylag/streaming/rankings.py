"""Streaming delay rankings computed from the flight topic."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, trunc

from skylag import watchlist
from skylag.functions.parsing import parse_delay
from skylag.functions.times import calendar_day
from skylag.operators.messages import decode_flights, prefilter_by_codes
from skylag.operators.ranking import (
    LEADERBOARD_SCHEMA,
    CARRIER,
    ORIGIN_CARRIER,
    ORIGIN_DEST,
    ROUTE_CARRIER,
    WEEKDAY,
    Ranking,
    build_leaderboard_items,
    delay_totals,
    entry_totals,
    required_fields,
    build_leaderboard,
    ranking_totals,
)
from skylag.plans.ingest import publish_lines
from skylag.scratch import materialize
from skylag.sinks.stores import ITEM_ID, Mirror, Stores, ranking_scope
from skylag.sinks.tables import BatchId, Table
from skylag.sources.tables import stream_table
from skylag.sources.topics import Topic
from skylag.streaming.job import RunningAggregate, UpdatingJob

WATCHED_ORIGIN_CARRIER = ORIGIN_CARRIER.watching(watchlist.ORIGINS)
WATCHED_ORIGIN_DEST = ORIGIN_DEST.watching(watchlist.ORIGINS)
WATCHED_ROUTE_CARRIER = ROUTE_CARRIER.watching(watchlist.ROUTES)
STANDING_RANKINGS = (
    WEEKDAY,
    CARRIER,
    WATCHED_ORIGIN_CARRIER,
    WATCHED_ORIGIN_DEST,
    WATCHED_ROUTE_CARRIER,
)


def _decode_for_rankings(
    messages: DataFrame, rankings: Sequence[Ranking], keep: Sequence[str] = ()
) -> DataFrame:
    """Decode only the messages and fields required by the rankings."""
    if all(ranking.watched is not None for ranking in rankings):
        scopes = sorted({scope for ranking in rankings for scope in ranking.watched})
        messages = prefilter_by_codes(messages, scopes)
    code_fields, delay_fields = required_fields(rankings)
    return decode_flights(messages, [*code_fields, *delay_fields], keep)


def _parse_stored_means(items: DataFrame, *keep: str) -> DataFrame:
    return items.select(
        "item_key", parse_delay(col("item_value")).alias("avg_delay"), *keep
    )


class Rankings(UpdatingJob):
    """Maintain multiple rankings in a single pass over the topic.

    Each micro-batch overwrites `board` with all rankings and upserts the per-airport and
    per-route entries into a store named after their ranking. Items that drop out of a ranking
    remain in the store unless `drop_stale` is set. State is one sum and count per ranked group.
    """

    output_mode = "complete"
    state = "small"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rankings: Sequence[Ranking] = STANDING_RANKINGS,
        *,
        drop_stale: bool = False,
        mirror: Mirror | None = None,
    ):
        super().__init__(spark, folder)
        self.rankings = list(rankings)
        self.drop_stale = drop_stale
        self.board = Table(spark, f"{self.folder}/board", LEADERBOARD_SCHEMA)
        self.stores = Stores(spark, f"{self.folder}/stores", mirror)
        self._stored = [ranking.name for ranking in rankings if ranking.scope]

    def selection(self) -> str:
        watchlists = {r.name: r.watched and sorted(r.watched) for r in self.rankings}
        return json.dumps(watchlists, sort_keys=True)

    def transform(self, source: DataFrame) -> DataFrame:
        return ranking_totals(
            _decode_for_rankings(source, self.rankings), self.rankings
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.board.replace(build_leaderboard(batch_df, self.rankings), batch_id)
        if self._stored and self.drop_stale:
            self.stores.replace_scopes(self._current_items(), ranking_scope, batch_id)
        elif self._stored:
            self.stores.put(self._current_items(), batch_id)

    def result(self) -> DataFrame:
        return self.board.read()

    def places(self, ranking: Ranking) -> DataFrame:
        """Return `place`, code and `avg_delay` for a ranking with no airport or route scope."""
        entries = self.result().where(col("ranking") == ranking.name)
        return entries.select(
            "place", col("ranked_code").alias(ranking.ranked), "avg_delay"
        )

    def stored_means(self) -> DataFrame:
        """Read `item_key` and `avg_delay` from the stores for the currently ranked items."""
        return _parse_stored_means(self.stores.get(self._current_items()))

    def _current_items(self) -> DataFrame:
        return build_leaderboard_items(
            self.result().where(col("ranking").isin(self._stored))
        )


def _build_refresh_batch_id(month: date) -> BatchId:
    return BatchId("monthly refresh", month.toordinal())


class MonthlyRouteStore(RunningAggregate):
    """An upsert-only route store, refreshed once per month of topic append time.

    The stream only aggregates monthly totals, so messages may arrive out of order.
    `put_months` then upserts the ranking as of each month end, oldest first.
    """

    ranking = WATCHED_ROUTE_CARRIER
    key = ["month", *ranking.codes]
    schema = (
        "month date, origin string, dest string, unique_carrier string, "
        "arr_delay_sum double, arr_delay_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.stores = Stores(spark, f"{self.folder}/stores")

    def transform(self, source: DataFrame) -> DataFrame:
        messages = source.withColumn(
            "month", trunc(col("appended_at").cast("date"), "month")
        )
        flights = _decode_for_rankings(messages, [self.ranking], keep=["month"])
        return delay_totals(
            flights.where(self.ranking.competes()), self.key, [self.ranking.delay]
        )

    def put_months(self) -> None:
        """Upsert each month's ranking once; always rewrite the latest, which may be incomplete."""
        months = sorted(
            row.month for row in self.table.read().select("month").distinct().collect()
        )
        pending_months = [
            month
            for month in months
            if not self.stores.table.holds(_build_refresh_batch_id(month))
        ]
        if not pending_months:
            return
        items = materialize(self._items_through(pending_months)).rows
        for month in pending_months:
            batch_id = _build_refresh_batch_id(month) if month < months[-1] else None
            snapshot = items.where(col("through") == calendar_day(month))
            self.stores.put(snapshot, batch_id, unique=True)

    def result(self) -> DataFrame:
        current = self._items_through([date.max]).select(
            *ITEM_ID, lit(False).alias("is_stale")
        )
        items = (
            self.stores.items()
            .join(current, ITEM_ID, "left")
            .fillna({"is_stale": True})
        )
        return _parse_stored_means(items, "is_stale")

    def _items_through(self, months: list[date]) -> DataFrame:
        """Return the cumulative ranking items as of the end of each given month."""
        cutoff_months = array(*map(calendar_day, months))
        totals = self.table.read().withColumn("through", explode(cutoff_months))
        totals_to_date = totals.where(col("month") <= col("through"))
        entries = entry_totals(totals_to_date, [self.ranking], per=["through"])
        return build_leaderboard_items(
            build_leaderboard(entries, [self.ranking], per=["through"]), "through"
        )


def rank_exported_routes(lines: DataFrame, topic: Topic, folder: str) -> Rankings:
    """Run end to end: publish export lines, then drain the topic into the route store."""
    spark = lines.sparkSession
    publish_lines(lines, topic, f"{folder}/quarantine")
    return Rankings(spark, folder, [WATCHED_ROUTE_CARRIER]).drain(topic.stream(spark))


def _run_ranking_job(
    spark: SparkSession, data_dir: str, folder: str | None, ranking: Ranking
) -> Rankings:
    messages = stream_table(spark, data_dir, "flight_messages")
    return Rankings(spark, folder, [ranking]).drain(messages)


def stream_weekday_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the days of the week by mean arrival delay."""
    return _run_ranking_job(spark, data_dir, output_dir, WEEKDAY).places(WEEKDAY)


def stream_carrier_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the 11 carriers with the lowest mean arrival delay."""
    return _run_ranking_job(spark, data_dir, output_dir, CARRIER).places(CARRIER)


def stream_origin_carrier_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the 10 carriers with the lowest mean departure delay per watched origin."""
    return _run_ranking_job(
        spark, data_dir, output_dir, WATCHED_ORIGIN_CARRIER
    ).stored_means()


def stream_origin_dest_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the 10 destinations with the lowest mean departure delay per watched origin."""
    return _run_ranking_job(
        spark, data_dir, output_dir, WATCHED_ORIGIN_DEST
    ).stored_means()


def stream_route_carrier_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the 10 carriers with the lowest mean arrival delay per watched route."""
    return _run_ranking_job(
        spark, data_dir, output_dir, WATCHED_ROUTE_CARRIER
    ).stored_means()


def stream_route_store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the upsert-only route store after monthly refreshes, with stale items flagged."""
    messages = stream_table(spark, data_dir, "flight_messages")
    job = MonthlyRouteStore(spark, output_dir).drain(messages)
    job.put_months()
    return job.result()
