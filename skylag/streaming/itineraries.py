"""Streaming itinerary jobs. Legs are compared and paired across batches, not just within one."""

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, rank

from skylag import watchlist
from skylag.functions.conditions import is_in_tuples
from skylag.operators.extremes import min_per_group, min_row_per_group_large
from skylag.operators.fields import scheduled_departure
from skylag.operators.itineraries import (
    ITINERARY_STORE,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    resolve_trip_requests,
    build_itinerary_items,
    pair_legs,
    trip_of_key,
)
from skylag.operators.joins import lookup_join
from skylag.operators.legs import (
    CONNECTION_KEY,
    DEPARTURE_KEY,
    LEG_FIELDS,
    LEG_SCHEMA,
    SLOT_KEY,
    DEFAULT_TRIP_RULES,
    TRIP_KEY,
    Trip,
    TripRules,
    connection_columns,
    filter_flights_for_trips,
    valid_legs,
)
from skylag.operators.messages import decode_flights, prefilter_by_codes
from skylag.scratch import (
    Materialized,
    compact_partitions,
    materialize,
    new_scratch_path,
)
from skylag.sinks.stores import Mirror, Stores
from skylag.sinks.tables import BatchId, ScopeOverwriteTable, Table
from skylag.sources.tables import read_table, stream_table
from skylag.streaming.job import UpdatingJob


class ItineraryStore(UpdatingJob):
    """Maintains the itineraries for a small, fixed set of trips in the itinerary store.

    The state holds the minimum delay per scheduled departure minute on the trips' routes and
    dates, so its size does not depend on the number of messages.
    """

    output_mode = "complete"
    state = "small"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        trips: Sequence[Trip] = watchlist.TRIPS,
        rules: TripRules = DEFAULT_TRIP_RULES,
        mirror: Mirror | None = None,
    ):
        super().__init__(spark, folder)
        self.trips = trips
        self.rules = rules
        self.stores = Stores(spark, f"{self.folder}/stores", mirror)

    def selection(self) -> str:
        return f"{sorted(self.trips)}, {self.rules}"

    def transform(self, source: DataFrame) -> DataFrame:
        routes = [route for trip in self.trips for route in (trip[0:2], trip[1:3])]
        flights = decode_flights(prefilter_by_codes(source, routes), LEG_FIELDS)
        legs = valid_legs(
            filter_flights_for_trips(flights, self.trips, self.rules), self.rules
        )
        return min_per_group(legs, DEPARTURE_KEY, "arr_delay")

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        delay_rank = rank().over(Window.partitionBy(*SLOT_KEY).orderBy("arr_delay"))
        best_legs = rows.withColumn("place", delay_rank).where(col("place") == 1)
        items = build_itinerary_items(
            best_legs, self.rules, is_in_tuples(TRIP_KEY, self.trips)
        )
        self.stores.replace_scopes(items, trip_of_key, batch)

    def result(self) -> DataFrame:
        return self.stores.store(ITINERARY_STORE)


class AllItineraries(UpdatingJob):
    """Maintains the full report, overwriting only the stopovers and travel dates a batch affects.

    `contenders` holds the candidate legs: those that had the minimum delay in their slot, including
    ties, when they were ingested. A slot's minimum can only decrease, so this small set always
    contains the overall best legs, and a batch with no new candidates changes no itineraries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: TripRules = DEFAULT_TRIP_RULES,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.contenders = Table(spark, f"{self.folder}/contenders", LEG_SCHEMA)
        schema = f"travel_date date, {REPORT_SCHEMA}"
        self.report = ScopeOverwriteTable(
            spark, f"{self.folder}/report", schema, scope=CONNECTION_KEY
        )

    def selection(self) -> str:
        return str(self.rules)

    def transform(self, source: DataFrame) -> DataFrame:
        return valid_legs(decode_flights(source, LEG_FIELDS), self.rules)

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        # Legs fall within the rules' date range, so the collected set of dates is bounded.
        incoming_legs = materialize(rows, days=collect_set("flight_date"))
        if not incoming_legs.row_count:
            return
        stopover_duration = timedelta(self.rules.stay_days)
        affected_dates = {
            day + stopover_duration * offset
            for day in incoming_legs.metrics["days"]
            for offset in (-1, 0, 1)
        }
        is_affected_date = col("flight_date").isin(sorted(map(str, affected_dates)))

        is_changed = col("offer") == col("arr_delay")
        slot_minimums = materialize(
            incoming_legs.rows.withColumn("offer", col("arr_delay"))
            .unionByName(
                self.contenders.read().where(is_affected_date), allowMissingColumns=True
            )
            .groupBy(*SLOT_KEY)
            .agg(F.min("arr_delay").alias("arr_delay"), F.min("offer").alias("offer")),
            changes=count_if(is_changed),
        )
        if slot_minimums.metrics["changes"]:
            join_keys = [*SLOT_KEY, "arr_delay"]
            new_candidates = lookup_join(
                incoming_legs.rows, slot_minimums, join_keys, "left_semi"
            )
            self.contenders.append(compact_partitions(new_candidates), batch)
            best_legs = lookup_join(
                self.contenders.read().where(is_affected_date),
                slot_minimums,
                join_keys,
                "left_semi",
            )
            self._revise(best_legs, slot_minimums.rows.where(is_changed), batch)

    def result(self) -> DataFrame:
        return self.report.read().select(*REPORT_COLUMNS)

    def _revise(
        self, best_legs: DataFrame, changed_slots: DataFrame, batch: BatchId
    ) -> None:
        connection_exprs = connection_columns(self.rules)
        changed_keys = (
            changed_slots.withColumns(connection_exprs)
            .select(*CONNECTION_KEY)
            .distinct()
        )
        affected_legs = lookup_join(
            best_legs.withColumns(connection_exprs),
            materialize(changed_keys),
            CONNECTION_KEY,
            "left_semi",
        )
        self.report.append(
            pair_legs(materialize(affected_legs.drop(*CONNECTION_KEY)), self.rules),
            batch,
        )


class TripRequestResponder(UpdatingJob):
    """Resolves each trip request once, using the best legs in the given flight history.

    The history is reduced to one leg per slot and materialized on the first batch of a run, so
    later batches only perform lookups.
    """

    schema = (
        "request_id bigint, status string, depart_1 timestamp_ntz, delay_1 double, "
        "depart_2 timestamp_ntz, delay_2 double"
    )

    def __init__(
        self,
        flights: DataFrame,
        folder: str | None = None,
        rules: TripRules = DEFAULT_TRIP_RULES,
    ):
        super().__init__(flights.sparkSession, folder)
        self.flights = flights
        self.rules = rules
        self.answers = Table(self.spark, f"{self.folder}/answers", self.schema)
        self._best_path = new_scratch_path(self.spark, "best-legs")

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("request_id", *TRIP_KEY)

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        self.answers.append(
            resolve_trip_requests(rows, self._best, ["depart", "delay"], self.rules),
            batch,
        )

    def result(self) -> DataFrame:
        return self.answers.read()

    @cached_property
    def _best(self) -> Materialized:
        legs = valid_legs(self.flights, self.rules)
        best_legs = min_row_per_group_large(
            legs, SLOT_KEY, ["arr_delay", "crs_dep_time"]
        )
        detail_columns = {"depart": scheduled_departure(), "delay": col("arr_delay")}
        return materialize(
            best_legs.withColumns(detail_columns).select(*SLOT_KEY, *detail_columns),
            self._best_path,
        )


def stream_itinerary_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the least-delayed itineraries for the watchlist trips in the itinerary store."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return ItineraryStore(spark, output_dir).drain(messages).result()


def stream_all_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the full itinerary report, updating it when late messages contain better flights."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return AllItineraries(spark, output_dir).drain(messages).result()


def stream_request_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve a stream of trip requests against the flight history, reporting any missing leg."""
    job = TripRequestResponder(read_table(spark, data_dir, "flights"), output_dir)
    return job.drain(stream_table(spark, data_dir, "itinerary_requests")).result()
