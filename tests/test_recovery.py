"""Test that streaming results are independent of micro-batch boundaries and crash points."""

import functools
import itertools
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skylag.schema import TABLE_SCHEMAS
from skylag.sinks import tables
from skylag.sources.tables import read_table, stream_files
from skylag.sources.topics import FolderTopic
from skylag.streaming import (
    alerts,
    boards,
    corrections,
    flights,
    itineraries,
    puts,
    rankings,
    records,
    timely,
    tokens,
)
from skylag.streaming.job import StreamJob
from tests.compare import assert_matches_sql, assert_same_table, get_reference_sql
from tests.made_up import append_table_file

CRASH_MESSAGE = "crash made up for the test"


@pytest.fixture
def run_roughly(spark, dirty_dir, tmp_path, monkeypatch):
    """Stream a table through a job in three runs, crashing after each commit in the second."""
    original_publish = tables.Table._publish
    monkeypatch.setattr(tables, "FOLDERS_PER_GENERATION", 3)

    def publish_and_crash(table, manifest):
        original_publish(table, manifest)
        raise OSError(CRASH_MESSAGE)

    def run(
        make_job: Callable[..., StreamJob], table: str, sort_by: str | None = None
    ) -> StreamJob:
        def drain_with_restarts() -> StreamJob:
            while True:
                source_df = stream_files(
                    spark, str(tmp_path / "source"), TABLE_SCHEMAS[table]
                )
                try:
                    return make_job(spark, str(tmp_path / "job")).drain(source_df)
                except StreamingQueryException as error:
                    if CRASH_MESSAGE not in str(error):
                        raise

        arrow_table = pq.read_table(Path(dirty_dir, f"{table}.parquet"))
        rows = (arrow_table.sort_by(sort_by) if sort_by else arrow_table).to_pylist()
        for batch_index, batch in enumerate(
            itertools.batched(rows, len(rows) // 3 + 1)
        ):
            append_table_file(tmp_path / "source", table, batch)
            publish_fn = publish_and_crash if batch_index == 1 else original_publish
            monkeypatch.setattr(tables.Table, "_publish", publish_fn)
            job = drain_with_restarts()
        return job

    return run


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (
            boards.RouteCarrierMeans,
            "flight_messages",
            boards.stream_route_carrier_means,
        ),
        (boards.DailyOriginDelay, "flight_messages", boards.stream_daily_origin_delay),
        (
            boards.SlidingCarrierDelay,
            "flight_messages",
            boards.stream_sliding_carrier_delay,
        ),
        (
            corrections.LatestFlightState,
            "flight_messages",
            corrections.stream_latest_flight_state,
        ),
        (
            corrections.CorrectedCarrierRanking,
            "flight_messages",
            corrections.stream_corrected_carrier_ranking,
        ),
        (flights.DistinctMessages, "flight_messages", flights.stream_drop_resends),
        (
            itineraries.ItineraryStore,
            "flight_messages",
            itineraries.stream_itinerary_store,
        ),
        (
            itineraries.AllItineraries,
            "flight_messages",
            itineraries.stream_all_itineraries,
        ),
        (puts.StorePuts, "store_puts", puts.stream_store_puts),
        (records.RawArchive, "shard_records", records.stream_raw_archive),
        (tokens.IntervalCounts, "shard_records", tokens.stream_token_interval_counts),
    ],
)
def test_job_recovers_from_crashes_with_unordered_input(
    run_roughly, dirty_dir, job, table, query
):
    assert_matches_sql(
        run_roughly(job, table).result(), get_reference_sql(query), dirty_dir
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (rankings.Rankings, "flight_messages"),
        (flights.FlightLanding, "flight_messages"),
        (records.TextRecords, "shard_records"),
        (tokens.RunningCounts, "shard_records"),
        (tokens.TokenStore, "shard_records"),
    ],
)
def test_recovered_run_matches_single_batch_run(
    spark, run_roughly, dirty_dir, job, table
):
    source_df = stream_files(
        spark, f"{dirty_dir}/{table}.parquet", TABLE_SCHEMAS[table]
    )
    expected = job(spark).drain(source_df).result().toArrow()
    assert expected.num_rows
    assert_same_table(run_roughly(job, table).result().toArrow(), expected)


def test_drop_stale_leaves_only_final_ranking_in_store(run_roughly, dirty_dir):
    def make_job(spark, job_dir):
        return rankings.Rankings(
            spark, job_dir, [rankings.WATCHED_ROUTE_CARRIER], drop_stale=True
        )

    job = run_roughly(make_job, "flight_messages")
    sql = get_reference_sql(rankings.stream_route_carrier_store)
    assert_matches_sql(job.stored_means(), sql, dirty_dir)
    assert job.stores.items().count() == job.result().count()


def test_monthly_store_recovers_from_crashes(run_roughly, dirty_dir):
    job = run_roughly(rankings.MonthlyRouteStore, "flight_messages")
    job.put_months()
    job.put_months()
    assert_matches_sql(
        job.result(), get_reference_sql(rankings.stream_route_store_history), dirty_dir
    )


def test_requests_are_answered_exactly_once(spark, run_roughly, dirty_dir):
    def make_job(spark, job_dir):
        return itineraries.TripRequestResponder(
            read_table(spark, dirty_dir, "flights"), job_dir
        )

    answers_df = run_roughly(make_job, "itinerary_requests").result()
    assert_matches_sql(
        answers_df, get_reference_sql(itineraries.stream_request_answers), dirty_dir
    )


DAILY_WINDOW_JOBS = [
    (timely.TimelyItineraries, timely.stream_timely_itineraries),
    (alerts.DelayAlerts, alerts.stream_delay_alerts),
]


@pytest.mark.parametrize(("kind", "query"), DAILY_WINDOW_JOBS)
def test_daily_windows_close_incrementally_and_recover(
    run_roughly, dirty_dir, tmp_path, kind, query
):
    make_job = functools.partial(kind, topic=FolderTopic(str(tmp_path / "source")))
    job = run_roughly(make_job, "flight_messages", sort_by="appended_at")
    assert not job.result().isEmpty()
    job.finish()
    job.finish()
    assert_matches_sql(job.result(), get_reference_sql(query), dirty_dir)


@pytest.mark.parametrize(("kind", "query"), DAILY_WINDOW_JOBS)
def test_backlog_read_by_partition_has_no_data_loss(
    spark, sample_dir, tmp_path, kind, query
):
    messages = pq.read_table(Path(sample_dir, "flight_messages.parquet")).sort_by(
        "partition_no"
    )
    for _, partition in itertools.groupby(
        messages.to_pylist(), lambda row: row["partition_no"]
    ):
        append_table_file(tmp_path, "flight_messages", list(partition))
    topic = FolderTopic(str(tmp_path), {"maxFilesPerTrigger": "1"})
    job = kind(spark, topic=topic)
    streaming_query = job.start(topic.stream(spark))
    streaming_query.awaitTermination()
    job.finish()
    assert len(streaming_query.recentProgress) > 1
    assert job.set_aside.read().where("reason = 'day_closed'").isEmpty()
    assert_matches_sql(job.result(), get_reference_sql(query), sample_dir)
