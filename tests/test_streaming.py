"""Test streaming job behavior across micro-batches."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from skylag.operators.ranking import ORIGIN_CARRIER, Ranking, rank_flights
from skylag.sinks.tables import BatchId
from skylag.sources.topics import FolderTopic
from skylag.streaming.alerts import DelayAlerts
from skylag.streaming.boards import RouteCarrierMeans
from skylag.streaming.corrections import CorrectedCarrierRanking
from skylag.streaming.flights import FlightLanding
from skylag.streaming.itineraries import AllItineraries, ItineraryStore
from skylag.streaming.rankings import MonthlyRouteStore, Rankings
from skylag.streaming.timely import TimelyItineraries
from skylag.streaming.tokens import TokenStore
from tests.compare import collect_sorted_rows
from tests.made_up import append_table_file, flight, create_df, message

BEST_CARRIER = Ranking(
    "origin_carrier", ("origin",), "unique_carrier", "dep_delay", places=1
)
SECOND_LEG_FIELDS = {
    "origin": "ATL",
    "dest": "LAX",
    "flight_date": "2008-04-05",
    "crs_dep_time": "1500",
}


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def feed(spark, tmp_path, topic):
    """Append messages to the topic and run a job until all available input is processed."""

    def run(job, *messages):
        append_table_file(tmp_path / "topic", "flight_messages", messages)
        return job.drain(topic.stream(spark))

    return run


def read_last_write(spark, table):
    """Return the rows from the table's most recent write."""
    df = spark.read.parquet(table.path)
    (latest_version,) = df.groupBy().max("table_version").first()
    return df.where(df.table_version == latest_version)


@pytest.mark.parametrize(
    ("drop_stale", "items"),
    [(False, [("BOS-Q0", "7.0"), ("BOS-Z0", "None")]), (True, [("BOS-Z0", "None")])],
)
def test_outranked_carrier_is_retained_unless_drop_stale(
    spark, feed, drop_stale, items
):
    job = Rankings(spark, rankings=[BEST_CARRIER], drop_stale=drop_stale)
    feed(job, message(1))
    feed(job, message(2, unique_carrier="Z0", dep_delay="NA"))
    assert collect_sorted_rows(job.stores.store("origin_carrier")) == items
    assert collect_sorted_rows(job.stored_means()) == [("BOS-Z0", None)]


def test_failed_write_fails_job_and_is_retried_on_restart(spark, feed):
    def fail_write(changes):
        raise ConnectionError("the store is down")

    failing_job = Rankings(spark, rankings=[ORIGIN_CARRIER], mirror=fail_write)
    with pytest.raises(Exception, match="the store is down"):
        feed(failing_job, message(1))
    assert failing_job.stores.items().isEmpty()

    job = feed(
        Rankings(spark, failing_job.folder, [ORIGIN_CARRIER]), message(2, dep_delay="1")
    )
    assert collect_sorted_rows(job.stored_means()) == [("BOS-Q0", 4.0)]


def test_ranking_excludes_groups_below_min_delays(spark, feed):
    ranking = replace(BEST_CARRIER, min_delays=1)
    missing_delay = {"unique_carrier": "Z0", "dep_delay": "NA"}
    job = feed(
        Rankings(spark, rankings=[ranking]), message(1), message(2, **missing_delay)
    )
    assert collect_sorted_rows(job.stored_means()) == [("BOS-Q0", 7.0)]
    flights_df = create_df(spark, [flight(), flight(**missing_delay)], "flights")
    assert collect_sorted_rows(rank_flights(flights_df, ranking)) == [
        ("BOS", "Q0", 1, 7.0, 1, 1)
    ]


def test_restart_allows_changed_top_n_but_rejects_changed_watch_list(spark, feed):
    bos_ranking = BEST_CARRIER.watching(["BOS"])
    job_dir = feed(Rankings(spark, rankings=[bos_ranking]), message(1)).folder
    with pytest.raises(ValueError, match="in a new folder"):
        feed(Rankings(spark, job_dir, [BEST_CARRIER.watching(["BOS", "ATL"])]))
    job = Rankings(spark, job_dir, [replace(bos_ranking, places=2)])
    feed(job, message(2, unique_carrier="Z"))
    assert collect_sorted_rows(job.stored_means(), "item_key") == [
        ("BOS-Q0",),
        ("BOS-Z",),
    ]


def test_monthly_store_refreshes_month_with_new_data(spark, feed):
    job = MonthlyRouteStore(spark)
    for message_id, delay in enumerate(["2", "4"]):
        feed(job, message(message_id, dest="LGA", arr_delay=delay)).put_months()
    assert collect_sorted_rows(job.result()) == [("BOS-LGA-Q0", 3.0, False)]


def test_query_stays_active_with_processing_time_trigger(spark, tmp_path):
    append_table_file(tmp_path, "flight_messages", [message(1)])
    job = RouteCarrierMeans(spark)
    query = job.start(FolderTopic(str(tmp_path)).stream(spark), "100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_rows(job.result()) == [("BOS", "ATL", "Q0", -3.0, 1, 1)]
    finally:
        query.stop()


def test_only_changed_groups_are_written(spark, feed):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = feed(RouteCarrierMeans(spark), message(1), message(2, dest="LAX"))
    feed(job, message(3, dest="LAX", arr_delay="5"))
    assert collect_sorted_rows(
        read_last_write(spark, job.table), "dest", "avg_delay"
    ) == [("LAX", 1.0)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_correction_retracts_previous_delay(spark, feed):
    job = feed(CorrectedCarrierRanking(spark), message(1), message(2, flight_num="2"))
    feed(job, message(3, "2008-04-05", arr_delay="13"))
    feed(job, message(4, "2008-04-04", arr_delay="500"))
    assert collect_sorted_rows(job.result()) == [(1, "Q0", 2, 5.0)]


def test_correcting_extreme_delay_preserves_precision(spark, feed):
    initial_batch = [
        message(1, arr_delay=str(10**18)),
        message(2, flight_num="2", arr_delay="7"),
    ]
    job = feed(CorrectedCarrierRanking(spark), *initial_batch)
    feed(job, message(3, "2008-04-05", arr_delay="13"))
    assert collect_sorted_rows(job.result()) == [(1, "Q0", 2, 10.0)]


def test_less_delayed_flight_replaces_stored_itinerary(spark, feed):
    job = feed(ItineraryStore(spark), message(1))
    assert job.result().isEmpty()
    feed(job, message(2, **SECOND_LEG_FIELDS, arr_delay="12"))
    assert collect_sorted_rows(job.result()) == [
        ("BOS-ATL-LAX-09:05 03/04/2008-15:00 05/04/2008", "-3.0,12.0")
    ]
    feed(job, message(3, crs_dep_time="1200", arr_delay="-4.25"))
    assert collect_sorted_rows(job.result(), "item_value") == [("-4.25,12.0",)]


def test_report_updates_only_rows_affected_by_batch(spark, feed):
    may_legs = [
        {"flight_date": "2008-05-01"},
        SECOND_LEG_FIELDS | {"flight_date": "2008-05-03"},
    ]
    job = AllItineraries(spark)
    feed(
        job,
        message(1),
        message(2, **SECOND_LEG_FIELDS),
        message(3, **may_legs[0]),
        message(4, **may_legs[1]),
    )
    feed(job, message(5, **may_legs[1], arr_delay="-9"), message(6, arr_delay="50"))
    assert collect_sorted_rows(read_last_write(spark, job.report), "travel_date") == [
        (date(2008, 5, 1),)
    ]
    assert collect_sorted_rows(job.result(), "delay_1", "delay_2") == [
        (-3.0, -9.0),
        (-3.0, -3.0),
    ]


def test_timely_itinerary_is_emitted_when_daily_windows_close(spark, feed, topic):
    job = TimelyItineraries(spark, topic=topic)
    feed(job, message(1), message(2, "2008-04-07 23:59", **SECOND_LEG_FIELDS))
    assert job.result().isEmpty()
    feed(job, message(3, "2008-04-08", **SECOND_LEG_FIELDS, arr_delay="-60"))
    assert collect_sorted_rows(job.result(), "delay_1", "delay_2") == [(-3.0, -3.0)]
    assert job.open_legs.read().isEmpty()
    feed(
        job,
        message(4, arr_delay="-60"),
        message(5, "2008-04-02"),
        message(6, flight_date=""),
    )
    assert job.result().count() == 1
    expected_reasons = [(3, "late"), (4, "day_closed"), (5, "early"), (6, "no_date")]
    assert (
        collect_sorted_rows(job.set_aside.read(), "message_id", "reason")
        == expected_reasons
    )


def test_slightly_lagging_partition_keeps_daily_window_open(spark, feed, topic):
    job = DelayAlerts(spark, topic=topic, min_late=1)
    feed(job, message(1, "2008-04-05 23:00") | {"partition_no": 1})
    feed(job, message(2, "2008-04-06 00:01", flight_date="2008-04-06"))
    feed(job, message(3, "2008-04-05 23:59", dep_delay="60") | {"partition_no": 1})
    assert job.result().isEmpty()
    feed(job, message(4, "2008-04-07", flight_date="2008-04-07"))
    assert collect_sorted_rows(job.result()) == [(date(2008, 4, 3), "BOS", 1, 1, 60.0)]
    assert job.open_reports.read().count() == 2


def test_alerts_count_flights_by_flight_date_including_last_day(spark, feed, topic):
    duplicates = [message(message_id, dep_delay="60") for message_id in range(3)]
    late_messages = [message(3, "2008-06-10", dep_delay="60", flight_num="other")]
    last_day_messages = [
        message(
            message_id,
            "2008-06-10",
            flight_date="2008-06-10",
            flight_num=delay,
            dep_delay=delay,
        )
        for message_id, delay in enumerate(["15", "20", "90", "14", "NA"], 10)
    ]
    job = feed(
        DelayAlerts(spark, topic=topic), *duplicates, *late_messages, *last_day_messages
    )
    assert job.result().isEmpty()
    job.finish()
    assert collect_sorted_rows(job.result()) == [(date(2008, 6, 10), "BOS", 4, 3, 90.0)]
    assert collect_sorted_rows(job.set_aside.read(), "message_id", "reason") == [
        (3, "late")
    ]


def test_token_store_writes_only_changed_tokens(spark):
    job = TokenStore(spark)
    batches = [[(2, b"a,b,c")], [(0, b"a,a,d"), (3, b"b"), (4, b"c")]]
    for batch_index, batch in enumerate(batches):
        records = [
            (0, "s", datetime(2009, 3, 1, 0, 0, second), body) for second, body in batch
        ]
        job.write(
            create_df(spark, records, "shard_records"), BatchId("test", batch_index)
        )
    assert collect_sorted_rows(job.result()) == [
        ("a", "1"),
        ("b", "2"),
        ("c", "1"),
        ("d", "1"),
    ]
    assert collect_sorted_rows(
        read_last_write(spark, job.stores.table), "item_key"
    ) == [("b",), ("c",), ("d",)]


def test_ingestion_partitions_by_date_and_quarantines_raw_payloads(spark, feed):
    undated = message(3, flight_date="NA")
    malformed = message(4) | {"payload": b"\xff"}
    job = FlightLanding(spark)
    feed(job, message(1), message(2, flight_date="2008-05-01"), undated, malformed)
    april_df = job.landed.read_period(date(2008, 4, 2), date(2008, 4, 30))
    assert collect_sorted_rows(april_df, "message_id") == [(1,)]
    assert collect_sorted_rows(rank_flights(april_df, BEST_CARRIER)) == [
        ("BOS", "Q0", 1, 7.0, 1, 1)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "outcome", "payload") == [
        ("bad_date", undated["payload"]),
        ("void", malformed["payload"]),
    ]
