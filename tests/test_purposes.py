"""Unit tests with hand-computed expected results. All test data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from skylag.plans import (
    airports,
    feeds,
    ingest,
    itineraries,
    learning,
    put_log,
    reliability,
    repairs,
)
from skylag.plans.booking import itinerary_choice_backtest
from skylag.sources.topics import FolderTopic
from tests.compare import collect_sorted_rows
from tests.made_up import VALID_LINE, flight, message, payload, write_tables

NOON = datetime(2009, 3, 1, 12)
APRIL = date(2008, 4, 1)
CANCELLED_FIELDS = dict.fromkeys(
    ["dep_time", "dep_delay", "arr_time", "arr_delay"], "NA"
)


def offset_from_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables))
    )


def test_landed_flights_are_not_counted_as_cancelled_or_diverted(result):
    flights = [
        flight(),
        flight(arr_delay="15"),
        flight(**CANCELLED_FIELDS),
        flight(**CANCELLED_FIELDS | {"dep_time": "2400"}),
        flight(dep_delay="NA", arr_delay="12min"),
        flight(unique_carrier="A0", arr_delay=""),
    ]
    assert result(reliability.carrier_reliability, flights=flights) == [
        (APRIL, "A0", 1, 0, 0, 0, 1, None, 2),
        (APRIL, "Q0", 5, 1, 1, 1, 1, 0.25, 1),
    ]


def test_chronically_late_services_respects_min_flights(spark, tmp_path):
    flights = [flight(arr_delay="60")] * 3 + [flight()] + [flight(flight_num="2")] * 4
    input_dir = write_tables(tmp_path, flights=flights)
    assert reliability.chronically_late_services(spark, input_dir).isEmpty()
    assert collect_sorted_rows(
        reliability.chronically_late_services(spark, input_dir, min_flights=4)
    ) == [("Q0", "100", "BOS", "ATL", date(2008, 4, 3), 4, 0.25, 0.625)]


def test_route_leader_margin_is_compared_with_standard_error(result):
    delays = [("A", "0"), ("A", "6"), ("B", "10"), ("B", "18")]
    flights = [
        flight(unique_carrier=carrier, arr_delay=delay) for carrier, delay in delays
    ]
    assert result(reliability.route_leader_confidence, flights=flights) == [
        ("BOS", "ATL", "A", "B", 11.0, 5.0, False)
    ]


def test_normal_day_ends_disruption_period(result):
    delays = {1: 100, 2: 80, 3: 0, 4: 90, 5: 0, 6: 0}
    flights = [
        flight(flight_date=f"2008-04-0{day}", dep_delay=str(delays[day]))
        for day in delays
    ]
    assert result(airports.airport_disruption_spells, flights=flights * 3) == [
        ("BOS", APRIL, 2, 6, 90.0, 45.0),
        ("BOS", date(2008, 4, 4), 1, 3, 90.0, 45.0),
    ]


def test_departure_backlog_carries_over_midnight(result):
    flights = [flight(crs_dep_time="2330", dep_delay="180")] * 3
    flights += [flight(flight_date="2008-04-04", crs_dep_time="30", dep_delay="9" * 30)]
    flights += [flight(flight_date="2008-04-09", dep_delay="0")]
    assert result(airports.airport_departure_backlog, flights=flights) == [
        ("BOS", date(2008, 4, 3), 3, datetime(2008, 4, 3, 23, 30)),
        ("BOS", date(2008, 4, 4), 4, datetime(2008, 4, 4, 0, 30)),
        ("BOS", date(2008, 4, 9), 1, datetime(2008, 4, 9)),
    ]


def test_connection_is_missed_when_delay_leaves_insufficient_layover(result):
    flights = [flight(arr_delay=delay) for delay in ("0", "25", "26", "100")]
    flights.append(flight(origin="ATL", dest="LAX", dep_delay="10"))
    miss_probabilities = {45: 0.5, 60: 0.25, 90: 0.25, 120: 0.0, 180: 0.0}
    assert result(airports.missed_connection_risk, flights=flights) == [
        ("ATL", layover, 1, probability)
        for layover, probability in miss_probabilities.items()
    ]


def test_backtest_recommends_based_on_prior_months(result):
    flights = [
        flight(flight_date="2008-03-01", unique_carrier="A", arr_delay="51"),
        flight(flight_date="2008-03-01", unique_carrier="B", arr_delay="-51"),
        flight(unique_carrier="A", arr_delay="2"),
        flight(unique_carrier="B", arr_delay="8"),
    ]
    requests = [(1, NOON, "BOS", "ATL", "LAX", date(2008, 4, 3))]
    assert result(
        itinerary_choice_backtest, flights=flights, itinerary_requests=requests
    ) == [(APRIL, 1, pytest.approx(-101 / 51), 8.0, 5.0, 2.0)]


def test_unserved_demand_counts_only_missing_leg(spark, tmp_path):
    requests = [
        (request_id, NOON, "BOS", "ATL", "LAX", date(2008, 4, 3))
        for request_id in (1, 2)
    ]
    input_dir = write_tables(tmp_path, flights=[flight()], itinerary_requests=requests)
    unserved_df = itineraries.unserved_demand(spark, input_dir)
    assert collect_sorted_rows(
        unserved_df, "leg", "origin", "dest", "unserved_count"
    ) == [(2, "ATL", "LAX", 2)]


def test_item_history_and_hot_keys(spark, tmp_path):
    values = [
        ("a", NOON, 2),
        ("lost", NOON, 1),
        ("b", offset_from_noon(hours=1), 3),
        ("a", NOON, 2),
    ]
    input_dir = write_tables(
        tmp_path, store_puts=[("s", "k", *value) for value in values]
    )
    assert collect_sorted_rows(put_log.store_item_history(spark, input_dir)) == [
        ("s", "k", "a", 2, NOON, offset_from_noon(hours=1)),
        ("s", "k", "b", 3, offset_from_noon(hours=1), None),
    ]
    assert collect_sorted_rows(put_log.store_hot_keys(spark, input_dir)) == [
        ("s", "k", 4, 3, 1)
    ]


def test_export_profile(result):
    lines = [
        VALID_LINE,
        VALID_LINE.replace("-03", "-09"),
        "",
        "short",
        '"x"' + "," * 11,
    ]
    rows = [(line_no, "april", line) for line_no, line in enumerate(lines)]
    assert result(feeds.export_file_profile, flight_lines=rows) == [
        ("april", 5, 2, 1, 1, date(2008, 4, 3), date(2008, 4, 9))
    ]


def test_schema_drift_reports_renamed_field_as_undeclared(result):
    payloads = [b'{"Origin": "A"}', b'{"Origin": "A", "origin": 1}', b'{"cut": ']
    messages = [
        (i, 0, offset_from_noon(days=i), body) for i, body in enumerate(payloads)
    ]
    assert result(feeds.message_member_drift, flight_messages=messages) == [
        ("Origin", True, 2, NOON, offset_from_noon(days=1)),
        ("origin", False, 1, offset_from_noon(days=1), offset_from_noon(days=1)),
    ]


def test_duplicate_message_is_not_counted_as_correction(result):
    messages = [message(1), message(2, "2008-04-04 02:00", arr_delay="7")]
    messages += [message(3, flight_num="2"), message(4, "2008-04-09", flight_num="2")]
    assert result(feeds.correction_impact, flight_messages=messages) == [
        ("Q0", 2, 1, 10.0, 3.0)
    ]


def test_shard_gaps_and_redeliveries(result):
    deliveries = [(1, NOON), (2, NOON), (2, NOON), (6, offset_from_noon(seconds=1))]
    records = [
        (sequence_no, "s", arrived_at, b"") for sequence_no, arrived_at in deliveries
    ]
    assert result(feeds.shard_delivery_health, shard_records=records) == [
        ("s", 3, 1, 3, 2)
    ]


@pytest.mark.parametrize(
    ("job", "reasons"),
    [
        (ingest.decode_flight_messages, ["void"]),
        (ingest.merge_flight_history, ["no_flight_key", "no_flight_key"]),
    ],
)
def test_quarantine_preserves_raw_payload(spark, tmp_path, job, reasons):
    rejects = [message(1) | {"payload": b"\xff{"}, message(2, origin=None)]
    job(
        spark,
        write_tables(tmp_path, flight_messages=[*rejects, message(3)]),
        f"{tmp_path}/out",
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/messages/output=quarantine")
    assert collect_sorted_rows(quarantine_df, "message_id", "payload", "reason") == [
        (reject["message_id"], reject["payload"], reason)
        for reject, reason in zip(rejects, reasons, strict=False)
    ]


def test_models_tolerate_extreme_delays(spark, tmp_path):
    flights = [
        flight(
            origin=f"A{airport}",
            crs_dep_time=time,
            dep_delay=str(airport),
            arr_delay="0",
        )
        for airport in range(2)
        for time in ("900", "1400", "2000") * 400
    ]
    flights += [flight(origin="A1", dep_delay="9" * digits) for digits in (200, 400)]
    flights += [flight(origin="A1", flight_date="2009-01-01", dep_delay="1")]
    input_dir = write_tables(tmp_path, flights=flights)
    assert learning.learn_delay_effects(spark, input_dir).count() == 3
    assert collect_sorted_rows(
        learning.learn_airport_clusters(spark, input_dir), "cluster_no"
    ) == [(0,), (1,)]
    assert (
        abs(learning.learn_arrival_delay(spark, input_dir).first().predicted_delay)
        < 0.2
    )


def test_clean_history_merges_recovers_and_quarantines(spark, tmp_path):
    duplicates = [flight(), flight(origin=" bos ", dep_delay="NA", arr_delay="")]
    overnight = flight(
        flight_num="2", crs_dep_time="2350", dep_time="2400", dep_delay=None
    )
    rejects = [
        flight(flight_num="3"),
        flight(flight_num="3", dest="LAX"),
        flight(dest=" "),
    ]
    input_dir = write_tables(tmp_path, flights=[*duplicates, overnight, *rejects])
    history_df = repairs.clean_flight_history(spark, input_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(
        history_df, "flight_num", "dep_delay", "arr_delay", "row_count"
    ) == [
        ("100", 7.0, -3.0, 2),
        ("2", 10.0, -3.0, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "dest", "reason"
    ) == [
        (" ", "unusable"),
        ("ATL", "conflicting"),
        ("LAX", "conflicting"),
    ]


def test_redrive_is_idempotent(spark, tmp_path):
    payloads = [
        payload(flight(flight_date="04/03/2008")),
        b'{"FlightDate": "soon", "FLIGHTDATE": 20080403}',
        VALID_LINE.encode(),
        payload(flight(flight_date="20080230")),
        payload(flight()),
    ]
    messages = [(message_id, 0, NOON, body) for message_id, body in enumerate(payloads)]
    input_dir = write_tables(tmp_path, flight_messages=messages)
    topic = FolderTopic(f"{tmp_path}/to")
    for _ in range(2):
        outcomes_df = repairs.redrive_quarantined_messages(
            spark, input_dir, f"{tmp_path}/out", topic
        )
        assert collect_sorted_rows(
            outcomes_df, "message_id", "outcome", "flight_date"
        ) == [
            *((message_id, "republished", "2008-04-03") for message_id in range(3)),
            (3, "dead", None),
        ]
        assert topic.read(spark).count() == 3


def test_expiry_retains_versions_readable_within_grace_period(spark, tmp_path):
    puts = [
        ("s", "k", "v", offset_from_noon(hours=hour), hour) for hour in (0, 4, 5, 10)
    ]
    input_dir = write_tables(tmp_path, store_puts=[*puts, ("s", "old", None, NOON, 99)])
    expected = [(4, False), (5, False), (10, True), (99, True)]
    for _ in range(2):
        retained_df = put_log.store_expire_versions(spark, input_dir, f"{tmp_path}/out")
        assert collect_sorted_rows(retained_df, "put_id", "is_current") == expected
        assert spark.read.parquet(f"{tmp_path}/out/versions").count() == 4


def test_cancelled_flight_is_rebooked_on_next_departed_flight(result):
    flights = [
        flight(**CANCELLED_FIELDS),
        flight(flight_num="same time"),
        flight(flight_num="slow", flight_date="2008-04-04", dep_delay="30"),
        flight(flight_num="quick", flight_date="2008-04-04", dep_delay="-5"),
        flight(flight_num="last", flight_date="2008-04-05", **CANCELLED_FIELDS),
    ]
    rebookings = result(reliability.rebook_cancelled_flights, flights=flights)
    assert [(row[6], row[8]) for row in rebookings] == [("quick", 1435), (None, None)]
