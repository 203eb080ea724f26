"""Tests for message encoding and decoding. Payloads are synthetic, and many are intentionally malformed."""

import json
import random

import pytest
from pyspark.sql.functions import col

from skylag.operators.messages import (
    decode_flights,
    encode_flights,
    member_names,
    prefilter_by_codes,
)
from skylag.schema import FIELDS, WIRE_NAMES
from tests.compare import collect_sorted_rows
from tests.made_up import (
    MALFORMED_PAYLOADS,
    EDGE_CASE_CODES,
    flight,
    create_df,
    payload,
)

VALID_PAYLOAD = payload(flight())


def create_payloads_df(spark, payloads):
    return create_df(spark, [(raw,) for raw in payloads], "payload binary")


def parse_strict_json_object(raw):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            raw.decode(), parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except (AttributeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def generate_mutated_payloads(count):
    rng = random.Random(1)
    for _ in range(count):
        offset = rng.randrange(len(VALID_PAYLOAD) + 1)
        random_bytes = bytes(
            rng.choices(b'{}[]",:\\ \n\t\x00\xffa1', k=rng.randrange(3))
        )
        yield VALID_PAYLOAD[:offset] + random_bytes + VALID_PAYLOAD[
            offset + rng.randrange(3) :
        ]


@pytest.mark.parametrize("fields", [FIELDS, FIELDS[:6], FIELDS[6:]])
def test_decoding_matches_strict_json_parser(spark, fields):
    suffixes = [b" ", b"x", b"}", b",", b"{}", b",{}", b"]", b",0]", b"] x"]
    payloads = [
        *MALFORMED_PAYLOADS,
        *(VALID_PAYLOAD[:end] for end in range(len(VALID_PAYLOAD) + 1)),
        *(VALID_PAYLOAD + suffix for suffix in suffixes),
        *generate_mutated_payloads(3000),
        b"[" + VALID_PAYLOAD + b"]",
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b'"-3"', b"NaN"),
        VALID_PAYLOAD.replace(b'"-3"', b"-3"),
        VALID_PAYLOAD.replace(b" ", b""),
        *(
            VALID_PAYLOAD.replace(b"BOS", code)
            for code in (b"}", b"", b"\\u0042", b'\\"', b"B\\")
        ),
        VALID_PAYLOAD[:-1]
        + b', "Origin": null, "corrupt": "yes", "Leg": {"Dest": "LAX"}}',
    ]
    messages_df = create_payloads_df(spark, payloads).withColumn(
        "members", member_names(col("payload"))
    )
    for row in decode_flights(messages_df, fields, keep=messages_df.columns).collect():
        expected = parse_strict_json_object(row.payload) or {}
        assert row[2:] == tuple(
            expected.get(WIRE_NAMES[field]) for field in fields
        ), row.payload
        assert set(row.members or ()) == set(expected), row.payload


@pytest.mark.parametrize("fields", [FIELDS, ["arr_delay"]])
def test_unquoted_numbers_preserve_original_text(spark, fields):
    valid = [
        "12.00",
        "1e3",
        "0.0005",
        "12345678.5",
        "-0",
        "9" * 2000,
        '[1.50,{"a":-0,"2":"1"}]',
    ]
    malformed = ["01", "1.", ".5", "+1", "1e", "- 1", "1 2", "{1: 2}"]
    text_by_payload = {
        VALID_PAYLOAD.replace(b'"-3"', text.encode()): text
        for text in [*valid, *malformed]
    }
    decoded_df = decode_flights(
        create_payloads_df(spark, text_by_payload), fields, keep=["payload"]
    )
    actual = {
        text_by_payload[raw]: delay
        for raw, delay in collect_sorted_rows(decoded_df, "payload", "arr_delay")
    }
    assert actual == {text: text for text in valid} | dict.fromkeys(malformed)


def test_booleans_arrays_and_objects_decode_to_json_text(spark):
    raw = b'{"Origin": true, "Dest": [1,"a"], "FlightNum": {"a":null}}'
    decoded_df = decode_flights(
        create_payloads_df(spark, [raw]), ["origin", "dest", "flight_num"]
    )
    assert collect_sorted_rows(decoded_df) == [("true", '[1,"a"]', '{"a":null}')]


def test_corruption_outside_selected_fields_invalidates_message(spark):
    payloads = [
        VALID_PAYLOAD[:-5],
        VALID_PAYLOAD.replace(b"1137", b"\\x"),
        VALID_PAYLOAD.replace(b"1137", b"\t"),
    ]
    assert collect_sorted_rows(
        decode_flights(create_payloads_df(spark, payloads), ["origin"])
    ) == [(None,)] * len(payloads)


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        dict.fromkeys(FIELDS),
        *(flight(origin=code) for code in [*EDGE_CASE_CODES, "\0\n}"]),
    ]
    flights_df = create_df(spark, rows, "flights")
    messages_df = encode_flights(flights_df)
    assert collect_sorted_rows(decode_flights(messages_df)) == collect_sorted_rows(
        flights_df
    )
    assert all(
        list(json.loads(raw)) == list(WIRE_NAMES.values())
        for (raw,) in collect_sorted_rows(messages_df)
    )


def test_prefilter_keeps_literal_and_unicode_escaped_codes(spark):
    matches = [VALID_PAYLOAD, VALID_PAYLOAD.replace(b"BOS", b"B\\u004fS")]
    filtered_df = prefilter_by_codes(
        create_payloads_df(spark, [*matches, payload(flight(dest="LAX"))]),
        [("BOS", "ATL")],
    )
    assert [raw for (raw,) in collect_sorted_rows(filtered_df)] == sorted(matches)
