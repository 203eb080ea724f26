"""Test data and generators. All rows, including the corrupted text and bytes, are synthetic."""

import json
import os
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skylag.schema import FIELDS, TABLE_SCHEMAS, WIRE_NAMES
from skylag.watchlist import ROUTES, TRIPS

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

VALID_LINE = "4,2008-04-03,Q0,100,BOS,ATL,905,912,7,1140,1137,-3"

EDGE_CASE_CODES = [None, "", " BOS", "bos", "A-B", "Ü", "Ｚ", "😀", 'a"b\\']
EDGE_CASE_DATES = [
    None,
    "",
    "NA",
    "2008-02-30",
    "20080403",
    "2008-4-3",
    "1970-01-01",
    "2080-05-05",
]
EDGE_CASE_TIMES = [
    None,
    "",
    " ",
    "NA",
    "2400",
    "1260",
    "9:05",
    "-5",
    " 905 ",
    "123400",
    "5",
    "905\t",
]
EDGE_CASE_DELAYS = [
    None,
    "",
    "NA",
    "NaN",
    "12min",
    "1e3",
    "+4",
    " 5 ",
    "-0",
    "2.50",
    "5.",
    "−3",
    "٣",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"null",
    b"7",
    b"{}",
    b"[1, 2]",
    b"\xff\xfe{}",
]
RECORD_PAYLOADS = [
    *(
        b"",
        b",",
        b",,,",
        b"a,,b,,",
        b",a",
        b"a,A, a",
        b"a,a,a",
        b"ATL,late\n",
        b"\xff,b\xc3",
    ),
    *("café,cafe\u0301".encode(), "\ufffd,b\ufffd".encode(), VALID_LINE.encode()),
]


def _to_arrow_table(rows: Sequence[Record | tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Sequence[Record | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or a table name in TABLE_SCHEMAS."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_table_file(folder: Path, table: str, rows: Sequence[Record | tuple]) -> None:
    """Append rows to a table directory as a Parquet file with a later mtime than the existing files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.glob("*.parquet")))
    path = folder / f"delivery-{file_index}.parquet"
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table]), path)
    os.utime(path, (path.stat().st_atime, path.stat().st_mtime + file_index))


def write_tables(folder: Path, **tables: Sequence[Record | tuple]) -> str:
    """Write all source tables under `folder` and return its path; omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_table_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def flight(**fields: str | None) -> Record:
    return dict(zip(FIELDS, VALID_LINE.split(","), strict=True)) | fields


def payload(fields: Record, **json_options: Any) -> bytes:
    wire_fields = {WIRE_NAMES[name]: value for name, value in fields.items()}
    return json.dumps(wire_fields, **json_options).encode()


def message(
    message_id: int, appended_at: str = "2008-04-03 23:00", **fields: str | None
) -> Record:
    return {
        "message_id": message_id,
        "partition_no": 0,
        "appended_at": datetime.fromisoformat(appended_at),
        "payload": payload(flight(**fields)),
    }


_LEGS = [leg for trip in TRIPS for leg in (trip[0:2], trip[1:3])]
_NETWORK = [*ROUTES, *_LEGS, ("ATL", "BOS"), ("ATL", "ATL"), ("LAX", "BOS")]

# Dates around two watchlist trips, the start and end of 2008, and New York's spring DST transition.
_DAYS = [
    date.fromisoformat(start_date) + timedelta(offset)
    for start_date in (
        "2007-12-30",
        "2008-03-07",
        "2008-04-03",
        "2008-05-16",
        "2008-12-29",
    )
    for offset in (0, 1, 2, 4)
]


def _generate_dirty_flight(rng: random.Random, day: date) -> Record:
    def maybe_corrupt(value: object, edge_cases: Sequence[str | None]) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.06 else str(value)

    def generate_time() -> str | None:
        return maybe_corrupt(
            rng.choice([0, 230, 905, 1159, 1200, 1200, 1201, 1730, 2359]),
            EDGE_CASE_TIMES,
        )

    def generate_delay() -> str | None:
        return maybe_corrupt(
            rng.choice([-3, -3, "-3.00", 0, 5, 15, 16, 45, 240]), EDGE_CASE_DELAYS
        )

    origin, dest = rng.choice(_NETWORK)
    if rng.random() < 0.05:
        origin, dest = "BOS", f"X{rng.randrange(14)}"
    carrier = f"C{rng.randrange(14)}"
    reports_delays = carrier != "C0"
    return {
        "day_of_week": maybe_corrupt(day.isoweekday(), [None, "", "8", "01", "3"]),
        "flight_date": maybe_corrupt(day, EDGE_CASE_DATES),
        "unique_carrier": maybe_corrupt(carrier, EDGE_CASE_CODES),
        "flight_num": maybe_corrupt(rng.randrange(2), [None, "", "9" * 3000]),
        "origin": maybe_corrupt(origin, EDGE_CASE_CODES),
        "dest": maybe_corrupt(dest, EDGE_CASE_CODES),
        "crs_dep_time": generate_time(),
        "dep_time": generate_time(),
        "dep_delay": generate_delay() if reports_delays else "",
        "crs_arr_time": generate_time(),
        "arr_time": generate_time(),
        "arr_delay": generate_delay() if reports_delays else "NA",
    }


def _generate_dirty_payload(rng: random.Random, fields: Record) -> bytes | None:
    valid_payload = payload(fields)
    if rng.random() < 0.85:
        return valid_payload
    return rng.choice(
        [
            rng.choice(MALFORMED_PAYLOADS),
            valid_payload[: rng.randrange(len(valid_payload))],
            valid_payload + b" and more",
            b"[" + valid_payload + b"]",
            valid_payload.lower(),
            valid_payload.replace(b"BOS", b"\\u0042OS"),
            valid_payload[:-1] + b', "Inbound": {"Origin": "LGA"}}',
            valid_payload[:-1] + b', "ArrDelay": -7}',
            payload(dict(reversed(fields.items())), indent=1, ensure_ascii=False)
            + b"\n",
        ]
    )


def _generate_dirty_line(rng: random.Random, fields: Record) -> str:
    line = ",".join(value or "" for value in fields.values())
    if rng.random() < 0.8:
        return line
    header = ",".join(WIRE_NAMES.values())
    quoted = '"' + line.replace('"', '""').replace(",", '","') + '"'
    malformed_lines = [
        "",
        " ",
        header,
        line[:20],
        line.replace(",", ";"),
        f"{line},x,y",
        f'"{line}',
    ]
    return rng.choice([*malformed_lines, quoted, quoted.replace("BOS", "B,OS")])


def generate_dirty_tables(seed: int = 7) -> dict[str, list[Record | tuple]]:
    """Generate small tables over few routes and dates so that ties, duplicates and invalid values overlap."""
    rng = random.Random(seed)

    def with_duplicates[T](rows: list[T]) -> list[T]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    def make_timestamp(offset_seconds: float) -> datetime:
        return datetime(2009, 3, 1) + timedelta(seconds=offset_seconds)

    flights = [_generate_dirty_flight(rng, rng.choice(_DAYS)) for _ in range(2500)]
    flight_events = [
        (day, _generate_dirty_flight(rng, day)) for day in rng.choices(_DAYS, k=1500)
    ]
    payloads = with_duplicates(
        [(day, _generate_dirty_payload(rng, fields)) for day, fields in flight_events]
    )
    lags = [
        timedelta(hours=hours) for hours in (-1, 0, 20, 20, 20, 20, 30, 71, 72, 900)
    ]
    trips = [
        (origin, via, dest, day)
        for origin, via in _NETWORK
        for second_leg_origin, dest in _NETWORK
        for day in _DAYS
        if via == second_leg_origin
    ]
    edge_case_trips = [
        (None, *TRIPS[0][1:]),
        (*TRIPS[0][:3], None),
        ("", "?", "", date.max),
    ]
    keys = [
        None,
        "",
        "a",
        "A",
        "BOS-C1",
        "BOS-GONE",
        "LGA-BOS-C1",
        "LGA-BOS-GONE",
        "ZZZ-C1",
        "BOS",
    ]
    stores = ["origin_carrier", "origin_dest", "route_carrier", "token"]
    arrival_offsets = [0, 1.999, 2, 3.5, 3599.9, 3600, 10799.999, 10800, 10801, 20000]
    return {
        "flights": with_duplicates([*flights, WIRE_NAMES, dict.fromkeys(FIELDS)]),
        "flight_messages": [
            (
                message_id,
                message_id % 3,
                datetime.fromordinal(day.toordinal()) + rng.choice(lags),
                body,
            )
            for message_id, (day, body) in enumerate(payloads)
        ],
        "flight_lines": [
            (
                line_number,
                rng.choice(["april.csv", "007", "a b/ü%.csv"]),
                _generate_dirty_line(rng, fields),
            )
            for line_number, fields in enumerate(
                [*flights[:300], *(fields for _, fields in flight_events[:600])]
            )
        ],
        "shard_records": with_duplicates(
            [
                (
                    sequence_number,
                    shard,
                    make_timestamp(rng.choice(arrival_offsets)),
                    rng.choice(RECORD_PAYLOADS),
                )
                for shard in ["shard-0", "007", "a,b} c/ü"]
                for sequence_number in rng.sample(range(60), 50)
            ]
        ),
        "itinerary_requests": [
            (request_id, make_timestamp(request_id), *trip)
            for request_id, trip in enumerate(with_duplicates(trips) + edge_case_trips)
        ],
        "watched_routes": [*ROUTES, *ROUTES, (None, "BOS"), ("bos", "ATL"), ("", "")],
        "store_items": [
            (store, key, rng.choice([None, "None", "1.5", " 2 ", "1e-05"]))
            for store in stores
            for key in keys[2:]
        ],
        "store_puts": with_duplicates(
            [
                (
                    rng.choice(stores),
                    rng.choice(keys),
                    value,
                    make_timestamp(rng.randrange(3)),
                    sequence_number,
                )
                for sequence_number, value in enumerate(
                    rng.choices([None, "", "1", "2", "3"], k=80)
                )
            ]
        ),
    }
