"""Shared schema definitions for flight records and stored tables."""

# Column name -> JSON message key, in the field order of a CSV export line.
WIRE_NAMES = {
    "day_of_week": "DayOfWeek",
    "flight_date": "FlightDate",
    "unique_carrier": "UniqueCarrier",
    "flight_num": "FlightNum",
    "origin": "Origin",
    "dest": "Dest",
    "crs_dep_time": "CRSDepTime",
    "dep_time": "DepTime",
    "dep_delay": "DepDelay",
    "crs_arr_time": "CRSArrTime",
    "arr_time": "ArrTime",
    "arr_delay": "ArrDelay",
}
FIELDS = list(WIRE_NAMES)
ROUTE = ["origin", "dest"]

# Natural key of a flight. Values are compared as strings.
FLIGHT_KEY = ["flight_date", "unique_carrier", "flight_num", "origin"]

# Sort key for messages, from oldest to newest.
MESSAGE_ORDER = ["appended_at", "message_id"]

# A flight is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

TABLE_SCHEMAS = {
    "flights": ", ".join(f"{field} string" for field in FIELDS),
    "flight_lines": "line_id bigint, file_name string, line_text string",
    "flight_messages": (
        "message_id bigint, partition_no int, appended_at timestamp_ntz, payload binary"
    ),
    "shard_records": (
        "sequence_no bigint, shard_name string, arrived_at timestamp_ntz, payload binary"
    ),
    "itinerary_requests": (
        "request_id bigint, requested_at timestamp_ntz, "
        "origin string, via string, dest string, travel_date date"
    ),
    "watched_routes": "origin string, dest string",
    "store_items": "store_name string, item_key string, item_value string",
    "store_puts": (
        "store_name string, item_key string, item_value string, put_at timestamp_ntz, put_id bigint"
    ),
}
