"""SQL equivalents of the `quality` plans."""

from skylag.plans.common_sql import FLIGHTS, MESSAGES, clock, day, delay

_FIELD_PARSERS = {
    "flight_date": day,
    "crs_dep_time": clock,
    "dep_time": clock,
    "dep_delay": delay,
    "crs_arr_time": clock,
    "arr_time": clock,
    "arr_delay": delay,
}
FLIGHT_FIELD_QUALITY = " UNION ALL ".join(f"""
    SELECT unique_carrier, '{field}' AS field_name,
        count(*) FILTER ({field} IS NULL) AS null_count,
        count(*) FILTER (trim({field}, ' ') = '') AS blank_count,
        count(*) FILTER (trim({field}, ' ') <> '' AND {parser(field)} IS NULL) AS invalid_count,
        count({parser(field)}) AS valid_count
    FROM flights GROUP BY unique_carrier""" for field, parser in _FIELD_PARSERS.items())

_CONSISTENCY_PREDICATES = {
    "weekday": "day_of_week = CAST(isodow(flight_day) AS VARCHAR)",
    "departure": f"fmod(dep_minute + dep - {clock('dep_time')}, 1440) = 0",
    "arrival": f"fmod({clock('crs_arr_time')} + arr - {clock('arr_time')}, 1440) = 0",
}
FLIGHT_CONSISTENCY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT unique_carrier, '{name}' AS check_name, count(passes) AS tested_count,
        count(*) FILTER (NOT passes) AS failed_count
    FROM (SELECT unique_carrier, {predicate} AS passes FROM {FLIGHTS}) GROUP BY unique_carrier"""
    for name, predicate in _CONSISTENCY_PREDICATES.items()
)

MESSAGE_LATENESS_PROFILE = f"""
    SELECT CAST(CAST(appended_at AS DATE) - flight_day AS INTEGER) AS lag_days,
        count(*) AS message_count,
        sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS share_within
    FROM {MESSAGES} WHERE flight_day IS NOT NULL GROUP BY lag_days"""
