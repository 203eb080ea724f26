"""SQL equivalents of the final results of the `corrections` jobs."""

from skylag.plans.common_sql import FLIGHT_KEY, LATEST_REPORTS, ranking

STREAM_LATEST_FLIGHT_STATE = f"""
    SELECT {FLIGHT_KEY}, message_id, dest, dep AS dep_delay, arr AS arr_delay, message_count
    FROM {LATEST_REPORTS}"""

STREAM_CORRECTED_CARRIER_RANKING = f"""
    SELECT place, unique_carrier, flight_count, avg_delay
    FROM ({ranking(LATEST_REPORTS, "", "unique_carrier", "arr", 11)})"""
