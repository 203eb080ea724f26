"""Reference SQL for the final results of `rankings`."""

from skylag.plans.common_sql import MESSAGES, listed, ranking
from skylag.watchlist import ORIGINS, ROUTES

WATCHED_ORIGIN_FILTER = listed("origin", zip(ORIGINS))
WATCHED_ROUTE_FILTER = listed("origin, dest", ROUTES)


def build_ranked_items_sql(
    flights: str, scope: str, ranked_col: str, measure: str, where: str
) -> str:
    return f"""
        SELECT concat_ws('-', {scope}, {ranked_col}) AS item_key, avg_delay
        FROM ({ranking(flights, scope, ranked_col, measure, 10, where)})"""


STREAM_WEEKDAY_RANKING = f"""
    SELECT place, day_of_week, avg_delay
    FROM ({ranking(MESSAGES, "", "day_of_week", "arr", None)})"""

STREAM_CARRIER_RANKING = f"""
    SELECT place, unique_carrier, avg_delay
    FROM ({ranking(MESSAGES, "", "unique_carrier", "arr", 11)})"""

STREAM_ORIGIN_CARRIER_STORE = build_ranked_items_sql(
    MESSAGES, "origin", "unique_carrier", "dep", WATCHED_ORIGIN_FILTER
)

STREAM_ORIGIN_DEST_STORE = build_ranked_items_sql(
    MESSAGES, "origin", "dest", "dep", WATCHED_ORIGIN_FILTER
)

STREAM_ROUTE_CARRIER_STORE = build_ranked_items_sql(
    MESSAGES, "origin, dest", "unique_carrier", "arr", WATCHED_ROUTE_FILTER
)

_BY_MONTH_END = f"""
    (SELECT DISTINCT date_trunc('month', appended_at) AS month FROM flight_messages)
    JOIN {MESSAGES} ON appended_at < month + INTERVAL 1 MONTH"""
STREAM_ROUTE_STORE_HISTORY = f"""
    SELECT concat_ws('-', origin, dest, unique_carrier) AS item_key,
        last(avg_delay ORDER BY month) AS avg_delay,
        max(month) < max(max(month)) OVER () AS is_stale
    FROM ({ranking(_BY_MONTH_END, "month, origin, dest", "unique_carrier", "arr", 10)})
    WHERE {WATCHED_ROUTE_FILTER} GROUP BY item_key"""
