"""SQL equivalents of the `stores` plans."""

from skylag.plans.common_sql import FLIGHTS, delay, build_itinerary_items_sql, ranking

_VALID_KEY_FILTER = "origin || dest || unique_carrier NOT LIKE '%-%'"


def _build_ranked_items_sql(
    store_name: str, scope_cols: str, ranked_col: str, delay_col: str
) -> str:
    return f"""
        SELECT '{store_name}' AS store_name, concat_ws('-', {scope_cols}) AS scope,
            concat_ws('-', {scope_cols}, {ranked_col}) AS item_key, avg_delay
        FROM ({ranking(FLIGHTS, scope_cols, ranked_col, delay_col, 10, _VALID_KEY_FILTER)})"""


STORE_REFRESH_KEEP_STALE = f"""
    WITH fresh AS (
        {_build_ranked_items_sql("origin_carrier", "origin", "unique_carrier", "dep")}
        UNION ALL {_build_ranked_items_sql("origin_dest", "origin", "dest", "dep")}
        UNION ALL {_build_ranked_items_sql("route_carrier", "origin, dest", "unique_carrier", "arr")})
    SELECT store_name, item_key, avg_delay AS item_number,
        CASE WHEN old.item_key IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM fresh LEFT JOIN store_items old USING (store_name, item_key)
    UNION ALL
    SELECT store_name, item_key, {delay("item_value")}, 'kept'
    FROM store_items old ANTI JOIN fresh USING (store_name, item_key)"""

STORE_REFRESH_REPLACE_SCOPE = f"""
    {STORE_REFRESH_KEEP_STALE}
    WHERE NOT EXISTS (
        SELECT 1 FROM fresh refreshed WHERE refreshed.store_name = old.store_name
            AND refreshed.scope || '-' = regexp_replace(old.item_key, '[^-]*$', ''))"""

ITINERARY_STORE_BACKFILL = build_itinerary_items_sql(
    FLIGHTS, "origin || via || dest NOT LIKE '%-%'"
)

LATEST_PUTS = """
    SELECT store_name, item_key, item_value, put_at, put_id FROM store_puts
    WHERE item_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_name, item_key ORDER BY put_at DESC, put_id DESC) = 1"""

STORE_APPLY_PUTS = f"""
    SELECT store_name, item_key, item_value, put_id FROM ({LATEST_PUTS})
    UNION ALL
    SELECT store_name, item_key, item_value, NULL
    FROM store_items ANTI JOIN store_puts USING (store_name, item_key)"""
