"""Reference SQL for the queries in `put_log`."""

from skylag.plans.common_sql import place

STORE_ITEM_HISTORY = """
    SELECT store_name, item_key, item_value, put_id, put_at AS valid_from,
        lead(put_at) OVER (PARTITION BY store_name, item_key ORDER BY put_at) AS valid_until
    FROM (
        SELECT * FROM store_puts WHERE item_key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY store_name, item_key, put_at ORDER BY put_id DESC) = 1)"""

STORE_HOT_KEYS = f"""
    SELECT store_name, item_key, count(*) AS put_count, max(in_second) AS peak_per_second,
        {place("store_name", "put_count DESC, item_key")}
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY store_name, item_key, date_trunc('second', put_at)) AS in_second
        FROM store_puts WHERE item_key IS NOT NULL)
    GROUP BY store_name, item_key QUALIFY place <= 20"""

STORE_EXPIRE_VERSIONS = """
    WITH versions AS (
        SELECT *, max(put_at) OVER () - INTERVAL 6 HOURS AS horizon,
            lead(put_at) OVER (PARTITION BY store_name, item_key ORDER BY put_at, put_id) AS until
        FROM (SELECT DISTINCT * FROM store_puts WHERE item_key IS NOT NULL))
    SELECT put_id, store_name, item_key, item_value, put_at, until IS NULL AS is_current
    FROM versions WHERE until IS NULL OR until > horizon"""
