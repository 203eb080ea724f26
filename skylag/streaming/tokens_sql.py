"""Reference SQL for the final results of `tokens`."""

from skylag.plans.common_sql import TOKENS

STREAM_TOKEN_INTERVAL_COUNTS = f"""
    SELECT time_bucket(INTERVAL 2 SECONDS, arrived_at) AS interval_start, token,
        count(*) AS token_count
    FROM {TOKENS} GROUP BY ALL"""
