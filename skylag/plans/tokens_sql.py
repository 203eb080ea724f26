"""SQL equivalents of the `tokens` plans."""

from skylag.plans.common_sql import TOKENS

TOKEN_TOTALS = f"""
    SELECT token, count(*) AS token_count,
        count(DISTINCT (shard_name, sequence_no)) AS record_count
    FROM {TOKENS} GROUP BY token"""
