"""SQL equivalents of the final results of the `flights` jobs."""

from skylag.plans.common_sql import ALL_FIELDS, DECODED_MESSAGES

STREAM_DROP_RESENDS = f"""
    SELECT DISTINCT sha256(payload) AS payload_hash, {ALL_FIELDS}
    FROM {DECODED_MESSAGES} WHERE NOT is_void"""
