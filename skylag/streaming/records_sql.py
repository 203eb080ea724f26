"""Reference SQL for the final result of `records`."""

from skylag.plans.common_sql import RECORDS

STREAM_RAW_ARCHIVE = f"""
    SELECT DISTINCT sha256(record_text) AS item_key, record_text AS item_value FROM {RECORDS}"""
