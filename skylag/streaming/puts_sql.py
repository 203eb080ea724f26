"""SQL equivalent of the final result of the `puts` job."""

from skylag.plans.stores_sql import LATEST_PUTS

STREAM_STORE_PUTS = LATEST_PUTS
