"""Token statistics over the stored records of the sharded stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skylag.functions.times import SECONDS_PER_HOUR, interval_start
from skylag.operators.sketches import running_distinct_counts
from skylag.operators.tokens import explode_tokens, token_and_record_counts
from skylag.sources.tables import read_table


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences and the distinct records that contain it."""
    return token_and_record_counts(read_table(spark, data_dir, "shard_records"))


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct token counts, for sizing the token store."""
    hour_start = interval_start(col("arrived_at"), SECONDS_PER_HOUR).alias("hour_start")
    tokens = explode_tokens(read_table(spark, data_dir, "shard_records"), hour_start)
    return running_distinct_counts(tokens, "hour_start", "token").withColumnsRenamed(
        {"value_count": "token_count", "distinct_now": "distinct_in_hour"}
    )
