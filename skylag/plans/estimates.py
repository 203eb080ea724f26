"""Estimates of arrival delays from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from skylag.functions.parsing import parse_delay
from skylag.operators.fields import parse_flights
from skylag.operators.sampling import sample_per_group
from skylag.operators.sketches import quantiles
from skylag.schema import ROUTE
from skylag.scratch import materialize, new_scratch_path
from skylag.sources.tables import read_table

QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SAMPLE_SIZE = 1000


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delays per route and carrier, as means hide the tail."""
    group_keys = [*ROUTE, "unique_carrier"]
    delays = parse_flights(
        read_table(spark, data_dir, "flights"), [*group_keys, "arr_delay"]
    )
    estimates = quantiles(delays, group_keys, "arr_delay", QUANTILE_LEVELS)
    return estimates.withColumnRenamed("value_count", "delay_count")


def sampled_carrier_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a random sample of up to 1,000 flights per carrier and estimate mean arrival delays."""
    output_dir = output_dir or new_scratch_path(spark, "sample")
    delay = parse_delay(col("arr_delay"))
    valid_flights = read_table(spark, data_dir, "flights").where(delay.isNotNull())
    sampled_flights = sample_per_group(
        valid_flights, "unique_carrier", SAMPLE_SIZE, seed
    )
    sample = materialize(sampled_flights, f"{output_dir}/flights.parquet").rows
    return sample.groupBy("unique_carrier").agg(
        F.max("group_size").alias("delay_count"),
        count("*").alias("sample_count"),
        avg(delay).alias("estimated_delay"),
    )
