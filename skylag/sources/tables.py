"""Read tables stored at `<folder>/<name>.parquet`, each a Parquet file or a folder of them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skylag.files import SharedPath
from skylag.schema import TABLE_SCHEMAS

# Input byte limit per cluster core for one micro-batch.
BATCH_BYTES_PER_CORE = 1 << 30


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def get_rate_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap micro-batch size in proportion to the cluster size."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(num_cores * BATCH_BYTES_PER_CORE)}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files, oldest first. `options` defaults to `get_rate_limit_options(spark)`."""
    if options is None:
        options = get_rate_limit_options(spark)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a folder or a glob, so turn a single file into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a stored log table from the beginning."""
    return stream_files(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
