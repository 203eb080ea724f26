"""Streaming job that applies puts to the key-value stores."""

from pyspark.sql import DataFrame, SparkSession

from skylag.sinks.stores import PutLogStores
from skylag.sinks.tables import BatchId
from skylag.sources.tables import stream_table
from skylag.streaming.job import UpdatingJob, cached


class StorePuts(UpdatingJob):
    """Applies puts by issue time, so a late or retried put never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.stores = PutLogStores(spark, f"{self.folder}/stores")

    def transform(self, source: DataFrame) -> DataFrame:
        return source

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(rows):
            self.stores.apply(rows, batch)

    def result(self) -> DataFrame:
        return self.stores.table.read()


def stream_store_puts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the `store_puts` log as a stream, keeping the most recently issued put per key."""
    return (
        StorePuts(spark, output_dir)
        .drain(stream_table(spark, data_dir, "store_puts"))
        .result()
    )
