"""Base classes for streaming jobs: output folder, checkpointing and the two trigger modes."""

import logging
import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skylag.files import SharedPath
from skylag.scratch import new_scratch_path, temporary_scratch
from skylag.session import overridden, get_shuffle_partitions
from skylag.sinks.tables import BatchId, KeyedTable

log = logging.getLogger(__name__)

_STATE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Every state partition writes files in every batch, so jobs with small state use only this
# fraction of the shuffle partitions.
_SMALL_STATE_FRACTION = 1 / 4

_start_lock = threading.Lock()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a micro-batch while it is written to multiple sinks."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """A streaming query together with the tables it maintains.

    The checkpoint and tables are stored in `folder`. A job created with the same folder resumes
    from the checkpoint; without a folder, it starts fresh under the shared scratch directory.
    """

    output_mode = "append"

    # Small state scales with the number of airports and carriers, large state with record count.
    state: Literal["none", "small", "large"] = "none"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to `source`."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure `writer` to write to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's tables."""

    def selection(self) -> str:
        """Describe the job's input filter settings. Filtered-out input is never reprocessed."""
        return ""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `2 seconds`) or else `availableNow`."""
        self._check_resumable()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with _start_lock, overridden(self.spark, self._state_settings()):
            return self.sink(writer).start()

    def drain(self, source: DataFrame) -> Self:
        """Process all available input and stop. Raises if a batch fails."""
        self.start(source).awaitTermination()
        return self

    def remember(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a JSON value that is initialized on first use and persisted across restarts."""
        file = SharedPath(self.spark, self._settled_path(name))
        if not file.exists():
            file.create_json(default_factory())
        return file.read_json()

    def _settled_path(self, name: str) -> str:
        return f"{self.folder}/settled/{name}.json"

    def _check_resumable(self) -> None:
        signature = f"{type(self).__name__}({self.selection()})"
        if (stored_signature := self.remember("job", lambda: signature)) != signature:
            raise ValueError(
                f"{self.folder} belongs to {stored_signature}; start {signature} in a new folder"
            )

    def _state_settings(self) -> dict[str, str]:
        if self.state == "small":
            num_partitions = math.ceil(
                get_shuffle_partitions(self.spark) * _SMALL_STATE_FRACTION
            )
            return {"spark.sql.shuffle.partitions": str(num_partitions)}
        if self.state == "large" and not self.spark.conf.get(
            f"{_STATE}.providerClass", None
        ):
            return _ROCKSDB_STATE_SETTINGS
        return {}


class AppendingJob(StreamJob):
    """A job that appends each row exactly once to a Parquet folder, through Spark's file sink."""

    schema: str

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/table")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class UpdatingJob(StreamJob):
    """A job that uses `foreachBatch` to upsert or to write to multiple sinks."""

    @abstractmethod
    def write(self, rows: DataFrame, batch: BatchId) -> None:
        """Write the output of one micro-batch. The same batch may be replayed after a crash."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._write_batch)

    def _write_batch(self, rows: DataFrame, batch_number: int) -> None:
        # The query ID is tied to the checkpoint, so a fresh start is not mistaken for a replay.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_scratch(self.spark):
            self.write(rows, BatchId(query_id or self.folder, batch_number))
        log.info("%s stored batch %d", type(self).__name__, batch_number)


class RunningAggregate(UpdatingJob):
    """A streaming aggregation whose changed groups are upserted into one keyed table."""

    output_mode = "update"
    state = "small"
    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{self.folder}/table", self.schema, self.key)

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        self.table.upsert(rows, batch, unique=True)

    def result(self) -> DataFrame:
        return self.table.read()
