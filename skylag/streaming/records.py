"""Jobs and helpers for consuming a sharded byte stream and persisting its records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, ltrim, sha2, struct

from skylag.functions.delimited import payload_text
from skylag.functions.times import utc_now
from skylag.scratch import SHARED_FOLDER_SETTING
from skylag.sinks.stores import Mirror, Stores
from skylag.sinks.tables import BatchId
from skylag.sources.shards import ShardedStream, ShardFolders, union_all
from skylag.sources.tables import get_table_path
from skylag.streaming.job import AppendingJob, RunningAggregate, StreamJob, UpdatingJob

ARCHIVE_STORE = "raw_archive"
START_POSITIONS = ("earliest", "latest")


def subscribe(
    job: StreamJob,
    source: ShardedStream,
    start: str = "earliest",
    now: datetime | None = None,
) -> DataFrame:
    """Union all shards of a source into one stream, starting from `earliest` or `latest`.

    The shard list and start position are persisted on the job's first run. After a restart,
    `latest` still refers to that timestamp, so records that arrived during downtime are read.
    """
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
    position = (now or utc_now()).isoformat() if start == "latest" else None
    saved_position = job.remember("since", lambda: position)
    start_time = datetime.fromisoformat(saved_position) if saved_position else None
    shards = job.remember("shards", lambda: source.shards(job.spark))
    return union_all(source.inputs(job.spark, shards, start_time))


def get_application_folder(
    spark: SparkSession, application: str, target: str | None
) -> str:
    """Return the folder that persists an application's checkpoint and tables across sessions."""
    base_dir = target or spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not base_dir:
        raise ValueError(
            f"no lasting folder: give a target or set {SHARED_FOLDER_SETTING}"
        )
    return f"{base_dir.rstrip('/')}/{application}"


def drain_stored_records(job: StreamJob, data_dir: str) -> DataFrame:
    """Stream the `shard_records` table through a job and return its result."""
    source = ShardFolders(get_table_path(data_dir, "shard_records"))
    return job.drain(subscribe(job, source)).result()


class TextRecords(AppendingJob):
    """Append records from all shards, including redeliveries, with payloads decoded as text."""

    @property
    def schema(self) -> str:
        """The output schema, preserving the source's data type for `sequence_no`."""
        position_ddl = f"shard_name string, sequence_no {self.remember('position', lambda: 'bigint')}"
        return f"{position_ddl}, arrived_at timestamp_ntz, record_text string"

    def transform(self, source: DataFrame) -> DataFrame:
        self.remember("position", lambda: dict(source.dtypes)["sequence_no"])
        return source.withColumn("record_text", payload_text(col("payload"))).drop(
            "payload"
        )


class RawArchive(UpdatingJob):
    """Archive distinct payloads, keyed by the SHA-256 of their text to avoid key collisions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        mirror: Mirror | None = None,
    ):
        super().__init__(spark, folder)
        self.stores = Stores(spark, f"{self.folder}/stores", mirror)

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select(payload_text(col("payload")).alias("item_value"))

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        key_columns = {
            "store_name": lit(ARCHIVE_STORE),
            "item_key": sha2("item_value", 256),
        }
        self.stores.put(
            batch_df.distinct().withColumns(key_columns), batch_id, unique=True
        )

    def result(self) -> DataFrame:
        return self.stores.store(ARCHIVE_STORE)


class ReaderPositions(RunningAggregate):
    """Track the consumed record count and the min and max sequence number per shard."""

    key = ["shard_name"]
    schema = "shard_name string, delivered_count bigint, first_position string, last_position string"

    def transform(self, source: DataFrame) -> DataFrame:
        text = col("sequence_no").cast("string")
        number = text.try_cast("decimal(38, 0)")
        digits = ltrim(text, lit("0"))
        # Values that overflow decimal(38, 0) sort last, by length and then lexicographically.
        sort_key = struct(
            number.isNull(), number, length(digits), digits, text.alias("text")
        )
        return source.groupBy("shard_name").agg(
            count("*").alias("delivered_count"),
            F.min(sort_key)["text"].alias("first_position"),
            F.max(sort_key)["text"].alias("last_position"),
        )


def stream_raw_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every payload from the sharded stream, keyed by content hash."""
    return drain_stored_records(RawArchive(spark, output_dir), data_dir)
