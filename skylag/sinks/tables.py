"""Parquet tables with appends and upserts that are safe to retry after a crash.

Each write goes to a new folder and is committed by publishing a small manifest that references it.
The manifest also records the last micro-batch committed by each stream, making replays idempotent.
Write cost is proportional to the incoming rows; superseded rows are resolved at read time
(merge-on-read). Files are never overwritten. A table supports one writer at a time, which deletes
its own superseded files after a grace period.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from skylag.files import SharedPath
from skylag.operators.extremes import get_latest_records
from skylag.operators.joins import lookup_join
from skylag.scratch import materialize
from skylag.sinks.retention import OwnedFileTracker

# This many folders of one generation are compacted into one folder of the next, which keeps both
# read and write amplification logarithmic in the number of writes.
FOLDERS_PER_GENERATION = 20

_VERSION = "table_version"
_DELETED = "is_deleted"


@dataclass(frozen=True)
class BatchId:
    """Identifies a write by its writer and a monotonically increasing per-writer batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    generations: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._known = _Manifest()
        self._own = OwnedFileTracker(spark)

    def read(self) -> DataFrame:
        return self._current(list(self._manifest().generations))

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        self._take(rows, batch_id, keep_earlier=True)

    def replace(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        self._take(rows, batch_id, keep_earlier=False)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._manifest().version == 0

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id.number <= self._manifest().batches.get(batch_id.writer, -1)

    def unused_folders(self) -> list[str]:
        """List the folders the table no longer references, for a retention job to expire."""
        manifest = self._manifest()
        active_folders = {folder.split("/")[0] for folder in manifest.generations}
        committed_folders = {
            f"{_VERSION}={version}" for version in range(1, manifest.version + 1)
        }
        entries = SharedPath(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in entries
            if name in committed_folders - active_folders
        ]

    def expire(self, grace_seconds: float | None = None) -> None:
        """Delete files this instance wrote that have been unreferenced for the grace period."""
        active_paths = (
            f"{self.path}/{folder.split('/')[0]}" for folder in self._known.generations
        )
        self._own.expire(
            {self._manifest_path(self._known.version), *active_paths}, grace_seconds
        )

    def _resolved(self, rows: DataFrame) -> DataFrame:
        """Hook for merging rows read from multiple folders."""
        return rows

    def _purged(self, rows: DataFrame) -> DataFrame:
        """Hook for dropping tombstones from merged rows once no older folder remains."""
        return rows

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _on_written(self, folder: str) -> None:
        """Hook called after new rows are written and before they are committed."""

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add(_VERSION, "long")
        if not folders:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).limit(0).select(*null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _current(
        self,
        folders: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        rows = prefilter(self._scan(folders)) if prefilter else self._scan(folders)
        return (self._resolved(rows) if len(folders) > 1 else rows).select(
            *self._schema.names
        )

    def _take(
        self, rows: DataFrame, batch_id: BatchId | None, keep_earlier: bool
    ) -> None:
        if batch_id and self.holds(batch_id):
            # Consume the replayed batch: a stateful stream saves state only if its output is read.
            rows.write.save(format="noop", mode="append")
            return
        manifest = self._manifest()
        folder = self._write(rows, manifest.version + 1)
        self._on_written(folder)
        retained_folders = manifest.generations if keep_earlier else {}
        batches = manifest.batches | (
            {batch_id.writer: batch_id.number} if batch_id else {}
        )
        self._publish(
            _Manifest(manifest.version + 1, retained_folders | {folder: 0}, batches)
        )
        self._compact(generation=0)

    def _compact(self, generation: int) -> None:
        manifest = self._manifest()
        candidates = [
            name for name, gen in manifest.generations.items() if gen <= generation
        ]
        if len(candidates) < FOLDERS_PER_GENERATION:
            return
        older_folders = {
            name: gen for name, gen in manifest.generations.items() if gen > generation
        }
        rows = (
            self._current(candidates)
            if older_folders
            else self._purged(self._current(candidates))
        )
        folder = self._write(rows.hint("rebalance"), manifest.version + 1)
        self._publish(
            _Manifest(
                manifest.version + 1,
                older_folders | {folder: generation + 1},
                manifest.batches,
            )
        )
        self._compact(generation + 1)

    def _write(self, rows: DataFrame, version: int) -> str:
        folder = f"{_VERSION}={version}/attempt=a{uuid.uuid4().hex}"
        self._own.claim(f"{self.path}/{_VERSION}={version}")
        typed_columns = (
            col(column.name).cast(column.dataType) for column in self._schema
        )
        self._save(rows.select(*typed_columns), f"{self.path}/{folder}")
        return folder

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version}"

    def _publish(self, manifest: _Manifest) -> None:
        path = self._manifest_path(manifest.version)
        self._own.claim(path)
        SharedPath(self.spark, path).create_json(asdict(manifest))
        self._known = manifest
        self.expire()

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, skipping the directory listing if this instance wrote it."""
        version = self._known.version
        is_owned = self._manifest_path(version) in self._own
        if (
            not is_owned
            or SharedPath(self.spark, self._manifest_path(version + 1)).exists()
        ):
            names = SharedPath(self.spark, f"{self.path}/_manifests").names()
            version = max(map(int, filter(str.isdigit, names)), default=0)
        if version != self._known.version:
            manifest_data = SharedPath(
                self.spark, self._manifest_path(version)
            ).read_json()
            self._known = _Manifest(**manifest_data)
        return self._known


class DatePartitionedTable(Table):
    """An append-only table partitioned by month, with each file sorted by date."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str):
        super().__init__(spark, path, f"{schema}, month_start date")
        self._day = day

    def read(self) -> DataFrame:
        return super().read().drop("month_start")

    def read_period(self, first_day: date, last_day: date) -> DataFrame:
        """Read an inclusive date range, pruning the month partitions outside it."""
        partition_filter = col("month_start").between(
            first_day.replace(day=1), last_day
        )
        date_filter = col(self._day).between(first_day, last_day)
        return super().read().where(partition_filter & date_filter).drop("month_start")

    def _write(self, rows: DataFrame, version: int) -> str:
        return super()._write(
            rows.withColumn("month_start", trunc(self._day, "month")), version
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        # Unlike a repartition, a rebalance splits a skewed date across several files.
        sorted_df = rows.hint("rebalance", self._day).sortWithinPartitions(
            "month_start", self._day
        )
        sorted_df.write.partitionBy("month_start").parquet(path)


class KeyedTable(Table):
    """A table with one row per key.

    Keeps the row with the highest `newest_by` values, breaking ties by the latest write. Columns
    in `totals` are summed across all writes instead, so counters need no streaming state.
    `on_change` receives the rows of each write before the commit; if it raises, the write fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        totals: Sequence[str] = (),
        on_change: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, path, f"{schema}, {_DELETED} boolean")
        self._key = list(key)
        self._newest_by = list(newest_by)
        self._totals = list(totals)
        self._on_change = on_change

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching `keys_df`."""

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_df is None
                else rows.join(keys_df, keys_df.columns, "left_semi")
            )

        current_df = self._current(list(self._manifest().generations), filter_by_keys)
        return self._purged(current_df).drop(_DELETED)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        *,
        delete: DataFrame | None = None,
        unique: bool = False,
    ) -> None:
        """Atomically upsert `rows` and delete the keys in `delete`, which must not be in `rows`.

        Pass `unique=True` to skip the deduplication shuffle when `rows` has no duplicate keys.
        """
        changes_df = rows.withColumn(_DELETED, lit(False))
        if not unique:
            changes_df = get_latest_records(
                changes_df, self._key, self._newest_by, self._totals
            )
        if delete is not None:
            if self._newest_by or self._totals:
                raise ValueError("keys can be deleted only where the last write wins")
            tombstones_df = delete.select(*self._key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(changes_df, batch_id)

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(
            rows, self._key, [*self._newest_by, _VERSION], self._totals
        )

    def _purged(self, rows: DataFrame) -> DataFrame:
        return rows.where(~col(_DELETED))

    def _save(self, rows: DataFrame, path: str) -> None:
        # Sorting by key lets a point lookup skip all but one Parquet page per file.
        rows.sortWithinPartitions(*self._key).write.parquet(path)

    def _on_written(self, folder: str) -> None:
        if self._on_change:
            self._on_change(self._current([folder]))


class ScopeOverwriteTable(Table):
    """A table in which an append overwrites all earlier rows with the same `scope` values."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, scope: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._scope = list(scope)

    def _resolved(self, rows: DataFrame) -> DataFrame:
        latest_versions = materialize(
            rows.groupBy(*self._scope).agg(F.max(_VERSION).alias(_VERSION))
        )
        return lookup_join(rows, latest_versions, [*self._scope, _VERSION], "left_semi")
