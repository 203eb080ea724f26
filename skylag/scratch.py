"""Materialize intermediate tables in the cluster's shared folder.

Materializing an intermediate result truncates its lineage, lets it survive executor loss and gives
its exact size, which determines whether it can be broadcast.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from skylag.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.skylag.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Building a broadcast holds several copies in memory, so cap it at this fraction of the heap.
_BROADCAST_HEAP_FRACTION = 1 / 16

# Per-row and per-field overhead in a broadcast hash table, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 12

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="skylag-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return (
        f"{_block_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write this context's intermediate tables to a temporary folder and delete it on exit."""
    folder = new_scratch_path(spark, "block")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        SharedPath(spark, folder).remove()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the configured broadcast limit in bytes, or a default based on the heap size."""
    if limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(limit)
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_BYTES, int(max_heap_bytes * _BROADCAST_HEAP_FRACTION))


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    row_count: int
    size: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint if it is small enough.

        If the other side may have skewed join keys, use `lookup_join` instead.
        """
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def where(self, condition: Column) -> Self:
        """Filter the rows, keeping the original statistics as upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: str) -> Self:
        """Select columns, keeping the original statistics as upper bounds."""
        return replace(self, rows=self.rows.select(*columns))

    def renamed(self, **column_mapping: str) -> Self:
        """Return a copy with the given columns renamed."""
        return replace(self, rows=self.rows.withColumnsRenamed(column_mapping))

    def numbered(self, id_column: str) -> DataFrame:
        """Add a row ID that distinguishes duplicate rows and is stable across task retries."""
        return self.rows.withColumn(
            id_column, xxhash64("_metadata.file_name", "_metadata.row_index")
        )


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance the output of a selective scan to avoid writing one small file per task."""
    return rows.hint("rebalance")


def materialize_to_parquet(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to a new Parquet table with the given writer `options` and read it back."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _measure_variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, AtomicType):
        return None
    raise TypeError(f"cannot measure the nested column {field.name}")


def materialize(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> Materialized:
    """Write `rows` to a new Parquet table, collecting row count, size and `metrics` in one pass."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    fixed_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(rows.schema)).cast("bigint")
    row_bytes = sum(
        (
            size
            for size in map(_measure_variable_bytes, rows.schema)
            if size is not None
        ),
        fixed_bytes,
    )
    metric_exprs = {"row_count": count("*"), "size": F.sum(row_bytes), **metrics}
    observation = Observation()
    rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    ).write.parquet(path)
    observed_metrics = observation.get
    return Materialized(
        rows=spark.read.schema(rows.schema).parquet(path),
        row_count=observed_metrics.get("row_count") or 0,
        size=observed_metrics.get("size") or 0,
        metrics={name: observed_metrics.get(name) for name in metrics},
    )
