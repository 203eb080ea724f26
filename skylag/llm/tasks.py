"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylag.session import (
    overridden,
    add_package_to_worker_path,
    get_shuffle_partitions,
)

Batches = Iterator[pa.RecordBatch]

# The columns of one output batch, as lists or arrays in schema order.
Columns = Sequence[Any]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks, defaulting the Arrow batch size limit to 4 MiB.

    Several copies of each batch are held off-heap, where executor memory is limited.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of on GC."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's non-empty Arrow batches, producing rows with `schema`."""
    _configure_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The worker outlives the task, and would otherwise keep its peak memory while idle.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in a vectorized Arrow UDF that returns `return_type`."""
    _configure_session(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    schema: str,
    *,
    order: Sequence[str] = (),
    uneven: bool = False,
) -> DataFrame:
    """Call `func` with batches of complete groups and the row slice of each group.

    Unlike one call per group, this stays cheap when most groups are small. The key must be an
    integer, and the caller must bound the group size. Rows are partitioned by key modulo the
    partition count. Set `uneven` for skewed groups to use range partitioning instead, which
    roughly balances rows across tasks at the cost of an extra pass to sample the keys.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch, find_key_runs(batch[key].to_numpy()))

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if uneven:
        partitioned_df = rows.repartitionByRange(num_partitions, key)
    else:
        partitioned_df = rows.repartitionById(
            num_partitions, pmod(key, num_partitions).cast("int")
        )
    return map_batches(
        partitioned_df.sortWithinPartitions(key, *order), process_partition, schema
    )


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or buffered and buffered[-1][key][-1].as_py() != keys[-1]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return [
        slice(start, stop)
        for start, stop in itertools.pairwise([0, *boundaries, len(keys)])
    ]


def split_by_text_size(batches: Batches, target_bytes: int) -> Batches:
    """Split batches so that each holds at most `target_bytes` of `text`, plus one more row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in find_key_runs(lengths_to_offsets(sizes)[:-1] // target_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and byte `offsets`, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
