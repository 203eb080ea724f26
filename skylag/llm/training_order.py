"""Write sequences to binary shards in shuffled training order.

A keyed Feistel network permutes sequence positions without a permutation table or a global sort
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Each shard holds a contiguous
range of slots at a fixed stride, so a trainer reads sequentially and can resume at any slot.
"""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)

from skylag.files import SharedPath
from skylag.llm.odd_sketch import mix64
from skylag.llm.positions import with_positions
from skylag.llm.tasks import (
    Batches,
    Columns,
    make_batch_udf,
    build_binary_array,
    eager_shuffle_cleanup,
    map_batches,
)
from skylag.scratch import materialize

_ROUNDS = 8
_SLOTS_PER_BATCH = 2048

# Maps Spark's URI schemes to Arrow's where they differ.
_ARROW_SCHEMES = {"": "file", "s3a": "s3", "s3n": "s3"}


def to_arrow_uri(folder: str) -> str:
    """Convert an absolute Spark path, which is unescaped, to a percent-encoded Arrow URI."""
    scheme, host, path = re.fullmatch(
        r"(?s)(?:([^:/]+):)?(?://([^/]*))?(.*)", folder
    ).groups("")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"


def permute(positions: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each position to its slot in the keyed permutation of `range(size)`.

    The Feistel network's domain is rounded up to a power of four. Out-of-range values are
    permuted again until they fall below `size` (cycle walking).
    """
    half_bits = max(1, math.ceil((size - 1).bit_length() / 2))
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    slots = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while pending.size:
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right + round_key) & mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class Shards:
    """A shard directory, with these fields in `manifest.json` and a Parquet `index` keyed by slot."""

    folder: str
    key: str
    sequences: int
    window: int
    id_type: str
    pad_id: int
    per_shard: int

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open completed shards at a URI or absolute path. Like `read`, this does not need Spark."""
        filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(folder))
        with filesystem.open_input_stream(f"{path}/manifest.json") as manifest:
            return cls(**json.load(manifest) | {"folder": folder})

    @property
    def stride(self) -> int:
        """The size of one padded sequence in bytes."""
        return self.window * np.dtype(self.id_type).itemsize

    @property
    def count(self) -> int:
        return math.ceil(self.sequences / self.per_shard)

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the padded sequences in slots `[start, stop)`, as one matrix per batch."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard, row_offset = divmod(start, self.per_shard)
            num_rows = min(_SLOTS_PER_BATCH, self.per_shard - row_offset, stop - start)
            filesystem, path = self._file(shard)
            with filesystem.open_input_file(path) as file:
                data = file.read_at(num_rows * self.stride, row_offset * self.stride)
            yield np.frombuffer(data, self.id_type).reshape(num_rows, self.window)
            start += num_rows

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the `slot` and padded `ids` of every sequence, using one task per shard."""

        def read_shards(batches: Batches) -> Iterator[Columns]:
            for shard in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                slot = shard * self.per_shard
                for ids in self.read(slot, slot + self.per_shard):
                    offsets = np.arange(len(ids) + 1)
                    yield slot + offsets[:-1], build_binary_array(
                        ids, offsets * self.stride
                    )
                    slot += len(ids)

        shard_ids_df = spark.range(self.count, numPartitions=max(1, self.count))
        return map_batches(shard_ids_df, read_shards, "slot bigint, ids binary")

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the sequence index: `slot`, `shard`, `byte_offset`, `n_tokens` and extra columns."""
        return spark.read.parquet(f"{self.folder}/index")

    def _file(self, shard: int) -> tuple[fs.FileSystem, str]:
        filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(self.folder))
        return filesystem, f"{path}/shard-{shard:08d}.bin"

    def _write(self, batches: Batches) -> Iterator[Columns]:
        """Write one shard to a temporary file and rename it when complete. Retries are idempotent."""
        if (batch := next(batches, None)) is None:
            return
        filesystem, path = self._file(batch["shard"][0].as_py())
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        rows_written = 0
        padding = np.full(self.window, self.pad_id, self.id_type).tobytes()
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            while batch is not None:
                for ids in (value.as_py() for value in batch["ids"]):
                    file.write(ids + padding[len(ids) :])
                rows_written, batch = rows_written + batch.num_rows, next(batches, None)
        filesystem.move(temp_path, path)
        yield [[rows_written]]


def write_training_shards(
    sequences: DataFrame,
    folder: str,
    key: str,
    *,
    window: int = 2048,
    id_type: str = "<u2",
    pad_id: int = 0,
    per_shard: int = 8192,
    num_waves: int = 4,
) -> Shards:
    """Assign each row a slot in the permutation for `key` and write its `ids` to a new `folder`.

    `ids` is a binary column of at most `window` integers of `id_type`, and is padded with `pad_id`.
    Null is treated as empty. Duplicate rows each get a slot, and empty input produces no shards.
    Other columns are written to the index unless their names collide with its own. The output
    order is determined by `key` and the input order. The input is read once.

    Shards are written in `num_waves` passes, so only a fraction of the ids is shuffled at a time.
    The manifest is written last; a folder without one is incomplete.
    """
    spark = sequences.sparkSession
    target = SharedPath(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    width = np.dtype(id_type).itemsize
    ids = coalesce("ids", lit(b""))
    size = octet_length(ids)
    length_error = raise_error(
        f"a sequence is not a list of at most {window} ids of type {id_type}"
    )
    is_valid_length = (size <= window * width) & (size % width == 0)
    n_tokens = when(is_valid_length, size / width).otherwise(length_error)
    reserved_cols = ["slot", "shard", "byte_offset", "n_tokens"]
    extra_cols = [
        f"`{name.replace('`', '``')}`"
        for name in sequences.drop("ids", *reserved_cols).columns
    ]
    metadata = struct(n_tokens.cast("bigint").alias("n_tokens"), *extra_cols)
    with eager_shuffle_cleanup(spark):
        staged_df = sequences.select(ids.alias("ids"), metadata.alias("about"))
        numbered_df, total = with_positions(staged_df, compression="zstd")
    shards = Shards(target.uri(), key, total, window, id_type, pad_id, per_shard)

    slot_udf = make_batch_udf(
        lambda positions: pa.array(permute(positions.to_numpy(), total, key)), "bigint"
    )
    shard = expr(f"slot div {per_shard}")
    assigned_df = numbered_df.withColumn("slot", slot_udf("position")).withColumn(
        "shard", shard
    )
    byte_offset = (col("slot") % per_shard * shards.stride).alias("byte_offset")
    assigned_df.select("slot", "shard", byte_offset, "about.*").write.parquet(
        f"{folder}/index"
    )

    rows_written = 0
    shards_per_wave = max(1, math.ceil(shards.count / num_waves))
    for first_shard in range(0, shards.count, shards_per_wave):
        wave_df = (
            assigned_df.where(
                col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            .select("slot", "shard", "ids")
            .repartitionById(shards_per_wave, (col("shard") - first_shard).cast("int"))
            .sortWithinPartitions("slot")
        )
        write_counts_df = map_batches(wave_df, shards._write, "written bigint")
        with eager_shuffle_cleanup(spark):
            rows_written += materialize(
                write_counts_df, written=F.sum("written")
            ).metrics["written"]
    if rows_written != total:
        raise RuntimeError(f"wrote {rows_written} of {total} sequences")
    SharedPath(spark, f"{folder}/manifest.json").create_json(asdict(shards))
    return shards
