"""Pack documents into training sequences using best-fit decreasing bin packing.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Documents are hash-partitioned into pools with the same length
distribution, so packing each pool independently wastes little more space than packing globally.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skylag.llm.corpus import select_texts
from skylag.llm.tasks import (
    Batches,
    Columns,
    split_by_text_size,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_key_runs,
)
from skylag.llm.vocabularies import load_vocabulary
from skylag.operators.joins import lookup_join, repartition_for_fanout
from skylag.scratch import materialize

_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 19

# Per-row overhead added to the text size when sizing pools.
_ROW_BYTES = 32

# Above this many tasks per core, each task processes several pools to avoid creating tiny
# shuffle blocks.
_TASKS_PER_CORE = 8
_MAX_POOLS_PER_TASK = 16

_PIECE_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "ids": "binary",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "padding": "bigint",
}


class OpenWindows:
    """A segment tree of partially filled windows, indexed by remaining capacity.

    Leaf `r` lists the windows with space for exactly `r` more tokens. Each node records whether
    any leaf below it is non-empty.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, window: int, free_space: int) -> None:
        self._windows[free_space].append(window)
        node = self._leaves + free_space
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length`. Return it and its free space, or None if no fit."""
        node = self._leaves + length
        while not self._occupied[node]:
            # Advance to the largest subtree that starts immediately to the right of this one.
            node += 1
            while node % 2 == 0:
                node //= 2
            if node == 1:
                return None
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        window = self._windows[free_space].pop()
        is_empty = not self._windows[free_space]
        while node and is_empty:
            self._occupied[node] = False
            node, is_empty = node // 2, not self._occupied[node ^ 1]
        return window, free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based window index and its offset there. Ties keep input order."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        window, free_space = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[piece], offsets[piece] = window, capacity - free_space
        if free_space > length:
            open_windows.add(window, free_space - length)
    return windows, offsets


def _distribute_hot_rows(hot_rows: DataFrame, num_pools: int) -> DataFrame:
    """Distribute each row's `copies` round-robin across the pools, starting at its own `pool`.

    Rows are exploded in two stages so that no single task has to write a row for every pool.
    """
    step = math.isqrt(num_pools)
    max_offset = least("copies", lit(num_pools)) - 1
    first_stage = hot_rows.withColumn("turn", explode(sequence(lit(0), lit(step - 1))))
    return (
        repartition_for_fanout(
            first_stage.where(col("turn") <= max_offset), "lot", "turn"
        )
        .withColumn("turn", explode(sequence("turn", max_offset, lit(step))))
        .withColumn("pool", (col("pool") + col("turn")) % num_pools)
        .withColumn("copies", expr(f"(copies - turn - 1) div {num_pools} + 1"))
        .drop("turn")
    )


def _assign_pools(texts: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a row hash (`lot`), `pool` and per-pool `copies`, and the pool count.

    Rows duplicated often enough to skew their pool are counted and spread across all pools.
    """
    hashed = texts.withColumn("lot", xxhash64("doc_id", "text"))
    size_bytes = F.sum(octet_length("text") + _ROW_BYTES)
    is_hot = (count("*") > 1) & (size_bytes > pool_bytes / 8)
    hot_keys = materialize(
        hashed.groupBy("lot")
        .agg(size_bytes.alias("weight"), is_hot.alias("is_flood"))
        .groupBy(when(col("is_flood"), col("lot")).alias("lot"))
        .agg(F.sum("weight").alias("weight")),
        total=F.sum("weight"),
        found=count("lot"),
    )
    num_pools = math.ceil((hot_keys.metrics["total"] or 1) / pool_bytes)
    pooled = hashed.withColumns({"pool": pmod("lot", num_pools), "copies": lit(1)})
    if not hot_keys.metrics["found"]:
        return pooled, num_pools
    regular_rows, hot_rows = (
        lookup_join(pooled, hot_keys, ["lot"], how) for how in ("anti", "semi")
    )
    hot_counts = hot_rows.groupBy("lot", "pool", "doc_id", "text").agg(
        count("*").alias("copies")
    )
    return (
        regular_rows.unionByName(_distribute_hot_rows(hot_counts, num_pools)),
        num_pools,
    )


def _group_by_pool(batches: Batches) -> Iterator[tuple[int, Batches]]:
    chunks = (
        batch[run]
        for batch in batches
        for run in find_key_runs(batch["pool"].to_numpy())
    )
    return itertools.groupby(chunks, key=lambda chunk: chunk["pool"][0].as_py())


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences of at most `window` token ids, stored as `id_type`.

    Each document is tokenized in full and followed by `end_id`; a null or empty text yields only
    `end_id`. Every row is packed, including duplicates and rows with a null id. A pool holds about
    `pool_bytes` of text, so the result depends on the data but not on file layout or the cluster.
    """

    tokenizer_path: str
    end_id: int
    window: int = 2048
    id_type: str = "<u4"
    pool_bytes: int = 12 << 20

    def pieces(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per document piece. Pieces of the same sequence are contiguous.

        The columns are `doc_id`, `start` (token offset in the document), `length`, `ids`,
        `doc_tokens`, `sequence_id` (unique, not consecutive), `offset` (in the sequence) and
        `padding` (tokens needed to fill the window). A sequence whose length is a power of two
        is not padded.
        """

        def pack(batches: Batches) -> Iterator[Columns]:
            for batch in self._packed(batches):
                yield batch.select(list(_PIECE_COLUMNS)).columns

        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PIECE_COLUMNS.items()
        )
        return map_batches(
            self._dealt(select_texts(docs, id_col, text_col)), pack, schema
        )

    def sequences(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per sequence, with `sequence_id`, unpadded `ids` and piece metadata.

        `doc_ids`, `starts` and `lengths` have one entry per piece, in order.
        """

        def pack(batches: Batches) -> Iterator[Columns]:
            for batch in self._packed(batches):
                bounds = np.append(
                    np.flatnonzero(batch["offset"].to_numpy() == 0), batch.num_rows
                )
                token_bytes, piece_bounds = flatten_binary_array(batch["ids"])
                yield (
                    batch["sequence_id"].take(bounds[:-1]),
                    build_binary_array(token_bytes, piece_bounds[bounds]),
                    *(
                        pa.ListArray.from_arrays(bounds, batch[name])
                        for name in ("doc_id", "start", "length")
                    ),
                )

        schema = (
            "sequence_id bigint, ids binary, "
            "doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>"
        )
        return map_batches(
            self._dealt(select_texts(docs, id_col, text_col)), pack, schema
        )

    def _dealt(self, texts: DataFrame) -> DataFrame:
        """Partition the texts by `pool` and sort them so that task retries are deterministic."""
        max_token_id = max(self.end_id, load_vocabulary(self.tokenizer_path).size - 1)
        if self.window < 1 or max_token_id > np.iinfo(self.id_type).max:
            raise ValueError(
                f"the window must be positive, and {self.id_type} hold {max_token_id}"
            )
        pooled, num_pools = _assign_pools(texts, self.pool_bytes)
        target_tasks = (
            _TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
        )
        pools_per_task = min(math.ceil(num_pools / target_tasks), _MAX_POOLS_PER_TASK)
        partition_id = expr(f"int(pool div {pools_per_task})")
        return (
            pooled.repartitionById(math.ceil(num_pools / pools_per_task), partition_id)
            .sortWithinPartitions("pool", "lot", "doc_id")
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select("pool", "doc_id", "text")
        )

    def _cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Tokenize documents and split each into full windows plus a remainder."""
        token_ids, bounds = load_vocabulary(self.tokenizer_path).encode(batch["text"])
        token_ids = np.insert(token_ids.astype(self.id_type), bounds[1:], self.end_id)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // self.window)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * self.window
        lengths = np.minimum(doc_lengths[doc_indices] - starts, self.window)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": build_binary_array(
                    token_ids, lengths_to_offsets(lengths) * token_ids.itemsize
                ),
                "doc_tokens": doc_lengths[doc_indices],
            }
        )

    def _packed(self, batches: Batches) -> Batches:
        """Yield pieces with their sequence id, offset and padding, batched by whole sequences."""
        for pool_id, texts in _group_by_pool(batches):
            pieces = pa.concat_batches(
                map(self._cut, split_by_text_size(texts, _TEXT_BYTES_PER_BATCH))
            )
            lengths = pieces["length"].to_numpy()
            windows, offsets = best_fit_decreasing(lengths, self.window)
            seq_lengths = np.bincount(windows, lengths).astype(np.int64)
            padding = np.where(
                np.bitwise_count(seq_lengths) == 1, 0, self.window - seq_lengths
            )
            pieces = (
                pieces.append_column("sequence_id", pa.array((pool_id << 32) + windows))
                .append_column("offset", pa.array(offsets))
                .append_column("padding", pa.array(padding[windows]))
            )
            order = np.lexsort((offsets, windows))
            for batch_slice in find_key_runs(
                windows[order] * self.window // _IDS_PER_BATCH
            ):
                yield pieces.take(order[batch_slice])
