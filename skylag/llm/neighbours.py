"""Approximate nearest neighbour search by inner product, using 1-bit quantization.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search" (2024).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from skylag.files import SharedPath
from skylag.llm.tasks import (
    Batches,
    Columns,
    build_binary_array,
    flatten_binary_array,
    eager_shuffle_cleanup,
    map_batches,
    map_groups,
)
from skylag.llm.vectors import as_matrix, is_valid_vector, sample_matrix, vector_column
from skylag.scratch import (
    compact_partitions,
    materialize,
    new_scratch_path,
    materialize_to_parquet,
)

# Approximate vector components per block. A task holds one index block and one query block.
BLOCK_COMPONENTS = 4_000_000

# Queries are quantized to this many bits per dimension, so estimation reduces to popcounts.
_QUERY_BITS = 4

_ROWS_IN_CACHE = 256

# Factor by which each wave grows the total number of index blocks searched.
_WAVE_GROWTH = 8


class QuantizedVectors(NamedTuple):
    """Sign bits of centred and rotated vectors, with three correction factors per vector.

    `scale` makes the signs an unbiased estimate of the residual (the vector minus the centre),
    `error` is the standard deviation of that estimate along a unit vector, and `shift` is the
    inner product of the residual and the centre.
    """

    bits: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    shift: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """A 1-bit quantizer: a centre and a random rotation into a multiple of 64 dimensions."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> Self:
        dim = sample.shape[1]
        gaussian = np.random.default_rng(seed).normal(
            size=(64 * math.ceil(dim / 64), dim)
        )
        return cls(np.median(sample, axis=0), np.linalg.qr(gaussian).Q.T)

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        padded_dim = rotated.shape[1]
        squared_norm = (rotated**2).sum(axis=1)
        scale = squared_norm / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(
            np.maximum(padded_dim * scale**2 - squared_norm, 0) / (padded_dim - 1)
        )
        bits = np.packbits(rotated > 0, axis=1).view(np.uint64)
        return QuantizedVectors(bits, scale, error, residuals @ self.centre)

    def estimates(
        self, quantized: QuantizedVectors, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner product with every vector, and its standard error."""
        words = np.ascontiguousarray(quantized.bits.T)
        popcounts = np.bitwise_count(words).sum(axis=0, dtype=np.int32)
        for query in queries:
            rotated = (query - self.centre) @ self.rotation
            low = rotated.min()
            step = np.ptp(rotated) / (2**_QUERY_BITS - 1) or 1.0
            levels = np.rint((rotated - low) / step).astype(np.uint8)
            dequantized = low + step * levels
            bit_products = np.zeros(len(popcounts), np.int32)
            for bit in range(_QUERY_BITS):
                plane = np.packbits(levels >> bit & 1).view(np.uint64)[:, None]
                bit_products += (
                    np.bitwise_count(words & plane).sum(axis=0, dtype=np.int32) << bit
                )
            sign_products = (
                2 * (step * bit_products + low * popcounts) - dequantized.sum()
            )
            yield (
                query @ self.centre + quantized.shift + quantized.scale * sign_products,
                quantized.error * np.linalg.norm(rotated)
                + quantized.scale * np.linalg.norm(rotated - dequantized),
            )


def _can_reach_score(upper_bounds: np.ndarray, score: float) -> np.ndarray:
    """Check which bounds reach `score`, within rounding error. Overflowed bounds always pass."""
    return ~(upper_bounds < score * (1 - math.copysign(1e-9, score)))


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` candidate rows and their exact scores, breaking ties by lowest row index.

    Candidates are scored by descending upper bound until no remaining bound reaches the k-th score.
    """
    rows = candidates[:0]
    scores = np.empty(0)
    batch_size = 4 * k
    while candidates.size:
        order = np.argpartition(
            -upper_bounds[candidates], min(batch_size, len(candidates)) - 1
        )
        batch = candidates[order[:batch_size]]
        candidates = candidates[order[batch_size:]]
        rows = np.concatenate([rows, batch])
        chunks = np.split(batch, range(_ROWS_IN_CACHE, len(batch), _ROWS_IN_CACHE))
        exact_scores = (
            np.einsum("ij,j", vectors.take(chunk, axis=0), query) for chunk in chunks
        )
        scores = np.concatenate([scores, *exact_scores])
        top_k = np.lexsort((rows, -scores))[:k]
        rows = rows[top_k]
        scores = scores[top_k]
        batch_size = 4 * batch_size
        candidates = candidates[_can_reach_score(upper_bounds[candidates], scores[-1])]
    return rows, scores


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        col(id_col).cast("bigint").alias("vec_id"),
        vector_column(rows, vector_col).alias("vector"),
    )
    return vectors.where(col("vec_id").isNotNull() & is_valid_vector(col("vector")))


def _assign_random_blocks(table: DataFrame, block_col: str, blocks: int) -> DataFrame:
    """Hash the rows of a materialized table into `blocks` blocks, spreading out duplicates too."""
    return table.withColumn(
        block_col, pmod(xxhash64("_metadata.row_index", "vec_id"), blocks)
    )


def _replicate_to_blocks(rows: DataFrame, block_col: str, blocks: range) -> DataFrame:
    """Replicate each row once for each of the other side's `blocks`."""
    return rows.withColumn(
        block_col, explode(sequence(lit(blocks[0]), lit(blocks[-1])))
    )


def _build_tiles(
    index: DataFrame, wave: range, queries: DataFrame, num_query_blocks: int
) -> DataFrame:
    """Union index and query rows, with a `tile` per pair of query block and block in `wave`."""
    wave_rows = index.where(col("index_block").between(wave[0], wave[-1]))
    return (
        _replicate_to_blocks(wave_rows, "query_block", range(num_query_blocks))
        .unionByName(
            _replicate_to_blocks(queries, "index_block", wave), allowMissingColumns=True
        )
        .withColumn("tile", col("query_block") * len(wave) + col("index_block"))
        .drop("query_block", "index_block")
    )


def split_into_waves(blocks: int, initial_size: int, longest: int) -> Iterator[range]:
    """Split `blocks` into ranges that grow geometrically from `initial_size` up to `longest`."""
    start, stop = 0, initial_size
    while start < blocks:
        yield range(start, min(stop, blocks))
        start = stop
        stop = min(stop * _WAVE_GROWTH, stop + longest)


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(col("rank") <= k)


def _with_kth_neighbour(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add `last_score` and `last_id` of each query's current k-th neighbour (null if none)."""
    kth_neighbours = top_k.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS last_score", "vec_id AS last_id"
    )
    return queries.join(kth_neighbours, "vec_id", "left")


@dataclass(frozen=True)
class OneBitIndex:
    """A materialized table of all valid vectors and their `QuantizedVectors` encoding."""

    quantizer: Quantizer
    table: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        *,
        sample_size: int = 2000,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Self:
        """Index all rows. Only the centre is fitted on a sample, of at most `sample_size` vectors.

        A row is skipped if its id is null, if its vector is null, zero or contains a null or
        non-finite component, or if its vector does not have the most common dimension.
        """
        valid_vectors = _select_valid_vectors(rows, id_col, vector_col)
        quantizer = Quantizer.fit(sample_matrix(valid_vectors, sample_size), seed)

        def encode_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                bits, *corrections = quantizer.encode(as_matrix(batch["vector"]))
                packed = build_binary_array(
                    bits, np.arange(len(bits) + 1) * bits[0].nbytes
                )
                yield *batch.columns, packed, *corrections

        schema = f"{valid_vectors.schema.toDDL()}, bits binary, scale double, error double, shift double"
        indexable = valid_vectors.where(size("vector") == len(quantizer.centre))
        return cls(
            quantizer,
            materialize_to_parquet(map_batches(indexable, encode_batches, schema)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        confidence: float = 2.5,
        block_components: int = BLOCK_COMPONENTS,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The inner product is estimated for every indexed vector, and computed exactly in double
        precision if the estimate plus `confidence` standard errors could reach the top `k`. A query
        never matches its own id, and ties go to the smaller id. Duplicate index rows match once per
        occurrence. Queries are deduplicated by id, keeping the minimum vector. Queries that would
        be invalid as index rows return no results.

        The index is searched in growing waves of blocks. Later waves only rerank and return
        candidates that can displace a query's current k-th neighbour, so the number shuffled per
        query is logarithmic in the index size. Waves stop growing when their tiles hold twice as
        many rows as the index, and each frees its shuffle files before the next begins.
        """
        spark = queries.sparkSession
        dim = len(self.quantizer.centre)
        valid_queries = _select_valid_vectors(queries, id_col, vector_col).where(
            size("vector") == dim
        )
        valid_queries = materialize_to_parquet(
            compact_partitions(
                valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
            )
        )
        # Split small inputs into more blocks than memory requires, so each core gets a tile or two.
        min_blocks = math.isqrt(2 * spark.sparkContext.defaultParallelism)
        rows_per_block = block_components / dim
        num_index_blocks = max(
            math.ceil(self.table.count() / rows_per_block), min_blocks
        )
        num_query_blocks = math.ceil(
            max(
                valid_queries.count() / rows_per_block, min_blocks**2 / num_index_blocks
            )
        )
        index = _assign_random_blocks(self.table, "index_block", num_index_blocks)
        valid_queries = _assign_random_blocks(
            valid_queries, "query_block", num_query_blocks
        )
        search_tiles = _TileSearch(self.quantizer, k, confidence)

        def search_wave(wave: range, wave_queries: DataFrame) -> DataFrame:
            tiles = _build_tiles(index, wave, wave_queries, num_query_blocks)
            schema = "query_id bigint, vec_id bigint, score double"
            return map_groups(tiles, "tile", search_tiles, schema, order=["vec_id"])

        first_wave, *later_waves = split_into_waves(
            num_index_blocks,
            min_blocks,
            max(min_blocks, num_index_blocks // num_query_blocks),
        )
        initial_queries = valid_queries.selectExpr(
            "*", "double(NULL) AS last_score", "bigint(NULL) AS last_id"
        )
        top_k = _select_top_k(search_wave(first_wave, initial_queries), k)
        scratch_dir = new_scratch_path(spark, "neighbours")
        for wave_number, wave in enumerate(later_waves):
            with eager_shuffle_cleanup(spark):
                top_k = materialize(top_k, f"{scratch_dir}/{wave_number}").rows
            if wave_number:
                SharedPath(spark, f"{scratch_dir}/{wave_number - 1}").remove()
            top_k = _select_top_k(
                top_k.drop("rank").union(
                    search_wave(wave, _with_kth_neighbour(valid_queries, top_k, k))
                ),
                k,
            )
        return top_k


@dataclass(frozen=True)
class _TileSearch:
    """Finds, for each query in a tile, the top `k` rows that outrank its current k-th neighbour."""

    quantizer: Quantizer
    k: int
    confidence: float

    def __call__(self, batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        for tile in (batch[tile_slice] for tile_slice in tiles):
            query_batch = tile.filter(tile["bits"].is_null())
            index = tile.filter(tile["bits"].is_valid())
            if query_batch.num_rows and index.num_rows:
                yield list(
                    map(
                        np.concatenate,
                        zip(*self._best(query_batch, index), strict=True),
                    )
                )

    def _best(
        self, query_batch: pa.RecordBatch, index: pa.RecordBatch
    ) -> Iterator[Columns]:
        ids = index["vec_id"].to_numpy()
        vectors = as_matrix(index["vector"])
        bits = (
            flatten_binary_array(index["bits"])[0].view(np.uint64).reshape(len(ids), -1)
        )
        quantized = QuantizedVectors(
            bits, *(index[name].to_numpy() for name in QuantizedVectors._fields[1:])
        )
        queries = as_matrix(query_batch["vector"])
        estimates = self.quantizer.estimates(quantized, queries)
        kth_scores = query_batch["last_score"].fill_null(-np.inf).to_numpy()
        kth_ids = query_batch["last_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        for query_id, query, kth_score, kth_id, (estimate, error) in zip(
            query_batch["vec_id"].to_numpy(),
            queries,
            kth_scores,
            kth_ids,
            estimates,
            strict=True,
        ):
            upper_bounds = estimate + self.confidence * error
            candidates = np.flatnonzero(
                (ids != query_id) & _can_reach_score(upper_bounds, kth_score)
            )
            rows, scores = _rerank(query, vectors, candidates, upper_bounds, self.k)
            outranks_kth = (scores > kth_score) | (scores == kth_score) & (
                ids[rows] < kth_id
            )
            yield np.full(outranks_kth.sum(), query_id), ids[
                rows[outranks_kth]
            ], scores[outranks_kth]
