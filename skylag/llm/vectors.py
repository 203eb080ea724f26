"""Shared helpers for embedding operators: vector validation, conversion and bounded sampling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, pmod, size, xxhash64
from pyspark.sql.types import FloatType


def vector_column(df: DataFrame, vector_col: str) -> Column:
    """Cast vectors to doubles, unless they are floats, which take half the space in a shuffle."""
    element_type = getattr(
        df.select(vector_col).schema[0].dataType, "elementType", None
    )
    return col(vector_col).cast(
        "array<float>" if element_type == FloatType() else "array<double>"
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that all components of a vector are finite and at least one is nonzero."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return (all_finite & exists(vector, lambda x: x != 0)).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def sample_matrix(df: DataFrame, sample_size: int) -> np.ndarray:
    """Sample up to `sample_size` `vector` values of the most common length, by hashing `vec_id`.

    Empty input returns a single zero vector of length one.
    """
    length = size("vector")
    length_counts_df = df.groupBy(length.alias("length")).count()
    most_common = length_counts_df.orderBy(desc("count"), "length").first()
    if most_common is None:
        return np.zeros((1, 1))
    hash_bucket = pmod(xxhash64("vec_id"), most_common["count"])
    candidates_df = df.where(length == most_common["length"]).select(
        hash_bucket.alias("lot"), "vector"
    )
    # Pre-filter so tasks don't each send `sample_size` rows. Duplicate ids can leave no matches.
    sampled_rows = (
        candidates_df.where(col("lot") < 2 * sample_size)
        .orderBy("lot", "vector")
        .take(sample_size)
    )
    return np.array([row.vector for row in sampled_rows or candidates_df.take(1)])
