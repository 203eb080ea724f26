"""Skew-resistant joins that keep partitions balanced when one key holds much of the data."""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from skylag.scratch import Materialized, get_broadcast_limit, materialize
from skylag.session import get_shuffle_partitions

# A tile produces about TILE_ROWS**2 row pairs, but need not be square.
TILE_ROWS = 250
PAIRS_PER_TASK = 4_000_000

# Hot keys are detected by sampling and must appear more than MIN_SAMPLE_COUNT times in the sample.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 10

# Salts hash to arbitrary partitions, so each carries only a fraction of a partition's target load.
SALTS_PER_PARTITION = 4

# The Bloom filter is a paged array of 64-bit words. Each key sets three bits of one word; at four
# keys per word, the false positive rate is about 1%. Its size limit is always at least 1 MiB.
_WORDS_PER_PAGE = 32
_KEYS_PER_PAGE = 4 * _WORDS_PER_PAGE
_PAGE_BYTES = 8 * _WORDS_PER_PAGE + 64
_MIN_BLOOM_FILTER_BYTES = 1 << 20


def repartition_for_fanout(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before an operation that multiplies the row count.

    The partition count is explicit because adaptive query execution (AQE) would size partitions
    by the small input, leaving a few tasks to produce the large output.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_cols)


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the `key_hash` and number of `salts` for each key that needs more than one salt.

    There are at most `SALTS_PER_PARTITION` such keys per partition, so they can be broadcast.
    """
    sample_counts = materialize(
        df.select(key_hash).sample(SAMPLE_FRACTION, seed=0).groupBy("key_hash").count(),
        total=F.sum("count"),
    )
    total_salts = get_shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION
    samples_per_salt = (sample_counts.metrics["total"] or 0) / total_salts
    num_salts = ceil(col("count") / max(samples_per_salt, MIN_SAMPLE_COUNT))
    return broadcast(
        sample_counts.rows.where(num_salts > 1).select(
            "key_hash", num_salts.alias("salts")
        )
    )


def lookup_join(
    df: DataFrame,
    lookup_table: Materialized,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-resistant inner or left join with a lookup table of few rows per key.

    Broadcasts the lookup table if it fits, and otherwise falls back to `salted_join`.
    """
    if lookup_table.fits_broadcast:
        return df.join(lookup_table.lookup, list(join_keys), how)
    return salted_join(df, lookup_table.rows, join_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left shuffle join with a lookup table of few rows per key.

    Rows with a hot key are salted, and the matching lookup rows are replicated to every salt.
    AQE skew handling would often miss these keys because it relies on compressed size, and
    duplicate rows compress extremely well.
    """
    key_hash = xxhash64(*join_keys).alias("key_hash")
    hot_keys = _find_hot_key_hashes(df, key_hash)
    num_salts = coalesce("salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.select("*", key_hash).join(
            hot_keys, "key_hash", "left"
        )
        return with_salt_counts.select(*side_df.columns, salt.alias("salt"))

    # Salting by partition ID spreads identical rows and is stable across task retries.
    salted_df = add_salt(df, spark_partition_id() % num_salts)
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def bloom_prefilter(
    df: DataFrame, lookup_table: Materialized, join_keys: Sequence[str]
) -> DataFrame:
    """Keep rows that match `lookup_table`, plus a few false positives, without shuffling `df`.

    Uses a broadcast Bloom filter of under three bytes per key. Its size is capped at the broadcast
    limit (or 1 MiB if larger); past that, extra keys only raise the false positive rate.
    """
    max_bytes = max(get_broadcast_limit(df.sparkSession), _MIN_BLOOM_FILTER_BYTES)
    num_pages = min(
        lookup_table.row_count // _KEYS_PER_PAGE + 1, max_bytes // _PAGE_BYTES
    )
    key_hash = xxhash64(*join_keys)
    page_idx = pmod(shiftright(key_hash, 24), num_pages)
    word_idx, *bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    )
    word_idx %= _WORDS_PER_PAGE
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = functools.reduce(Column.bitwiseOR, bits)
    words = (
        bit_or(when(col("word") == n, col("mask"))) for n in range(_WORDS_PER_PAGE)
    )
    bloom_filter = (
        lookup_table.rows.select(
            page_idx.alias("page"), word_idx.alias("word"), mask.alias("mask")
        )
        .groupBy("page")
        .agg(array(*words).alias("words"))
    )
    might_contain = (bloom_filter.page == page_idx) & (
        get(bloom_filter.words, word_idx).bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _count_rows_per_side(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count `left_rows` and `right_rows` per key, using map-side partial aggregation."""
    left_keys = left.select(*join_keys, lit(True).alias("is_left"))
    all_keys = left_keys.union(right.select(*join_keys, lit(False)))
    return all_keys.groupBy(*join_keys).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )


def intersect_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present on both sides."""
    counts = _count_rows_per_side(left, right, join_keys)
    return counts.where(least("left_rows", "right_rows") > 0).select(*join_keys)


def _replicate_to_tiles(
    df: DataFrame, tile_grids: DataFrame, join_keys: Sequence[str], side: str
) -> DataFrame:
    """Assign each row to one band of its own side and replicate it to every band of the other.

    Keys absent from `tile_grids` use a single tile. Hot keys with no match on the other side have
    no bands and are dropped.
    """
    other_side = "right" if side == "left" else "left"

    def get_band_count(side_name: str) -> Column:
        return coalesce(f"{side_name}_bands", lit(1))

    return (
        df.join(tile_grids, list(join_keys), "left")
        .where(get_band_count(other_side) > 0)
        .select(
            *df.columns,
            pmod("row_no", get_band_count(side)).alias(f"{side}_band"),
            explode(sequence(lit(0), get_band_count(other_side) - 1)).alias(
                f"{other_side}_band"
            ),
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform an exact, skew-resistant many-to-many inner join.

    Each hot key is split into a grid of tiles that are joined independently, and the partition
    count scales with the output row count. Both inputs are counted first, so they should be
    materialized. Each needs an evenly distributed `row_no` column, which is dropped.
    """
    left_rows = col("left_rows").cast("double")
    right_rows = col("right_rows").cast("double")
    tile_grids = _count_rows_per_side(left, right, join_keys).withColumns(
        {
            "left_bands": ceil(
                left_rows * least(right_rows, lit(tile_rows)) / tile_rows**2
            ),
            "right_bands": ceil(
                right_rows * least(left_rows, lit(tile_rows)) / tile_rows**2
            ),
            "pairs": left_rows * right_rows,
        }
    )
    is_hot = greatest("pairs", left_rows, right_rows) > tile_rows**2
    pair_count, hot_key_count = tile_grids.agg(
        zeroifnull(F.sum("pairs")), count_if(is_hot)
    ).first()
    join_cols = list(join_keys)
    if hot_key_count:
        hot_grids = materialize(tile_grids.where(is_hot)).lookup
        left, right = _replicate_to_tiles(
            left, hot_grids, join_keys, "left"
        ), _replicate_to_tiles(right, hot_grids, join_keys, "right")
        join_cols += ["left_band", "right_band"]

    num_partitions = max(
        get_shuffle_partitions(left.sparkSession),
        math.ceil(pair_count / PAIRS_PER_TASK),
    )
    left, right = (
        df.drop("row_no").repartition(num_partitions, *join_cols)
        for df in (left, right)
    )
    return left.join(right.hint("merge"), join_cols).drop("left_band", "right_band")
