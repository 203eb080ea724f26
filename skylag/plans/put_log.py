"""Analysis of the key-value stores' put log: version history and write load distribution."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from skylag.functions.times import interval_start, timestamp_ntz_literal
from skylag.operators.extremes import get_latest_records
from skylag.operators.joins import lookup_join
from skylag.operators.ranking import with_ranks
from skylag.scratch import materialize, new_scratch_path
from skylag.sinks.stores import ITEM_ID
from skylag.sinks.tables import Table
from skylag.sources.tables import read_table

HOT_KEYS_PER_STORE = 20

# Each key's history is sorted within time slices of this length to spread hot keys across tasks.
SLICE_SECONDS = 10

VERSION_ORDER = ["put_at", "put_id"]
VERSION_SCHEMA = "put_id bigint, store_name string, item_key string, item_value string, put_at timestamp_ntz"


def _read_keyed_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_puts").where(col("item_key").isNotNull())


def store_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item version with its validity interval (SCD Type 2) for point-in-time queries.

    When puts to an item share a timestamp, only the one with the highest `put_id` is retained.
    """
    deduplicated = get_latest_records(
        _read_keyed_puts(spark, data_dir), [*ITEM_ID, "put_at"], ["put_id"]
    )
    slice_start = interval_start(col("put_at"), SLICE_SECONDS)
    versions = materialize(deduplicated.withColumn("slice", slice_start)).rows
    slice_keys = [*ITEM_ID, "slice"]
    next_slice_put_at = lead(F.min("put_at")).over(
        Window.partitionBy(*ITEM_ID).orderBy("slice")
    )
    slices = versions.groupBy(*slice_keys).agg(next_slice_put_at.alias("after_slice"))
    next_put_at = lead("put_at").over(Window.partitionBy(*slice_keys).orderBy("put_at"))
    return versions.join(slices, slice_keys).select(
        *ITEM_ID,
        "item_value",
        "put_id",
        col("put_at").alias("valid_from"),
        coalesce(next_put_at, "after_slice").alias("valid_until"),
    )


def store_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top 20 keys by write count, with their peak write rate.

    Key-value services rate-limit each key, and retries count toward the limit like any other write.
    """
    key_stats = (
        _read_keyed_puts(spark, data_dir)
        .groupBy(*ITEM_ID, interval_start(col("put_at"), 1))
        .count()
        .groupBy(*ITEM_ID)
        .agg(F.sum("count").alias("put_count"), F.max("count").alias("peak_per_second"))
    )
    return with_ranks(
        key_stats, ["store_name"], "item_key", HOT_KEYS_PER_STORE, -col("put_count")
    )


def expire_versions(versions: Table, grace: timedelta) -> None:
    """Delete versions superseded at or before the cutoff: the latest put time minus `grace`."""
    df = versions.read()
    (latest_put_at,) = df.agg(F.max("put_at").cast("string")).first()
    if latest_put_at is None:
        return
    is_recent = col("put_at") > timestamp_ntz_literal(
        datetime.fromisoformat(latest_put_at) - grace
    )
    cutoff_snapshot = materialize(
        get_latest_records(df.where(~is_recent), ITEM_ID, VERSION_ORDER)
    )
    if cutoff_snapshot.row_count < df.where(~is_recent).count():
        versions.replace(cutoff_snapshot.rows.union(df.where(is_recent)))


def store_expire_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Write all item versions, expire those superseded before the grace period and return the rest.

    Point-in-time reads within the grace period are unaffected. Obsolete files written by this run
    are deleted; `skylag unused` lists those left by earlier runs.
    """
    base_dir = output_dir or new_scratch_path(spark, "versions")
    versions = Table(spark, f"{base_dir}/versions", VERSION_SCHEMA)
    if versions.is_new():
        versions.append(_read_keyed_puts(spark, data_dir).distinct())
    expire_versions(versions, grace)
    versions.expire(grace_seconds=0)
    retained = versions.read()
    latest = get_latest_records(retained.drop("item_value"), ITEM_ID, VERSION_ORDER)
    current_ids = materialize(latest.select("put_id", lit(True).alias("is_current")))
    return lookup_join(retained, current_ids, ["put_id"], "left").fillna(
        {"is_current": False}
    )
