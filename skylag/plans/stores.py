"""Batch jobs that load and refresh the key-value stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skylag.functions.conditions import all_of
from skylag.functions.parsing import parse_delay
from skylag.functions.text import KEY_SEPARATOR
from skylag.operators.itineraries import ITINERARY_STORE, build_itinerary_items
from skylag.operators.legs import DEPARTURE_KEY, best_legs, valid_legs
from skylag.operators.ranking import (
    ORIGIN_CARRIER,
    ORIGIN_DEST,
    ROUTE_CARRIER,
    build_leaderboard_items,
    build_leaderboard,
    ranking_totals,
)
from skylag.schema import ROUTE
from skylag.scratch import materialize, new_scratch_path
from skylag.sinks.stores import ITEM_ID, PutLogStores, Stores, ranking_scope
from skylag.sources.tables import read_table

STORED_RANKINGS = (ORIGIN_CARRIER, ORIGIN_DEST, ROUTE_CARRIER)


def _are_valid_key_parts(*key_cols: str) -> Column:
    """Check that key columns are non-null and have no hyphens, which make joined keys ambiguous."""
    return all_of(~col(col_name).contains(KEY_SEPARATOR) for col_name in key_cols)


def refresh_rankings(
    flights: DataFrame, stores: Stores, *, drop_stale: bool
) -> DataFrame:
    """Upsert all airport and route rankings into their stores, and report on every stored item.

    With `drop_stale`, items no longer in the ranking of their airport or route are deleted.
    The report lists each item's numeric value and outcome: `inserted`, `updated` or `kept`.
    """
    totals = ranking_totals(
        flights.where(_are_valid_key_parts(*ROUTE_CARRIER.codes)), STORED_RANKINGS
    )
    items = build_leaderboard_items(build_leaderboard(totals, STORED_RANKINGS))
    is_ranking_store = col("store_name").isin(
        [ranking.name for ranking in STORED_RANKINGS]
    )
    existing = (
        stores.items()
        .where(is_ranking_store)
        .select(*ITEM_ID, lit("updated").alias("outcome"))
    )
    upserts = materialize(
        items.join(existing, ITEM_ID, "left").fillna({"outcome": "inserted"})
    )
    if drop_stale:
        stores.replace_scopes(upserts.rows.drop("outcome"), ranking_scope)
    else:
        stores.put(upserts.rows, unique=True)
    return (
        stores.items()
        .join(upserts.lookup.drop("item_value"), ITEM_ID, "left")
        .select(
            *ITEM_ID, parse_delay(col("item_value")).alias("item_number"), "outcome"
        )
        .fillna({"outcome": "kept"})
    )


def backfill_itineraries(flights: DataFrame, stores: Stores) -> None:
    """Build all itineraries from the flights and upsert them into the itinerary store."""
    legs = best_legs(valid_legs(flights.where(_are_valid_key_parts(*ROUTE))))
    # Deduplicate flights that would share a key before pairing, to avoid duplicate items.
    departures = legs.select(*DEPARTURE_KEY, "arr_delay").distinct()
    stores.put(build_itinerary_items(departures), unique=True)


def _resolve_stores_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or new_scratch_path(spark, 'job')}/stores"


def _open_seeded_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Stores:
    """Open the stores in `output_dir`, seeding new ones from the `store_items` table."""
    stores = Stores(spark, _resolve_stores_path(spark, output_dir))
    if stores.table.is_new():
        stores.put(read_table(spark, data_dir, "store_items"), unique=True)
    return stores


def store_refresh_keep_stale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ranking stores by upsert, keeping stale items that are no longer ranked."""
    stores = _open_seeded_stores(spark, data_dir, output_dir)
    return refresh_rankings(
        read_table(spark, data_dir, "flights"), stores, drop_stale=False
    )


def store_refresh_replace_scope(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ranking stores, deleting stale items for each refreshed airport or route."""
    stores = _open_seeded_stores(spark, data_dir, output_dir)
    return refresh_rankings(
        read_table(spark, data_dir, "flights"), stores, drop_stale=True
    )


def itinerary_store_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the itinerary store with all 2008 itineraries for lookup by key."""
    stores = Stores(spark, _resolve_stores_path(spark, output_dir))
    backfill_itineraries(read_table(spark, data_dir, "flights"), stores)
    return stores.store(ITINERARY_STORE)


def store_apply_puts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the `store_puts` log into `store_items`, using last-write-wins by issue time."""
    stores = PutLogStores(spark, _resolve_stores_path(spark, output_dir))
    if stores.table.is_new():
        stores.load(read_table(spark, data_dir, "store_items"))
    stores.apply(read_table(spark, data_dir, "store_puts"))
    return stores.table.read().drop("put_at")
