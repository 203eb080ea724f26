"""Key-value stores: named tables of string items with upsert semantics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, substring_index, when

from skylag.functions.text import KEY_SEPARATOR
from skylag.schema import TABLE_SCHEMAS
from skylag.scratch import compact_partitions, materialize
from skylag.sinks.tables import BatchId, KeyedTable, Table

ITEM_ID = ["store_name", "item_key"]

# Callback that receives changed items: `store_name`, `item_key`, `item_value` and `is_deleted`.
Mirror = Callable[[DataFrame], None]


def ranking_scope(item_key: Column) -> Column:
    """Extract the airport or route before a ranking key's last hyphen, or null if it has none."""
    suffix = substring_index(item_key, KEY_SEPARATOR, -1)
    scope = left(item_key, length(item_key) - length(suffix) - 1)
    return when(item_key.contains(KEY_SEPARATOR), scope)


class Stores:
    """Key-value stores that share a folder. One write can update several stores atomically.

    Items have a `store_name`, an `item_key` and an `item_value`. An optional `mirror`, such as a
    key-value service, receives every change before the write commits. A writer can declare
    `extra_columns`, such as `seen bigint`, which are not visible to other readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        mirror: Mirror | None = None,
        *extra_columns: str,
    ):
        schema = ", ".join([TABLE_SCHEMAS["store_items"], *extra_columns])
        self.table = KeyedTable(spark, path, schema, ITEM_ID, on_change=mirror)

    def items(self) -> DataFrame:
        """Return the items of all stores."""
        return self.table.read()

    def store(self, store_name: str) -> DataFrame:
        """Return the `item_key` and `item_value` columns of one store."""
        return (
            self.items()
            .where(col("store_name") == store_name)
            .select("item_key", "item_value")
        )

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Look up the items that match a store name and key in `keys_df`."""
        return self.table.read(keys_df.select(*ITEM_ID))

    def put(
        self,
        items_df: DataFrame,
        batch_id: BatchId | None = None,
        *,
        unique: bool = False,
    ) -> None:
        """Upsert items. Pass `unique=True` to skip deduplication if keys are already distinct."""
        self.table.upsert(items_df, batch_id, unique=unique)

    def replace_scopes(
        self,
        items_df: DataFrame,
        get_scope: Callable[[Column], Column],
        batch_id: BatchId | None = None,
    ) -> None:
        """Upsert items and delete any other items with the same store and scope."""
        if self.table.is_new():
            self.put(items_df, batch_id)
            return
        scope = get_scope(col("item_key"))
        updates = materialize(items_df.withColumn("scope", scope))
        stale_df = (
            self.items()
            .withColumn("scope", scope)
            .join(updates.lookup, ["store_name", "scope"], "left_semi")
            .join(updates.lookup, ITEM_ID, "left_anti")
        )
        self.table.upsert(updates.rows.drop("scope"), batch_id, delete=stale_df)


class PutLogStores:
    """Stores built from a put log, keeping each key's latest put regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        schema = TABLE_SCHEMAS["store_puts"]
        order_columns = ["put_at", "put_id"]
        self.table = KeyedTable(
            spark, f"{path}/items", schema, ITEM_ID, newest_by=order_columns
        )
        self.quarantine = Table(spark, f"{path}/quarantine", f"{schema}, reason string")

    def load(self, items_df: DataFrame) -> None:
        """Load existing items with null `put_at` and `put_id`, so any put supersedes them."""
        self.table.upsert(
            items_df.withColumns({"put_at": lit(None), "put_id": lit(None)})
        )

    def apply(self, puts_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert a batch of puts, quarantining those with a null key."""
        has_null_key = col("item_key").isNull()
        rejected_df = puts_df.where(has_null_key).withColumn("reason", lit("no_key"))
        self.quarantine.append(compact_partitions(rejected_df), batch_id)
        self.table.upsert(puts_df.where(~has_null_key), batch_id)
