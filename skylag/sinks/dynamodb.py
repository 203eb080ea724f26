"""Mirror key-value stores to Amazon DynamoDB. Requires `boto3` on the executors."""

import itertools
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col


@dataclass(frozen=True)
class DynamoTableConfig:
    """A store's DynamoDB table name and the names of its key and value attributes."""

    name: str
    key: str = "item_key"
    value: str = "item_value"


def encode_dynamo_key(item_key: str) -> str:
    """Append a backslash to empty or backslash-only keys, because DynamoDB rejects empty keys."""
    return item_key if item_key.strip("\\") else f"{item_key}\\"


def _connect(**options: str) -> Any:
    try:
        import boto3
    except ImportError as error:
        raise RuntimeError(
            "mirroring to DynamoDB needs boto3 on every executor"
        ) from error
    return boto3.resource("dynamodb", **options)


@dataclass(frozen=True)
class DynamoMirror:
    """Batch-writes changed items to DynamoDB from the executors, using one client per task.

    Only the stores listed in `tables` are mirrored. `options`, such as `region_name`, are passed
    to `connect`. Puts and deletes are idempotent, so task retries are safe.
    """

    tables: Mapping[str, DynamoTableConfig]
    options: Mapping[str, str] = field(default_factory=dict)
    connect: Callable[..., Any] = _connect

    def __call__(self, changes: DataFrame) -> None:
        mirrored_df = changes.where(col("store_name").isin(list(self.tables)))
        mirrored_df.sortWithinPartitions("store_name").foreachPartition(self._send)

    def _send(self, changes: Iterable[Row]) -> None:
        dynamodb = None
        for store_name, items in itertools.groupby(
            changes, key=lambda item: item.store_name
        ):
            dynamodb = dynamodb or self.connect(**self.options)
            table_config = self.tables[store_name]
            with dynamodb.Table(table_config.name).batch_writer() as writer:
                for item in items:
                    key = {table_config.key: encode_dynamo_key(item.item_key)}
                    if item.is_deleted:
                        writer.delete_item(Key=key)
                    else:
                        writer.put_item(
                            Item={**key, table_config.value: item.item_value}
                        )
