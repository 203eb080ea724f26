"""Sharded byte stream sources. Every backend returns the columns of `shard_records`."""

import functools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skylag.files import SharedPath
from skylag.functions.times import instant_to_utc_ntz, timestamp_ntz_literal
from skylag.sources.tables import get_rate_limit_options, stream_files

_SHARD_FOLDER_PREFIX = "shard_name="

# Spark puts partition columns last. Declaring `shard_name` last keeps the column order stable
# when a stream starts before any partition folder exists.
_FOLDER_SCHEMA = (
    "sequence_no bigint, arrived_at timestamp_ntz, payload binary, shard_name string"
)

# The partition folder name Spark uses for an empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ShardedStream(Protocol):
    def shards(self, spark: SparkSession) -> list[str]:
        """List the current shards without reading any records."""

    def inputs(
        self, spark: SparkSession, shards: Sequence[str], since: datetime | None = None
    ) -> list[DataFrame]:
        """Return streaming DataFrames that together cover every record exactly once.

        Each reads whole shards, assigned based on the known `shards`. Reading starts at the
        earliest record or, if `since` is given, at the latest position as of that time.
        """


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. A single input is returned unchanged."""
    if not dfs:
        raise ValueError("there is no input to unite")
    return functools.reduce(DataFrame.unionByName, dfs)


def _parse_shard_name(folder: str) -> str:
    name = folder.removeprefix(_SHARD_FOLDER_PREFIX)
    return "" if name == _HIVE_DEFAULT_PARTITION else unquote(name)


def _build_glob(folders: Sequence[str]) -> str:
    return (
        "{" + ",".join(re.sub(r"[,}]", r"\\\g<0>", folder) for folder in folders) + "}"
    )


@dataclass(frozen=True)
class ShardFolders:
    """A stream backed by Parquet files, with one `shard_name=<name>` partition folder per shard.

    Files that store `shard_name` as a data column are read as a single input. Otherwise each shard
    is a separate input; set `max_inputs` to keep the query plan small with thousands of shards.
    """

    path: str
    options: Mapping[str, str] | None = None
    max_inputs: int | None = None

    def shards(self, spark: SparkSession) -> list[str]:
        names = SharedPath(spark, self.path).names()
        return [name for name in names if name.startswith(_SHARD_FOLDER_PREFIX)]

    def inputs(
        self, spark: SparkSession, shards: Sequence[str], since: datetime | None = None
    ) -> list[DataFrame]:
        """Assign shards to inputs round-robin, so that an input lists only its own folders.

        The first input also picks up any shard created later. This lets a job keep the same
        inputs, and therefore its checkpoint, after a shard split.
        """
        num_inputs = min(len(shards), self.max_inputs or len(shards))
        shard_groups = [shards[index::num_inputs] for index in range(1, num_inputs)]
        assigned_shards = [
            _parse_shard_name(folder) for group in shard_groups for folder in group
        ]
        catch_all_df = self._records(spark, self.path, since).where(
            ~col("shard_name").isin(assigned_shards)
        )
        globs = (f"{self.path}/{_build_glob(group)}" for group in shard_groups)
        return [
            catch_all_df,
            *(self._records(spark, path, since, basePath=self.path) for path in globs),
        ]

    def _records(
        self, spark: SparkSession, path: str, since: datetime | None, **options: str
    ) -> DataFrame:
        options |= (
            get_rate_limit_options(spark) if self.options is None else self.options
        )
        records_df = stream_files(spark, path, _FOLDER_SCHEMA, options)
        if since is not None:
            records_df = records_df.where(
                col("arrived_at") >= timestamp_ntz_literal(since)
            )
        return records_df.fillna({"shard_name": ""})


def _substitute_placeholders(
    options: Mapping[str, str], **values: str
) -> dict[str, str]:
    """Fill `{name}` placeholders from `values`, leaving other braces, such as JSON, unchanged."""
    return {
        option: re.sub(
            r"\{(\w+)\}", lambda match: values.get(match[1], match[0]), str(template)
        )
        for option, template in options.items()
    }


@dataclass(frozen=True)
class ShardConnector:
    """A stream read through any installed Spark connector, such as a Kinesis connector.

    `columns` maps `sequence_no`, `shard_name`, `arrived_at` (an instant) and `payload` to SQL
    expressions over the connector's rows. Sequence numbers stay strings because they can overflow
    integer types. The connector discovers and unions the shards, so there is a single input.

    `start` holds the extra connector options for the `earliest` and `latest` starting positions.
    In the latter, `{since}` is replaced with the time the job first started.
    """

    format: str
    columns: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)
    start: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def shards(self, spark: SparkSession) -> list[str]:
        return []

    def inputs(
        self, spark: SparkSession, shards: Sequence[str], since: datetime | None = None
    ) -> list[DataFrame]:
        position, timestamp = (
            ("latest", f"{since.isoformat()}Z") if since else ("earliest", "")
        )
        if position not in self.start:
            raise ValueError(f"the connector's settings lack start.{position}")
        options = {
            **self.options,
            **_substitute_placeholders(self.start[position], since=timestamp),
        }
        records_df = spark.readStream.load(format=self.format, **options).select(
            expr(self.columns["sequence_no"]).cast("string").alias("sequence_no"),
            expr(self.columns["shard_name"]).cast("string").alias("shard_name"),
            instant_to_utc_ntz(expr(self.columns["arrived_at"])).alias("arrived_at"),
            expr(self.columns["payload"]).cast("binary").alias("payload"),
        )
        return [records_df]


def open_stream(
    stream: str, location: str, connector: ShardConnector | None
) -> ShardedStream:
    """Open a stream through `connector` if given, otherwise from the folder `<location>/<stream>`.

    The connector's options may use the `{stream}` and `{location}` placeholders.
    """
    if connector is None:
        return ShardFolders(f"{location}/{stream}")
    return replace(
        connector,
        options=_substitute_placeholders(
            connector.options, stream=stream, location=location
        ),
    )
