"""Surrogate keys that distinguish rows with duplicate ids during clustering.

Clustering treats each id as a graph node. Rows sharing an id would merge unrelated components and
skew one task, so they get surrogate keys. If all ids are unique, they are used as the keys.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, xxhash64

from skylag.operators.joins import lookup_join
from skylag.scratch import Materialized, compact_partitions, materialize


@dataclass(frozen=True)
class RowKeys:
    """Tracks the duplicate values in the integer id column `name`."""

    name: str
    reused: Materialized

    @classmethod
    def of(cls, df: DataFrame, id_col: str) -> Self:
        """Find duplicate ids, scanning only `id_col`."""
        counts = (
            df.select(id_col).dropna().groupBy(id_col).agg(count("*").alias("uses"))
        )
        return cls(id_col, materialize(compact_partitions(counts.where("uses > 1"))))

    def keyed(self, df: DataFrame, content_col: str) -> DataFrame:
        """Copy ids to `given_id`, and replace duplicate ids with a hash of id and `content_col`."""
        df = df.withColumn("given_id", col(self.name))
        if not self.reused.row_count:
            return df
        surrogate_key = when(col("uses").isNotNull(), xxhash64(self.name, content_col))
        with_counts = lookup_join(df, self.reused, [self.name], "left")
        return with_counts.withColumn(
            self.name, coalesce(surrogate_key, self.name)
        ).drop("uses")

    def named(self, components: DataFrame) -> DataFrame:
        """Remap `component_id` from each component's minimum key to its minimum original id.

        `first_key` is the key of one row with that id, and is constant within a component.
        """
        if not self.reused.row_count:
            return components.withColumn("first_key", col("component_id"))
        min_row = F.min(struct("given_id", self.name))
        representatives = components.groupBy("component_id").agg(
            min_row["given_id"].alias("first_id"), min_row[self.name].alias("first_key")
        )
        id_mapping = materialize(
            compact_partitions(representatives.where("first_id != component_id"))
        )
        return (
            lookup_join(components, id_mapping, ["component_id"], "left")
            .withColumn("first_key", coalesce("first_key", "component_id"))
            .withColumn("component_id", coalesce("first_id", "component_id"))
            .drop("first_id")
        )
