"""Assign consecutive row numbers without moving all rows to a single partition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from skylag.llm.tasks import lengths_to_offsets
from skylag.scratch import materialize_to_parquet

# `monotonically_increasing_id` stores the partition id above this many bits of row number.
_ROW_BITS = 33


def with_positions(df: DataFrame, **options: str) -> tuple[DataFrame, int]:
    """Materialize `df` with a zero-based `position` in its current order; return it and its count.

    One count per partition is collected to compute broadcast offsets. Each row's partition id and
    local row number are persisted, so positions are stable across task retries. `options` are
    passed to the Parquet writer.
    """
    table = materialize_to_parquet(
        df.withColumn("position", monotonically_increasing_id()), **options
    )
    with_partition_id = table.withColumn("part", shiftright("position", _ROW_BITS))
    partition_sizes = with_partition_id.groupBy("part").count().collect()
    partition_ids, counts = np.array(sorted(partition_sizes), np.int64).reshape(-1, 2).T
    offsets = pa.table(
        {
            "part": partition_ids,
            "shift": lengths_to_offsets(counts)[:-1] - (partition_ids << _ROW_BITS),
        }
    )
    with_offsets = with_partition_id.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "part"
    )
    position = col("position") + col("shift")
    return with_offsets.withColumn("position", position).select(*table.columns), int(
        counts.sum()
    )
