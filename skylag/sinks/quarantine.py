"""Quarantine invalid records with a rejection reason instead of dropping them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class QuarantineResult:
    """The accepted and quarantined records, read back from the output path."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(df: DataFrame, path: str, raw: str) -> QuarantineResult:
    """Write rows to `output=accepted`, or to `output=quarantine` if they have a `reason`.

    Both partitions are written in a single pass to avoid repeating expensive parsing. Only
    quarantined rows keep their `raw` column.
    """
    is_rejected = col("reason").isNotNull()
    routed_df = df.withColumns(
        {
            raw: when(is_rejected, col(raw)),
            "output": when(is_rejected, "quarantine").otherwise("accepted"),
        }
    )
    routed_df.write.partitionBy("output").parquet(path)
    output_df = df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return QuarantineResult(
        accepted=output_df.where(col("output") == "accepted").drop(
            "output", "reason", raw
        ),
        quarantined=output_df.where(col("output") == "quarantine").drop("output"),
    )
