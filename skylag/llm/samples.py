"""Size-bounded stratified sampling of labelled texts for training the classifiers."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from skylag.scratch import materialize

MAX_LABELS = 1000

_HASH_BUCKETS = 1 << 40


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[Any, bytes]]:
    """Sample up to `max_rows` untruncated `(label, text)` pairs totalling at most `max_bytes`.

    `texts` has `doc_id` and `text`; `labels` has `doc_id` and `label`, and its rows with a null
    are ignored. Both limits are split evenly across labels, so rare labels stay represented.
    Rows are sampled by a hash of their id, so the result is independent of table layout. If an id
    has several texts, the minimum is used. Only the sampled ids are broadcast, and only their
    texts are shuffled.
    """
    labels = labels.dropna().withColumn(
        "lot", pmod(xxhash64("doc_id"), _HASH_BUCKETS) / _HASH_BUCKETS
    )
    id_count = approx_count_distinct("doc_id").alias("ids")
    label_counts = materialize(labels.groupBy("label").agg(id_count))
    if label_counts.row_count > MAX_LABELS:
        raise ValueError(
            f"found {label_counts.row_count} labels; a model has at most {MAX_LABELS}"
        )
    if not label_counts.row_count:
        return []
    rows_per_label = max(1, max_rows // label_counts.row_count)
    bytes_per_label = max_bytes // label_counts.row_count

    # Downsample first, so each label's window partition holds few more rows than it needs.
    sample_window = Window.partitionBy("label").orderBy("lot", "doc_id")
    sampled_ids = (
        labels.join(label_counts.lookup, "label")
        .where(col("lot") * col("ids") <= 2 * rows_per_label + 100)
        .select("label", "lot", "doc_id")
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .where(col("place") <= rows_per_label)
    )
    size_bytes = octet_length("text")
    sample = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .where(size_bytes <= bytes_per_label)
        .groupBy("label", "place")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "so_far",
            F.sum(size_bytes).over(Window.partitionBy("label").orderBy("place")),
        )
        .where(col("so_far") <= bytes_per_label)
    )
    return sorted(
        (label, bytes(text)) for label, text in sample.select("label", "text").collect()
    )
