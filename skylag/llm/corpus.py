"""Corpus table reader and input column expressions shared by the operators.

Every operator first selects only the columns it needs, so other input columns cannot collide with
its internal column names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from skylag.sources.tables import get_table_path

# Documents are assigned to folds by id, and one fold is held out from model training.
NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def to_utf8_bytes(text_col: str) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit(""))).cast(
        "binary"
    )


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select an integer `doc_id` and a `text` column encoded with `to_utf8_bytes`."""
    doc_id = col(id_col).cast("bigint")
    return docs.select(doc_id.alias("doc_id"), to_utf8_bytes(text_col).alias("text"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate matching documents held out from training for model evaluation."""
    return (crc32(col(id_col).cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)
