"""Read and parse export files, which hold one flight per line as twelve comma-separated fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, replace, size, trim, url_decode, when

from skylag.functions.delimited import (
    split_csv_fields,
    unquote_csv_field,
    split_plain_fields,
)
from skylag.operators.fields import select_evaluated_once
from skylag.schema import FIELDS, WIRE_NAMES

_HEADER_PREFIX = WIRE_NAMES[FIELDS[0]]


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the text files at `path` into one row per line, with `file_name` and `line_text`.

    A multi-part export takes its name from its `file_name=<name>` partition folder. If
    `line_sep` is not set, lines end at LF, CR or CRLF.
    """
    text_df = spark.read.text(path, lineSep=line_sep)
    if "file_name" in text_df.columns:
        # An explicit schema avoids partition type inference, so a name like 007 keeps its zeros.
        parts_df = spark.read.schema("line_text string, file_name string").text(
            path, lineSep=line_sep
        )
        return parts_df.fillna("").select("file_name", "line_text")
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return text_df.select(file_name.alias("file_name"), col("value").alias("line_text"))


def _get_incomplete_reason(line: Column, fields: Column) -> Column:
    return when(trim(line) == "", "blank").when(size(fields) < len(FIELDS), "short")


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split lines on commas into twelve raw fields, setting `reason` if any are missing."""
    line, fields = col("line_text"), col("fields")
    return select_evaluated_once(
        lines_df, lines_df.columns, fields=split_plain_fields(line, len(FIELDS))
    ).select(
        *lines_df.columns,
        _get_incomplete_reason(line, fields).alias("reason"),
        *(get(fields, index).alias(name) for index, name in enumerate(FIELDS)),
    )


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines as CSV into twelve fields, setting `reason` for malformed lines.

    Header lines are dropped wherever they appear, and empty fields become null. Spark's CSV reader
    is not used because it tolerates malformed quoting, which would let misaligned fields through.
    """
    line, fields = col("line_text"), col("fields")
    reason = when(fields.isNull(), "bad_quoting").otherwise(
        _get_incomplete_reason(line, fields)
    )
    values = [unquote_csv_field(get(fields, index)) for index in range(len(FIELDS))]
    return (
        select_evaluated_once(lines_df, lines_df.columns, fields=split_csv_fields(line))
        .withColumn("reason", reason)
        .where(col("reason").isNotNull() | ~values[0].eqNullSafe(_HEADER_PREFIX))
        .select(*lines_df.columns, "reason", *map(Column.alias, values, FIELDS))
    )
