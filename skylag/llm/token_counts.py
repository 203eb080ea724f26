"""Per-document token counts, computed without materializing token ids.

Each document is reduced to pre-token frequencies, which are joined with the piece count of each
distinct pre-token. The few common pre-tokens that make up most of any corpus are joined map-side
against a broadcast table. Only rare pre-tokens are shuffled, so no word becomes a
hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from skylag.llm.corpus import select_texts
from skylag.llm.tasks import (
    Batches,
    Columns,
    split_by_text_size,
    make_batch_udf,
    map_batches,
)
from skylag.llm.vocabularies import Pretokens, load_vocabulary
from skylag.operators.joins import salted_join
from skylag.scratch import materialize_to_parquet

# Broadcast table limits: number of pre-tokens, and bytes per pre-token.
MAX_COMMON_PRETOKENS = 400_000
_MAX_COMMON_PRETOKEN_LENGTH = 48

_TEXT_BYTES_PER_BATCH = 4 << 20


def _piece_count(tokenizer_path: str) -> Column:
    """Return a column with the number of pieces in `pretoken`."""

    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return pa.array(load_vocabulary(tokenizer_path).tokenize(pretokens)[1])

    return make_batch_udf(count_pieces, "bigint")("pretoken").alias("pieces")


def _find_common_pretokens(
    texts_df: DataFrame, tokenizer_path: str, sample_rows: int, limit: int
) -> pa.Table:
    """Return `pretoken` and `pieces` for the `limit` most frequent pre-tokens in a text sample."""

    def count_pretokens(batches: Batches) -> Iterator[Columns]:
        for batch in split_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            pretokens = load_vocabulary(tokenizer_path).pretokens(batch["text"])
            yield pretokens.distinct, np.bincount(pretokens.codes)

    fraction = min(1.0, sample_rows / max(1, texts_df.count()))
    frequent_df = (
        map_batches(
            texts_df.sample(fraction, seed=0),
            count_pretokens,
            "pretoken binary, frequency bigint",
        )
        .where(octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_LENGTH)
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .where("frequency > 1")
        .select("pretoken", "frequency", _piece_count(tokenizer_path))
    )
    return (
        materialize_to_parquet(frequent_df)
        .orderBy(desc("frequency"))
        .limit(limit)
        .drop("frequency")
        .toArrow()
    )


def _count_common_and_rare(
    pretokens: Pretokens, common: pa.Table
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's token count from common pre-tokens, and its rare pre-token frequencies."""
    num_texts = len(pretokens.bounds) - 1
    text_indices = np.repeat(np.arange(num_texts), np.diff(pretokens.bounds))
    pairs, frequency = np.unique(
        text_indices << 32 | pretokens.codes, return_counts=True
    )
    text_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    common_indices = pc.index_in(
        pretokens.distinct, common["pretoken"].cast(pretokens.distinct.type)
    )
    piece_counts = common["pieces"].take(common_indices).fill_null(0).to_numpy()[codes]
    is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)[codes]
    entries = pa.StructArray.from_arrays(
        [pretokens.distinct.take(codes[is_rare]), pa.array(frequency[is_rare])],
        ["pretoken", "frequency"],
    )
    rare_by_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices[is_rare], np.arange(num_texts + 1)), entries
    )
    return (
        np.bincount(text_indices, piece_counts * frequency, num_texts).astype(np.int64),
        rare_by_text,
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    sample_rows: int = 25_000,
    max_common: int = MAX_COMMON_PRETOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for the full text of each row.

    Counts match the tokenizer library's, excluding BOS and EOS tokens. Null text is treated as
    empty. Rows with null or duplicate ids are counted separately. Common pre-tokens are chosen
    from a sample of about `sample_rows` documents, which only affects performance.
    """
    texts_df = select_texts(docs, id_col, text_col)
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        _find_common_pretokens(texts_df, tokenizer_path, sample_rows, max_common)
    )

    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        for batch in split_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            pretokens = load_vocabulary(tokenizer_path).pretokens(batch["text"])
            sizes = pc.binary_length(batch["text"])
            yield batch["doc_id"], sizes, *_count_common_and_rare(
                pretokens, common_broadcast.value
            )

    schema = (
        "doc_id bigint, n_bytes bigint, common_tokens bigint, "
        "rare array<struct<pretoken: binary, frequency: bigint>>"
    )
    partial_counts_df = materialize_to_parquet(
        map_batches(texts_df, compute_partial_counts, schema).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    rare_df = partial_counts_df.select("row_no", inline("rare"))
    piece_counts_df = materialize_to_parquet(
        rare_df.select("pretoken").distinct().select("*", _piece_count(tokenizer_path))
    )
    rare_totals_df = (
        salted_join(rare_df, piece_counts_df, ["pretoken"])
        .groupBy("row_no")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + zeroifnull("rare_tokens")
    return partial_counts_df.join(rare_totals_df, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
