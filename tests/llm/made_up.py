"""Synthetic texts and tables for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skylag.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from skylag.llm.vocabularies import resolve_tokenizer_path
from skylag.scratch import BROADCAST_LIMIT_SETTING

BYTE_BPE = resolve_tokenizer_path(BYTE_TOKENIZER)
PIECE_MODEL = resolve_tokenizer_path(PIECE_TOKENIZER)

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket canonical_url circle component_id copies count fingerprint first_key given_id "
    "home host kept key key_hash kind listed lot n_tokens node part path pool position rank row "
    "rule salt score shift tile uses vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces   and\ttabs \r\n\r\n lines \n",
    "It's they'll 'quoted' don't. 12.5% of 1,000; x=y+z",
    "<|endoftext|> inside  <|endoftext|>a<s> b</s><unk> <0x41>",
    "é è ß à\u00a0 b\u2029 \n\u3000  c\u0085 \nd\x1c \x00 e\ufffd",
    "▁ marks ▁▁as▁ text ▁",
    "日本語のテキスト、空白なし。🙂🙂 ﬁ Ａ e\u0301",
    "x" * 3000,
    " " * 100 + "\n" * 50,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi ten sul ra vo ne pit lu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(2)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)]))
    return [*rows, (100, "said twice"), (100, "said twice"), (None, "no id here")]


def run_corpus_sql(sql: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as conn:
        path = Path(data_dir, f"{table}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
