import functools
import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skylag.llm.corpus import read_corpus
from skylag.llm.queries import document_token_counts
from skylag.llm.token_counts import count_tokens
from skylag.llm.vocabularies import load_vocabulary, resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.made_up import BYTE_BPE, PIECE_MODEL, documents, make_edge_case_rows

FRAGMENTS = [*" \n\r\t'.,;(|<>_-1aé▁\u00a0\u2003\u2029\x85\x01", "  ", "the", "'s"]
FRAGMENTS += ["<|endoftext|>"]


@functools.cache
def library_encoder(path: str):
    if path == PIECE_MODEL:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTE_BPE, PIECE_MODEL])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_pretokenization_preserves_token_ids(path, texts):
    ids, offsets = load_vocabulary(path).encode(
        pa.array([text.encode() for text in texts])
    )
    actual = [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]
    assert actual == list(map(library_encoder(path), texts))


def test_rejects_tokenizer_without_safe_pretokenization():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_document_token_counts_match_sentencepiece(spark, sample_dir):
    texts = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    counts = [len(library_encoder(PIECE_MODEL)(text)) for _, text in texts]
    assert max(counts) > 4096
    assert collect_sorted_rows(document_token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(texts, counts, strict=True)
    ]


@pytest.mark.parametrize(("path", "max_common"), [(PIECE_MODEL, 0), (BYTE_BPE, 50)])
def test_edge_case_token_counts_are_independent_of_max_common(spark, path, max_common):
    result_df = count_tokens(
        documents(spark, make_edge_case_rows()), path, max_common=max_common
    )
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(library_encoder(path)(text)))
        for doc_id, text in texts
    ]
    assert sorted(collect_sorted_rows(result_df), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert collect_sorted_rows(count_tokens(documents(spark, rows), PIECE_MODEL)) == [
        (1, 0, 0)
    ] * len(rows)
