import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from skylag.llm.corpus import read_corpus
from skylag.llm.lattice import load_trie
from skylag.llm.queries import sampled_segmentations
from skylag.llm.segmentations import decode_pieces, sample_segmentations
from tests.compare import collect_sorted_rows
from tests.llm.made_up import PIECE_MODEL, documents, make_edge_case_rows, generate_text


def unpack_token_ids(ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(ids, "<u2").tolist())


def enumerate_segmentations(text: str, alpha: float) -> dict[tuple, float]:
    """Map every possible segmentation of the text to its probability."""
    trie = load_trie(PIECE_MODEL)
    piece_to_id = {
        trie.model.spellings[piece_id]: piece_id for piece_id in trie.model.ordinary
    }

    def segment(suffix: bytes):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:end]], *tail) for tail in segment(suffix[end:])
                )

    segmentations = segment(f" {text}".encode())
    weights = {
        ids: math.exp(alpha * trie.log_probs[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic SentencePiece unigram model with the given piece scores and byte fallback."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    byte_fallback_spec = encode_field(2, b"\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    return b"".join([*pieces, byte_fallback_spec, keep_whitespace_spec])


def test_unigram_segmentations_and_scores_match_sentencepiece(spark, tmp_path):
    path = tmp_path / "unigram.model"
    text = "abab baé"
    scores = {
        "▁": -2.5,
        "a": -1.5,
        "b": -1.75,
        "ab": -2.25,
        "▁a": -3,
        "ba": -4,
        "▁aba": -6,
    }
    path.write_bytes(build_unigram_model(scores))
    processor = SentencePieceProcessor(model_file=str(path))
    nbest = processor.nbest_encode_as_ids(text, 100)
    weights = {
        tuple(ids): math.exp(0.5 * sum(processor.get_score(ids))) for ids in nbest
    }
    actual = sample_segmentations(
        documents(spark, [(1, text)]), str(path), samples=100
    ).collect()
    assert 10 < len(actual) == len(weights) < 100
    assert {
        unpack_token_ids(row.ids): math.exp(row.log_prob) for row in actual
    } == pytest.approx(
        {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    )


def test_requesting_more_samples_than_exist_returns_all_segmentations(spark):
    expected = enumerate_segmentations("the cat.", 0.5)
    docs_df = documents(spark, [(1, "the cat.")])
    actual = sample_segmentations(
        docs_df, PIECE_MODEL, samples=len(expected) + 5
    ).collect()
    assert len(actual) == len(expected) > 20
    assert {
        unpack_token_ids(row.ids): math.exp(row.log_prob) for row in actual
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in actual} == {0.0}


def test_samples_without_replacement_with_unbiased_weights(spark):
    probs = enumerate_segmentations("in the", 0.15)
    num_docs = 8000
    docs_df = documents(spark, [(doc_id, "in the") for doc_id in range(num_docs)])
    freqs_by_rank = defaultdict(Counter)
    estimated_probs = Counter()
    for row in sample_segmentations(
        docs_df, PIECE_MODEL, samples=4, alpha=0.15
    ).collect():
        freqs_by_rank[row.rank][unpack_token_ids(row.ids)] += 1 / num_docs
        estimated_probs[unpack_token_ids(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_docs
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        tolerance = 4 * math.sqrt(prob / num_docs)
        assert freqs_by_rank[1][ids] == pytest.approx(prob, abs=tolerance)
        assert freqs_by_rank[2][ids] == pytest.approx(second_draw_prob, abs=tolerance)
        assert estimated_probs[ids] == pytest.approx(prob, abs=tolerance)


def test_sample_documents_round_trip_through_sentencepiece(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    actual = sampled_segmentations(spark, sample_dir).collect()
    decode = SentencePieceProcessor(model_file=PIECE_MODEL).decode
    assert {row.doc_id for row in actual} == texts.keys()
    assert all(row.round_trip for row in actual)
    assert all(
        decode(list(unpack_token_ids(row.ids))) == texts[row.doc_id] for row in actual
    )
    assert (
        len({(row.doc_id, row.ids) for row in actual}) == len(actual) > 2 * len(texts)
    )


def test_edge_case_rows_decode_to_original_text(spark):
    result_df = sample_segmentations(
        documents(spark, make_edge_case_rows()), PIECE_MODEL, samples=2
    )
    decoded_df = result_df.select(
        "doc_id", decode_pieces(col("ids"), PIECE_MODEL), "round_trip"
    )
    assert Counter(collect_sorted_rows(decoded_df)) == Counter(
        (doc_id, text or "", True)
        for doc_id, text in make_edge_case_rows()
        for _ in range(2 if text else 1)
    )


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id // 2, 50)) for doc_id in range(20)]
    )
    baseline = collect_sorted_rows(sample_segmentations(docs_df, PIECE_MODEL))
    assert (
        collect_sorted_rows(sample_segmentations(docs_df.repartition(7), PIECE_MODEL))
        == baseline
    )
    reseeded = collect_sorted_rows(sample_segmentations(docs_df, PIECE_MODEL, seed=1))
    assert len({row[2] for row in baseline + reseeded}) == 2 * len(baseline)
    assert sample_segmentations(docs_df.limit(0), PIECE_MODEL).count() == 0


def test_decodes_edge_case_token_ids(spark):
    id_lists = [[], [1, 264, 2], [264, 0], [264, 40_000], [264, 3 + 0xE2]]
    packed = [None, *(np.array(ids, "<u2").tobytes() for ids in id_lists)]
    packed.insert(3, packed[3][:-1])
    df = spark.createDataFrame(list(enumerate(packed)), "number int, ids binary")
    actual = collect_sorted_rows(
        df.select("number", decode_pieces(col("ids"), PIECE_MODEL))
    )
    assert [text for _, text in actual] == [None, "", "a", *["a ⁇ "] * 3, "a\ufffd"]
