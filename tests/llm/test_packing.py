import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import shiftright, spark_partition_id

from skylag.llm.corpus import read_corpus
from skylag.llm.packing import Packer, best_fit_decreasing
from skylag.llm.queries import packed_documents
from tests.compare import collect_sorted_rows
from tests.llm.made_up import BYTE_BPE, documents, make_edge_case_rows, generate_text
from tests.llm.test_token_counts import library_encoder


def compute_expected_chunks(rows, window):
    for doc_id, text in rows:
        ids = np.array([*library_encoder(BYTE_BPE)(text or ""), 1], "<u4")
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window].tobytes()


def validate_and_measure_sequences(chunks_df, window):
    """Yield each sequence's token count after checking that it is contiguous and correctly padded."""
    layout = collect_sorted_rows(
        chunks_df, "sequence_id", "offset", "length", "padding"
    )
    for _, group in itertools.groupby(layout, key=lambda row: row[0]):
        _, offsets, lengths, paddings = zip(*group, strict=True)
        *starts, num_tokens = itertools.accumulate(lengths, initial=0)
        assert list(offsets) == starts and num_tokens <= window
        assert set(paddings) == {
            0 if num_tokens.bit_count() == 1 else window - num_tokens
        }
        yield num_tokens


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 70), st.lists(st.integers(0, 1000)))
def test_best_fit_decreasing_matches_linear_search(capacity, raw_lengths):
    lengths = np.array(
        [raw_length % capacity + 1 for raw_length in raw_lengths], np.int64
    )
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    free_space = {}
    for chunk in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            space
            for space in (*free_space.values(), capacity)
            if space >= lengths[chunk]
        )
        assert (
            free_space.get(bin_ids[chunk], capacity)
            == best_fit
            == capacity - offsets[chunk]
        )
        free_space[bin_ids[chunk]] = best_fit - lengths[chunk]


def test_sample_documents_are_packed_losslessly_with_little_padding(spark, sample_dir):
    chunks_df = packed_documents(spark, sample_dir)
    texts = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        chunks_df, "doc_id", "start", "doc_tokens", "ids_crc32"
    ) == [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_chunks(texts, 2048)
    ]
    assert np.mean(list(validate_and_measure_sequences(chunks_df, 2048))) > 0.99 * 2048


def test_packs_edge_case_and_heavily_duplicated_rows(spark):
    rows = [*make_edge_case_rows(), *[(500, generate_text(5, 1000))] * 1500]
    packer = Packer(BYTE_BPE, end_id=1, window=1000, pool_bytes=1 << 20)
    chunks_df = packer.pieces(documents(spark, rows)).cache()
    actual = collect_sorted_rows(chunks_df, "doc_id", "start", "doc_tokens", "ids")
    assert Counter(actual) == Counter(compute_expected_chunks(rows, 1000))
    assert sum(validate_and_measure_sequences(chunks_df, 1000)) == sum(
        len(row[3]) // 4 for row in actual
    )
    chunks_df.unpersist()


@pytest.mark.parametrize("flood", [(7, generate_text(7, 30)), (None, None)])
def test_duplicate_rows_are_balanced_across_tasks_regardless_of_partitioning(
    spark, flood
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 60)) for doc_id in range(10, 410)
    ] + [flood] * 1001
    packer = Packer(BYTE_BPE, end_id=1, window=256, pool_bytes=20_000)
    docs_df = documents(spark, rows)
    actual = collect_sorted_rows(
        packer.pieces(docs_df).withColumn("task", spark_partition_id())
    )
    counts_by_task = Counter(row[-1] for row in actual if row[0] == flood[0])
    assert (
        counts_by_task.total() == 1001
        and max(counts_by_task.values()) - min(counts_by_task.values()) <= 1
    )
    assert len(counts_by_task) == len({row[-1] for row in actual}) > 4
    assert collect_sorted_rows(packer.pieces(docs_df.repartition(3))) == [
        row[:-1] for row in actual
    ]


def test_task_packs_multiple_pools_when_pools_outnumber_tasks(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(3000)]
    pool_bytes = sum(len(text) for _, text in rows) // (
        12 * spark.sparkContext.defaultParallelism
    )
    chunks_df = Packer(BYTE_BPE, end_id=1, window=64, pool_bytes=pool_bytes).pieces(
        documents(spark, rows)
    )
    chunks_df = chunks_df.withColumn("task", spark_partition_id()).cache()
    pool_tasks = collect_sorted_rows(
        chunks_df.select(shiftright("sequence_id", 32), "task").distinct()
    )
    tasks = [task for _, task in pool_tasks]
    assert tasks == sorted(tasks) and len(dict(pool_tasks)) == len(pool_tasks) > len(
        set(tasks)
    )
    actual = collect_sorted_rows(chunks_df, "doc_id", "start", "doc_tokens", "ids")
    assert actual == list(compute_expected_chunks(rows, 64))
    assert all(validate_and_measure_sequences(chunks_df, 64))
    chunks_df.unpersist()


def test_sequences_match_concatenated_chunks_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)]
    )
    packer = Packer(BYTE_BPE, end_id=1, window=64, id_type="<u2", pool_bytes=10_000)
    chunks = collect_sorted_rows(
        packer.pieces(docs_df), "sequence_id", "offset", "ids", "doc_id"
    )
    expected = []
    for sequence_id, group in itertools.groupby(chunks, key=lambda row: row[0]):
        _, _, ids, doc_ids = zip(*group, strict=True)
        expected.append((sequence_id, b"".join(ids), list(doc_ids)))
    sequences_df = packer.sequences(docs_df.repartition(5))
    assert (
        collect_sorted_rows(sequences_df, "sequence_id", "ids", "doc_ids") == expected
    )


def test_handles_empty_input_and_rejects_too_narrow_id_type(spark):
    assert Packer(BYTE_BPE, end_id=1).pieces(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="50256"):
        Packer(BYTE_BPE, end_id=1, id_type="u1").pieces(documents(spark, []))
