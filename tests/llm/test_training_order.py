import zlib

import numpy as np
import pytest

from skylag.llm.corpus import read_corpus
from skylag.llm.queries import training_shards
from skylag.llm.training_order import (
    Shards,
    to_arrow_uri,
    permute,
    write_training_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import BYTE_BPE, create_df
from tests.llm.test_token_counts import library_encoder

SCHEMA = "number int, ids binary, slot string"


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_fills_every_slot(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_uncorrelated_and_deterministic_per_key():
    positions = np.arange(20_000)
    slots_a, slots_b = (permute(positions, len(positions), key) for key in ("a", "b"))
    assert np.array_equal(
        permute(positions[77:99], len(positions), "a"), slots_a[77:99]
    )
    for other in (positions, slots_b, np.roll(slots_a, 1)):
        assert abs(np.corrcoef(slots_a, other)[0, 1]) < 0.03


def test_shards_store_rows_in_slot_order_and_resume_from_any_slot(spark, tmp_path):
    id_lists = [list(range(i, i + i % 5)) for i in range(100)] + [[7], [7], None]
    packed = [
        np.array(ids, "<u2").tobytes() if ids is not None else None for ids in id_lists
    ]
    df = create_df(spark, [(i, ids, "x") for i, ids in enumerate(packed)], SCHEMA)
    output_dir = str(tmp_path / "shards")
    write_training_shards(df, output_dir, "k", window=4, pad_id=999, per_shard=10)

    shards = Shards.open(output_dir)
    slots = permute(np.arange(103), 103, "k").tolist()
    expected = [((id_lists[i] or []) + [999] * 4)[:4] for i in np.argsort(slots)]
    files = sorted((tmp_path / "shards").glob("shard-*"))
    assert [file.stat().st_size for file in files] == [80] * 10 + [24]
    assert (
        b"".join(file.read_bytes() for file in files)
        == np.array(expected, "<u2").tobytes()
    )
    for start in (0, 9, 10, 57, 102):
        assert np.concatenate(list(shards.read(start))).tolist() == expected[start:]
    assert collect_sorted_rows(
        shards.index(spark), "number", "slot", "shard", "byte_offset", "n_tokens"
    ) == [
        (i, slot, slot // 10, slot % 10 * 8, len(id_lists[i] or []))
        for i, slot in enumerate(slots)
    ]
    with pytest.raises(FileExistsError):
        write_training_shards(df, output_dir, "k")


def test_documents_can_be_reconstructed_from_shards(spark, sample_dir, tmp_path):
    index = training_shards(spark, sample_dir, str(tmp_path)).collect()
    sequences = np.concatenate(list(Shards.open(str(tmp_path)).read()))
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    chunks = []
    for row in index:
        assert row.stored_crc32 == zlib.crc32(sequences[row.slot])
        chunk_tokens = np.split(sequences[row.slot], np.cumsum(row.lengths))[:-1]
        chunks += zip(row.doc_ids, row.starts, map(list, chunk_tokens), strict=True)
    reconstructed = {}
    for doc_id, _, ids in sorted(chunks):
        reconstructed.setdefault(doc_id, []).extend(ids)
    texts = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert reconstructed == {
        doc_id: [*library_encoder(BYTE_BPE)(text), 1] for doc_id, text in texts
    }


@pytest.mark.parametrize("name", ["epoch 1", "année#2", "50%25"])
def test_output_path_supports_unescaped_special_characters(spark, tmp_path, name):
    df = create_df(spark, [(1, np.array([5, 6], "<u2").tobytes(), "")], SCHEMA)
    shards = write_training_shards(df, str(tmp_path / name), "k", window=2)
    assert [file.parent.name for file in tmp_path.glob("*/shard-*")] == [name]
    for output_dir in (shards.folder, str(tmp_path / name)):
        assert [ids.tolist() for ids in Shards.open(output_dir).read()] == [[[5, 6]]]


def test_converts_remote_paths_to_arrow_uris():
    assert to_arrow_uri("s3a://bucket/epoch 1") == "s3://bucket/epoch%201"
    assert to_arrow_uri("hdfs://host:8020/shards") == "hdfs://host:8020/shards"


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_training_shards(create_df(spark, [], SCHEMA), str(tmp_path), "k")
    assert list(Shards.open(str(tmp_path)).read()) == []
    assert shards.index(spark).count() == shards.scan(spark).count() == 0


def test_oversized_sequence_raises_instead_of_truncating(spark, tmp_path):
    df = create_df(spark, [(1, bytes(6), "")], SCHEMA)
    with pytest.raises(Exception, match="at most 2 ids"):
        write_training_shards(df, str(tmp_path), "k", window=2)
