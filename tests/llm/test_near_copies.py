import itertools
import random

import numpy as np
import pytest

from skylag.llm.components import connected_components
from skylag.llm.near_copies import drop_near_duplicates, near_duplicates
from skylag.llm.odd_sketch import SimilarityConfig
from skylag.llm.queries import near_duplicate_documents
from skylag.llm.queries_sql import NEAR_DUPLICATE_DOCUMENTS
from skylag.session import overridden
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm.made_up import (
    NO_BROADCASTS,
    run_corpus_sql,
    documents,
    generate_text,
    find_connected_components,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def generate_near_duplicates() -> list[str]:
    """Generate a cluster straddling the threshold, an edit chain, and shared-prefix and unrelated texts."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 120), rng.randint(0, 9), rng)
        for _ in range(250)
    ]
    texts += itertools.accumulate(
        range(60),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_text(2, 120),
    )
    texts += [
        f"{generate_text(3, 80)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(10, 130)
    ]
    texts += [generate_text(seed, 50) for seed in range(200, 260)]
    rng.shuffle(texts)
    return texts


def deduplicate_brute_force(texts: list[str], width: int) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingles = [
        set(zip(*(words[offset:] for offset in range(width)), strict=False))
        for words in tokenized
    ]
    edges = (
        (a, b)
        for a, b in itertools.combinations(range(len(shingles)), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    roots = find_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize(
    ("width", "block_rows", "settings"), [(2, 16, NO_BROADCASTS), (5, 64, {})]
)
def test_components_match_brute_force_when_buckets_are_split(
    spark, width, block_rows, settings
):
    texts = generate_near_duplicates()
    with overridden(spark, settings):
        docs_df = documents(spark, enumerate(texts))
        actual = collect_sorted_rows(
            near_duplicates(docs_df, SimilarityConfig(width), block_rows=block_rows)
        )
    assert actual == deduplicate_brute_force(texts, width)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(NEAR_DUPLICATE_DOCUMENTS, sample_dir, "documents")
    assert_same_table(near_duplicate_documents(spark, sample_dir).toArrow(), expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(map(str, range(100_000)))
    cases = [
        ((None, "one"), (1, None)),
        ((1, None), (0, 1)),
        ((2, ""), (0, 2)),
        ((3, " \t\r\n\x0b\x0c"), (0, 3)),
        ((4, "One"), (1, 4)),
        ((5, "\tONE\n"), (1, 4)),
        ((5, "\tONE\n"), (1, 4)),
        ((6, "one one"), (1, 6)),
        ((7, "É"), (1, 7)),
        ((8, "é"), (1, 8)),
        ((9, "a\u00a0b\x1cc"), (1, 9)),
        ((10, "a b c d e f"), (5, 10)),
        ((11, "a b c d e"), (4, 10)),
        ((12, "a b c d"), (3, 12)),
        ((13, long_text), (99_999, 13)),
        ((14, f"{long_text} end"), (100_000, 13)),
        ((15, " ".join(map(str, range(70_000)))), (69_999, 15)),
    ]
    result_df = near_duplicates(
        documents(spark, [row for row, _ in cases]), SimilarityConfig(2)
    )
    assert collect_sorted_rows(result_df) == [
        (row[0], size, root, row[0] == root) for row, (size, root) in cases
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    text = generate_text(0, 200)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (4, None),
        (5, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 3, 4, 5)
    ]


def test_shared_doc_id_does_not_merge_components(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    rows = [
        (1, a),
        (2, b),
        (5, a),
        (5, f"{b} more"),
        (5, c),
        (5, None),
        (6, f"{c} more"),
        (7, d),
    ]
    actual = collect_sorted_rows(
        near_duplicates(documents(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [(1, 1), (2, 2), (5, 1), (5, 2), (5, 5), (5, 5), (6, 5), (7, 7)]


def test_texts_sharing_a_doc_id_are_deduplicated_independently(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    expected = [(1, a), (2, b), (5, c), (7, ""), (7, d)]
    duplicates = [
        (5, a),
        (5, f"{b} more"),
        (5, c),
        (6, f"{c} more"),
        (7, d),
        (7, d.upper()),
    ]
    actual = collect_sorted_rows(
        drop_near_duplicates(documents(spark, expected + duplicates)), "doc_id", "text"
    )
    assert [(doc_id, text.lower()) for doc_id, text in actual] == expected


def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)

    def is_candidate_pair(overlap: int) -> bool:
        union = rng.integers(1 << 63, size=200, dtype=np.uint64)
        hash_sets = union[: 100 + overlap // 2], union[100 - overlap // 2 :]
        sketches = (
            np.frombuffer(config.sketch(hashes), np.uint64) for hashes in hash_sets
        )
        return (
            config.may_link(*sketches)
            and np.equal(*map(config.band_keys, hash_sets)).any()
        )

    assert all(is_candidate_pair(160) for _ in range(2000))
    assert not any(is_candidate_pair(100) for _ in range(200))


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(100, 400))]
    components = connected_components(
        spark.createDataFrame([*edges, (7000, 7000), (None, 1)])
    )
    roots = find_connected_components({*chain, 999, *range(100, 400)}, edges)
    assert dict(collect_sorted_rows(components.rows)) == {
        node: root for node, root in roots.items() if node != root
    }
