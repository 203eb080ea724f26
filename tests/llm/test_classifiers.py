import dataclasses
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from skylag.llm import language
from skylag.llm.corpus import is_held_out, read_corpus, select_texts
from skylag.llm.language import fit_language_model
from skylag.llm.quality import fit_quality_model
from skylag.llm.queries import document_languages, document_quality
from skylag.llm.samples import sample_labelled_texts
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, create_df, make_edge_case_rows, generate_text

OTHER_SYLLABLES = "zé qui wö gry shä ix"


@pytest.fixture(scope="module")
def mislabelled_dir(spark, sample_dir, tmp_path_factory):
    """A repartitioned copy of the sample data with incorrect labels on held-out documents."""
    folder = tmp_path_factory.mktemp("mislabelled")
    for table, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ):
        corrupted_label = when(is_held_out(), wrong_label).otherwise(col(column))
        df = read_corpus(spark, sample_dir, table).withColumn(column, corrupted_label)
        df.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def two_kinds(spark):
    rows = [(doc_id, generate_text(doc_id, 40), "aa", 1) for doc_id in range(30)]
    rows += [
        (doc_id, generate_text(doc_id, 40, OTHER_SYLLABLES), "bb", 0)
        for doc_id in range(30, 60)
    ]
    rows += [
        (60, None, "cc", None),
        (61, "123", "cc", 7),
        (None, "x", "dd", 1),
        rows[0],
    ]
    rows += [(62, "x", None, None)]
    return create_df(spark, rows, "doc_id long, text string, lang string, quality int")


def test_quality_model_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, mislabelled_dir
):
    predictions = collect_sorted_rows(document_quality(spark, sample_dir))
    labels = dict(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    assert len(predictions) == 1000
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label in (0, 1):
        correct = [
            row[3] == label
            for row in predictions
            if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(correct) >= 0.9
    assert collect_sorted_rows(document_quality(spark, mislabelled_dir)) == predictions


def test_language_model_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, mislabelled_dir
):
    predictions = collect_sorted_rows(document_languages(spark, mislabelled_dir))
    labels = dict(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    assert len(predictions) == 1000 and all(0 <= row[3] <= 1 for row in predictions)
    assert np.mean([row[2] == labels[row[0]] for row in predictions if row[1]]) >= 0.98


def test_quality_model_handles_edge_cases_and_scores_full_text(spark, two_kinds):
    model = fit_quality_model(two_kinds, two_kinds)
    assert model.examples == 60
    low_quality_text = (
        f"{generate_text(1, 2000)} {generate_text(2, 80_000, OTHER_SYLLABLES)}"
    )
    rows = [*make_edge_case_rows(), (200, low_quality_text)]
    predictions = collect_sorted_rows(
        documents(spark, rows).select("text", model.score())
    )
    scores = dict(predictions)
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for _, score in predictions
    )
    assert scores[None] == scores[""]
    assert scores[low_quality_text] < 0.1 and scores[generate_text(0, 60_000)] > 0.9


def test_language_model_handles_edge_cases_and_scores_full_text(spark, two_kinds):
    model = fit_language_model(two_kinds)
    assert model.languages == ["aa", "bb"]
    mixed_text = f"{generate_text(1, 2000)} {generate_text(2, 8000, OTHER_SYLLABLES)}"
    rows = [*make_edge_case_rows(), (200, mixed_text), (201, "12 + 3 = 15 🙂")]
    predictions = dict(
        collect_sorted_rows(documents(spark, rows).select("text", model.identify()))
    )
    assert {predictions[text] for text in (None, "", " ", "12 + 3 = 15 🙂")} == {
        ("und", 0.0)
    }
    assert predictions["a"].lang_pred in model.languages
    assert (
        predictions[mixed_text].lang_pred == "bb"
        and 0.7 < predictions[mixed_text].score < 0.95
    )


def test_empty_training_set_yields_default_predictions(two_kinds):
    empty_df = two_kinds.limit(0)
    prediction_cols = [
        fit_quality_model(empty_df, empty_df).score(),
        fit_language_model(empty_df).identify(),
    ]
    assert set(collect_sorted_rows(two_kinds.select(*prediction_cols))) == {
        (0.5, ("und", 0.0))
    }
    assert empty_df.select(*prediction_cols).count() == 0


def test_sample_respects_limits_and_retains_minority_class(spark):
    docs = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(2000)])
    texts = select_texts(docs, "doc_id", "text")
    labels = texts.select("doc_id", (col("doc_id") < 3).alias("label"))
    for max_rows, max_bytes, majority_count in ((20, 10_000, 10), (500, 150, 7)):
        sample = sample_labelled_texts(texts, labels, max_rows, max_bytes)
        assert [label for label, _ in sample] == [False] * majority_count + [True] * 3


def test_sample_deduplicates_by_doc_id(spark):
    rows = [(i % 3, f"{i:04}") for i in range(3000)]
    texts = select_texts(documents(spark, rows), "doc_id", "text")
    sample = sample_labelled_texts(
        texts, texts.select("doc_id", lit(1).alias("label")), 3000, 10_000
    )
    assert sample == [(1, b"0000"), (1, b"0001"), (1, b"0002")]


def test_duplicate_rows_do_not_reduce_sample_size(spark):
    rows = [(doc_id, str(doc_id)) for doc_id in range(10)] * 500
    texts = select_texts(documents(spark, rows), "doc_id", "text")
    sample = sample_labelled_texts(
        texts, texts.select("doc_id", lit(1).alias("label")), 10, 10_000
    )
    assert len(sample) == 10


def test_network_gradients_match_finite_differences():
    model = language.train([("aa", b"abc"), ("bb", b"xyz")], steps=5)
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(4, 128), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = dataclasses.replace(model, **{name: getattr(model, name) + delta})
        return -np.log(
            perturbed.classify(perturbed.convolve(windows))[1][range(4), labels]
        ).mean()

    for name, gradient in language.compute_gradients(model, windows, labels).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        finite_difference = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert finite_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        ), name
