from pyspark.sql.functions import col, when

import corpus_pipeline
from skylag.llm.corpus import read_corpus
from skylag.scratch import materialize_to_parquet
from tests.compare import collect_sorted_rows
from tests.llm.made_up import make_edge_case_rows, with_conflicting_columns


def collect_doc_ids(docs_df) -> set[int]:
    return {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")}


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, sample_dir):
    sample_df, labels_df = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_ids, low_quality_ids = (
        collect_doc_ids(labels_df.where(col("quality") == label)) for label in (1, 0)
    )
    original = sample_df.where(
        col("doc_id").isin(high_quality_ids) & (col("n_chars") > 3000)
    ).first()
    injected_rows = [
        (5001, original.text),
        (5002, f"{original.text} One more."),
        (5003, None),
    ]
    docs_df = with_conflicting_columns(
        sample_df.unionByName(
            spark.createDataFrame(injected_rows, "doc_id long, text string"),
            allowMissingColumns=True,
        )
    )
    input_dtypes, output_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize_to_parquet(stage(spark, docs_df, sample_dir))
        output_ids[name] = collect_doc_ids(docs_df)
        assert name == "packing" or docs_df.dtypes == input_dtypes

    assert len(output_ids["quality"] & high_quality_ids) >= 0.99 * len(high_quality_ids)
    assert len(output_ids["quality"] & low_quality_ids) <= 0.05 * len(low_quality_ids)
    assert output_ids["language"] & {5001, 5002, 5003} == {5001, 5002}
    assert len(output_ids["language"]) >= 0.99 * len(output_ids["quality"])
    assert not output_ids["near_duplicates"] & {5001, 5002}
    assert len(output_ids["near_duplicates"]) >= 0.8 * len(output_ids["language"])
    assert (
        output_ids["packing"]
        == output_ids["near_duplicates"]
        <= output_ids["language"]
        <= output_ids["quality"]
    )


def test_language_stage_filters_edge_case_rows_by_text(spark, sample_dir):
    docs_df = spark.createDataFrame(make_edge_case_rows(), "doc_id long, text string")
    docs_df = docs_df.withColumn("lang", when(col("doc_id") < 100, "en"))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
    rows_with_letters = [
        row
        for row in collect_sorted_rows(docs_df)
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert collect_sorted_rows(filtered_df) == rows_with_letters


def test_empty_tables_produce_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
