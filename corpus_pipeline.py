"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the input tables. All but the last
return a subset of the rows of `docs`, with values and schema unchanged. Texts are never truncated,
and empty input produces empty output.
"""

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from skylag.llm.corpus import is_held_out, read_corpus
from skylag.llm.language import fit_language_model
from skylag.llm.near_copies import drop_near_duplicates
from skylag.llm.quality import MIN_QUALITY
from skylag.llm.queries import create_default_packer, fit_corpus_quality_model
from skylag.scratch import materialize_to_parquet, temporary_scratch
from skylag.session import build_session

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5

log = logging.getLogger("skylag.corpus_pipeline")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the stored quality labels.

    Scores depend only on the text, so duplicate rows get the same result. Null is scored as an
    empty string. If there are no training labels, all documents are kept.
    """
    model = fit_corpus_quality_model(spark, sf_dir)
    if not model.examples:
        log.warning(
            "no document has a quality label, so none is dropped for its quality"
        )
        return docs
    return docs.where(model.score() >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column.

    Scores depend only on the text, so duplicate rows get the same result and a null `lang` does
    not exclude a row. Texts that are null or contain no letters are dropped. If no language can be
    learned, all documents are kept.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        log.warning("no document has a language, so none is dropped for its language")
        return docs
    return docs.where(model.identify()["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each cluster's smallest id.

    Duplicate rows are kept once. Documents with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per piece with its token ids.

    A null or empty text produces only the end-of-document token.
    """
    return create_default_packer().pieces(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
