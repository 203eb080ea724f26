"""Queries that run the operators on the corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skylag.llm.corpus import is_held_out, read_corpus
from skylag.llm.grid_join import find_near_duplicate_vectors
from skylag.llm.language import fit_language_model
from skylag.llm.near_copies import near_duplicates
from skylag.llm.neighbours import OneBitIndex
from skylag.llm.odd_sketch import SimilarityConfig
from skylag.llm.packing import Packer
from skylag.llm.quality import MIN_QUALITY, QualityModel, fit_quality_model
from skylag.llm.segmentations import sample_segmentations
from skylag.llm.token_counts import count_tokens
from skylag.llm.training_order import write_training_shards
from skylag.llm.vocabularies import resolve_tokenizer_path
from skylag.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 4096


def create_default_packer(id_type: str = "<u4") -> Packer:
    """Create a packer for 2048-token sequences using the byte-level tokenizer."""
    return Packer(
        resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT, id_type=id_type
    )


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the corpus documents, excluding held-out labels."""
    train_labels = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_corpus(spark, data_dir, "documents"), train_labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag those held out from training."""
    score = fit_corpus_quality_model(spark, data_dir).score()
    return (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, and list each piece with a checksum of its token ids."""
    pieces = create_default_packer().pieces(read_corpus(spark, data_dir, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct tokenizations of every document, one per epoch, and decode each one."""
    documents = read_corpus(spark, data_dir, "documents")
    return sample_segmentations(documents, resolve_tokenizer_path(PIECE_TOKENIZER))


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled shards, and list each slot with a checksum of its bytes."""
    packer = create_default_packer("<u2")
    shards = write_training_shards(
        packer.sequences(read_corpus(spark, data_dir, "documents")),
        output_dir or new_scratch_path(spark, "shards"),
        key="epoch 1",
        window=packer.window,
        id_type=packer.id_type,
    )
    checksums = shards.scan(spark).select("slot", crc32("ids").alias("stored_crc32"))
    return shards.index(spark).join(checksums.hint("merge"), "slot")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, and flag those held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    prediction = fit_language_model(documents.where(~is_held_out())).identify()
    classified = documents.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return classified.select("doc_id", "held_out", "found.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those exceeding the context length."""
    documents = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(PIECE_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that have the same label and a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), 0.98, within="label"
    )
