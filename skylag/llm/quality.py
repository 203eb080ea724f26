"""A quality classifier using averaged embeddings of hashed words and character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skylag.llm.corpus import to_utf8_bytes, select_texts
from skylag.llm.samples import sample_labelled_texts
from skylag.llm.tasks import make_batch_udf

# Minimum score for a text to be classified as high quality.
MIN_QUALITY = 0.7

BUCKET_BITS = 18
DIMENSIONS = 16
LONGEST_NGRAM = 4

_CHARACTERS_PER_BATCH = 1 << 18
_BYTES_PER_STEP = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Sentinel that replaces any word equal to the previous one. Averaged embeddings cannot otherwise
# capture repetition.
_REPEATED_WORD_HASH = zlib.crc32(b"<same word again>")


def features(text: str) -> np.ndarray:
    """Return the hash bucket of every word and character n-gram. Even empty text yields one."""
    code_points = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), "<u4")
    word_hashes = np.fromiter(map(zlib.crc32, text.encode().split()), np.uint32)
    word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD_HASH
    hashes = [word_hashes]
    ngram_hashes = code_points * _HASH_MULTIPLIER
    for shift in range(1, LONGEST_NGRAM):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[shift:]) * _HASH_MULTIPLIER
        hashes.append(ngram_hashes)
    return np.concatenate(hashes) >> (32 - BUCKET_BITS)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. The linear output layer is folded into the embeddings.

    `logits` has a row per bucket and a column per label. `examples` is the training set size.
    """

    logits: np.ndarray
    bias: np.ndarray
    examples: int

    def probability(self, text: str) -> float:
        """Return the probability of label 1, scoring the full text in chunks to bound memory."""
        logit_sum, num_features = np.zeros(2), 0
        for start in range(0, max(len(text), 1), _CHARACTERS_PER_BATCH):
            buckets = features(text[start : start + _CHARACTERS_PER_BATCH])
            logit_sum += np.ones(len(buckets)) @ self.logits.take(buckets, axis=0)
            num_features += len(buckets)
        return softmax(logit_sum / num_features + self.bias)[1]

    def score(self, text_col: str = "text") -> Column:
        """Apply `probability` to a text column. Nulls are scored as empty text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self.probability(text.as_py().decode()) for text in texts), "double"
            )

        return make_batch_udf(score_batch, "double")(to_utf8_bytes(text_col))


def train(
    examples: list[tuple[int, bytes]],
    steps: int = 12_000,
    learning_rate: float = 8.0,
    seed: int = 0,
) -> QualityModel:
    """Train with SGD, using one text per step and a learning rate that decays linearly to zero.

    Each step averages a random sample of the text's features, taken from one random passage if the
    text is very long. Small samples simulate short texts and keep the model from relying on any
    single rare feature.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for step in range(steps if examples else 0):
        label, text = examples[rng.integers(len(examples))]
        start = rng.integers(max(1, len(text) - _BYTES_PER_STEP + 1))
        passage = text[start : start + _BYTES_PER_STEP].decode(errors="ignore")
        sampled_features = rng.choice(features(passage), int(2 ** rng.uniform(5, 10)))
        buckets, counts = np.unique(sampled_features, return_counts=True)
        frequencies = (counts / len(sampled_features)).astype(np.float32)
        vectors = embeddings[buckets]
        hidden = frequencies @ vectors
        error = softmax(hidden @ output_weights + bias)
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(frequencies, output_weights @ error)
        # Scale these down: they update on every step, while an embedding gets a few small updates.
        output_weights -= np.outer(hidden, error) / 100
        bias -= error / 1000
    return QualityModel(
        (embeddings @ output_weights).astype(np.float64), bias, len(examples)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Fit a quality model on up to `max_rows` labelled documents totalling at most `max_bytes`.

    Labels other than 0 and 1, including null, are ignored, as are rows with a null id. Duplicate
    rows count once. If there are no training examples, every text scores 0.5.
    """
    label = col(label_col).try_cast("int")
    valid_labels = labels.where(label.isin(0, 1)).select(
        col(id_col).cast("bigint").alias("doc_id"), label.alias("label")
    )
    return train(
        sample_labelled_texts(
            select_texts(docs, id_col, text_col), valid_labels, max_rows, max_bytes
        )
    )
