"""Language identification using a small byte-level convolutional network."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skylag.llm.corpus import to_utf8_bytes, select_texts
from skylag.llm.quality import softmax
from skylag.llm.samples import sample_labelled_texts
from skylag.llm.tasks import make_batch_udf

UNDETERMINED = "und"

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)

_PADDING = b"\xff"  # A byte that UTF-8 never uses.
_WINDOWS_PER_BATCH = 32


def _windows(text: bytes) -> Iterator[bytes]:
    """Split a text into windows. The last may overlap the previous one to stay full length."""
    last_start = max(0, len(text) - WINDOW_BYTES)
    for start in itertools.chain(range(0, last_start, WINDOW_BYTES), [last_start]):
        yield text[start : start + WINDOW_BYTES]


def _as_matrix(windows: list[bytes]) -> np.ndarray:
    padded = b"".join(window.ljust(WINDOW_BYTES, _PADDING) for window in windows)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


@dataclass(frozen=True)
class LanguageModel:
    """A CNN with byte embeddings, multi-width filters, max pooling and a softmax over `languages`.

    All filters are stored in one matrix, with the narrow ones zero-padded, so convolving a batch
    of windows takes a single matrix multiplication.
    """

    languages: list[str]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return feature maps with shape (positions, windows, filters)."""
        ngrams = sliding_window_view(windows.T, max(FILTER_WIDTHS), axis=0)
        inputs = self.embeddings.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activations and language probabilities for each window."""
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.output + self.output_bias)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its mean probability over all windows.

        Windows are weighted by confidence, so numbers and boilerplate contribute little.
        """
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        indexed_windows = (
            (row, window)
            for row, text in enumerate(value.as_py() for value in texts)
            if self.languages and _has_letter(text)
            for window in _windows(text)
        )
        for batch in itertools.batched(indexed_windows, _WINDOWS_PER_BATCH):
            rows, windows = map(list, zip(*batch, strict=True))
            _, probs = self.classify(self.convolve(_as_matrix(windows)))
            np.add.at(votes[:, 1:], rows, probs * probs.max(axis=1, keepdims=True) ** 2)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            votes.argmax(axis=1)
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def identify(self, text_col: str = "text") -> Column:
        """Return a struct of `lang_pred` and `score` (0 to 1) for each full text in `text_col`.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties are broken by language name in ascending order.
        """
        return_type = "struct<lang_pred: string, score: double>"
        return make_batch_udf(self.predict, return_type)(to_utf8_bytes(text_col))


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute mean cross-entropy gradients. Only positions selected by max pooling contribute."""
    feature_maps = model.convolve(windows)
    hidden, grad_logits = model.classify(feature_maps)
    rows = np.arange(len(windows))
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = (grad_logits @ model.output.T) * (hidden > 0)

    width = max(FILTER_WIDTHS)
    ngrams = sliding_window_view(windows, width, axis=1)[
        rows[:, None], feature_maps.argmax(axis=0)
    ]
    inputs = model.embeddings.take(ngrams, axis=0).reshape(*grad_pooled.shape, -1)
    grad_inputs = (grad_pooled[:, :, None] * model.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    grad_embeddings = [
        np.bincount(ngrams.ravel(), column, minlength=256) for column in grad_inputs.T
    ]
    return {
        "embeddings": np.stack(grad_embeddings, axis=1),
        "filters": np.einsum("wfi,wf->if", inputs, grad_pooled),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def _init_model(
    languages: list[str], filters_per_width: int, rng: np.random.Generator
) -> LanguageModel:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    filter_sizes = np.repeat(FILTER_WIDTHS, filters_per_width) * EMBEDDING_SIZE
    filter_mask = np.arange(filter_sizes.max())[:, None] < filter_sizes
    return LanguageModel(
        languages,
        embeddings=sample_normal(0.5, 256, EMBEDDING_SIZE),
        filters=sample_normal(0.2, *filter_mask.shape) * filter_mask,
        filter_bias=sample_normal(0, len(filter_sizes)),
        output=sample_normal(0.05, len(filter_sizes), len(languages)),
        output_bias=sample_normal(0, len(languages)),
    )


def _sample_window(text: bytes, start_fraction: float, length_fraction: float) -> bytes:
    """Sample a window from a text. About one in four is truncated to simulate short texts."""
    length = min(WINDOW_BYTES, 4 + int(4 * length_fraction * WINDOW_BYTES))
    start = int(start_fraction * max(0, len(text) - length + 1))
    return text[start : start + length]


def train(
    examples: list[tuple[str, bytes]],
    filters_per_width: int = 16,
    steps: int = 1200,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Train on minibatches of random windows using RMSProp with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    examples = [(language, text) for language, text in examples if _has_letter(text)]
    languages = sorted({language for language, _ in examples})
    labels = np.array([languages.index(language) for language, _ in examples])
    model = _init_model(languages, filters_per_width, rng)
    filter_mask = model.filters != 0
    second_moments: dict[str, np.ndarray] = {}
    for step in range(steps if len(languages) > 1 else 0):
        rows = rng.integers(len(examples), size=_WINDOWS_PER_BATCH)
        windows = [_sample_window(examples[row][1], *rng.random(2)) for row in rows]
        grads = compute_gradients(model, _as_matrix(windows), labels[rows])
        grads["filters"] *= filter_mask
        for name, grad in grads.items():
            second_moments[name] = 0.99 * second_moments.get(name, 0) + 0.01 * grad**2
            rms = np.sqrt(second_moments[name] / (1 - 0.99 ** (step + 1))) + 1e-6
            getattr(model, name)[...] -= learning_rate * (1 - step / steps) * grad / rms
    return model


def fit_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    filters_per_width: int = 16,
    steps: int = 1200,
) -> LanguageModel:
    """Fit a model on at most `max_rows` labelled documents totalling at most `max_bytes`.

    Rows with no id, no language or no letters are ignored, and duplicate rows count once. For
    dozens of languages, increase `filters_per_width` and `steps` along with the sample limits.
    """
    labels = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        col(language_col).cast("string").alias("label"),
    )
    examples = sample_labelled_texts(
        select_texts(docs, id_col, text_col), labels, max_rows, max_bytes
    )
    return train(examples, filters_per_width, steps)
