"""SentencePiece segmentation sampling (without replacement) and decoding.

Adding Gumbel noise to the log-probabilities of all segmentations and keeping the top k samples k of
them without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). An A*
search finds these without enumerating the rest, because the maximum perturbed score over a set of
paths is itself Gumbel-distributed, with the set's log-probability as its location.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, when, xxhash64

from skylag.llm.corpus import select_texts
from skylag.llm.lattice import Lattice, build_lattice, load_trie
from skylag.llm.tasks import (
    Batches,
    Columns,
    split_by_text_size,
    make_batch_udf,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    lengths_to_offsets,
)
from skylag.llm.vocabularies import PieceModel, load_vocabulary

_TEXT_BYTES_PER_BATCH = 1 << 20


class _Branch(NamedTuple):
    """The set of paths with prefix `stem` whose next edge is not in `spent`."""

    priority: float
    stem: np.ndarray
    spent: tuple[int, ...] = ()


def _unvisited_edges(
    lattice: Lattice, offset: int, visited: Sequence[int]
) -> list[int]:
    node = lattice.nodes[offset]
    edges = range(lattice.first_edge[node], lattice.first_edge[node + 1])
    return [edge for edge in edges if edge not in visited]


def _best_path(
    lattice: Lattice,
    branch: _Branch,
    offset: int,
    walk: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the branch's top-scoring path, which is distributed like any path in the branch.

    Pieces are sampled from byte `offset` until the path merges with the independent random `walk`.
    """
    edges, visited = [], branch.spent
    while visited or offset < len(walk) and walk[offset] < 0:
        candidates = _unvisited_edges(lattice, offset, visited)
        visited = ()
        edges.append(
            max(candidates, key=lambda edge: lattice.log_prob[edge] + rng.gumbel())
        )
        offset += int(lattice.span[edges[-1]])
    suffix = walk[offset:]
    return np.concatenate(
        [branch.stem, np.array(edges, np.intp), suffix.compress(suffix >= 0)]
    )


def _split_branch(
    lattice: Lattice,
    branch: _Branch,
    offset: int,
    path: np.ndarray,
    limit: int,
    rng: np.random.Generator,
) -> list[_Branch]:
    """Split a branch by where its other paths diverge from `path`; return the top `limit` children."""
    prefix_len = len(branch.stem)
    if prefix_len == len(path):
        return []
    log_probs = lattice.log_prob.take(path)
    visited = (*branch.spent, path[prefix_len])
    diverge_probs = -np.expm1(log_probs[prefix_len:])
    diverge_probs[0] = sum(
        math.exp(lattice.log_prob[edge])
        for edge in _unvisited_edges(lattice, offset, visited)
    )
    with np.errstate(divide="ignore"):
        # The negative log of an exponential variable is Gumbel-distributed.
        scores = np.log(diverge_probs / rng.standard_exponential(len(diverge_probs)))
    scores += (log_probs.cumsum() - log_probs)[prefix_len:]
    children = []
    while len(children) < limit and scores[step := scores.argmax()] > -math.inf:
        # Truncate the Gumbel noise so that a child never outscores its parent path.
        priority = -np.logaddexp(-branch.priority, -scores[step])
        child_visited = (path[prefix_len + step],) if step else visited
        children.append(_Branch(priority, path[: prefix_len + step], child_visited))
        scores[step] = -math.inf
    return children


def _search_top_paths(
    lattice: Lattice, start: int, walks: list[np.ndarray], rng: np.random.Generator
) -> tuple[list[np.ndarray], float]:
    """Return a text's top paths by perturbed score (at most one per walk) and the next-best score."""
    frontier = [_Branch(rng.gumbel(), np.empty(0, np.intp))]
    paths = []
    while frontier and (remaining := len(walks) - len(paths)):
        branch = frontier.pop()
        offset = start + int(lattice.span.take(branch.stem).sum())
        paths.append(_best_path(lattice, branch, offset, walks[len(paths)], rng))
        frontier += _split_branch(lattice, branch, offset, paths[-1], remaining, rng)
        frontier.sort(key=lambda candidate: candidate.priority)
    return paths, frontier[-1].priority if frontier else -math.inf


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that `margin` plus Gumbel noise is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _decode_texts(
    model: PieceModel, ids: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Decode the id sequences delimited by `offsets`, removing the leading space added by encoding."""
    data, piece_offsets = flatten_binary_array(
        pa.array(model.spellings, pa.large_binary()).take(ids)
    )
    texts = build_binary_array(data, piece_offsets[offsets]).to_pylist()
    return [text.removeprefix(model.prefix) for text in texts]


def _sample_batch(
    batch: pa.RecordBatch, model_path: str, samples: int, alpha: float
) -> Columns:
    trie = load_trie(model_path)
    lattice = build_lattice(trie, batch["text"], alpha)
    starts = lattice.text_bounds[:-1]
    stops = lattice.text_bounds[1:]
    rngs = [
        np.random.default_rng(key) for key in batch["key"].to_numpy().view(np.uint64)
    ]
    texts = list(zip(starts, stops, rngs, strict=True))
    walks = [
        lattice.walk(
            np.concatenate(
                [text_rng.random(stop - start, "f") for start, stop, text_rng in texts]
            )
        )
        for _ in range(samples)
    ]
    results = []
    for row, (start, stop, rng) in enumerate(texts):
        paths, threshold = _search_top_paths(
            lattice, start, [walk[:stop] for walk in walks], rng
        )
        for rank, edges in enumerate(paths, 1):
            log_prob = lattice.log_prob.take(edges).sum()
            results.append(
                (
                    row,
                    rank,
                    edges,
                    log_prob,
                    _log_inclusion_probability(log_prob - threshold),
                )
            )
    rows, ranks, paths, log_probs, log_inclusions = map(
        list, zip(*results, strict=True)
    )
    counts = [len(edges) for edges in paths]
    offsets = lengths_to_offsets(counts)
    ids = lattice.piece.astype(trie.model.id_type).take(np.concatenate(paths))
    originals = batch["text"].to_pylist()
    decoded = zip(rows, _decode_texts(trie.model, ids, offsets), strict=True)
    round_trip = [text == originals[row] for row, text in decoded]
    packed_ids = build_binary_array(ids, offsets * ids.itemsize)
    return (
        batch["doc_id"].take(rows),
        ranks,
        packed_ids,
        counts,
        log_probs,
        log_inclusions,
        round_trip,
    )


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    *,
    samples: int = 4,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample `samples` distinct segmentations of each full text, or all of them if it has fewer.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to `alpha`. Returns one row per segmentation: `doc_id`, `rank` (sampling order), `ids`,
    `n_pieces`, `log_prob` and `log_inclusion` (log inclusion probability). Weighting rows by
    `exp(log_prob - log_inclusion)` gives unbiased estimates over all segmentations. `round_trip`
    is true if the ids decode to the original text. Ids are packed as little-endian uint16, or
    uint32 if the vocabulary is too large for 16 bits.

    Sampling depends only on `seed`, the id and the text, so reruns and duplicate rows give the
    same result. A null id is a valid key. A null or empty text has one segmentation with no pieces.
    There is no shuffle; task memory is proportional to the longest text.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("samples must be positive, and alpha between 0 and 1")

    def sample_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            yield _sample_batch(batch, model_path, samples, alpha)

    return map_batches(
        select_texts(docs, id_col, text_col).withColumn(
            "key", xxhash64(lit(seed), "doc_id")
        ),
        sample_partition,
        "doc_id bigint, rank int, ids binary, n_pieces bigint, "
        "log_prob double, log_inclusion double, round_trip boolean",
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode a column of packed ids to text.

    Nulls are preserved. Out-of-vocabulary or truncated ids decode as the model's unknown piece.
    """

    def decode(packed_ids: pa.Array) -> pa.Array:
        model = load_vocabulary(model_path)
        width = model.id_type.itemsize
        padded = [
            value + b"\xff" * (-len(value) % width) for value in packed_ids.to_pylist()
        ]
        piece_ids = np.frombuffer(b"".join(padded), model.id_type)
        valid_ids = np.where(piece_ids < model.size, piece_ids, model.unknown)
        offsets = lengths_to_offsets([len(value) // width for value in padded])
        return pa.array(_decode_texts(model, valid_ids, offsets), pa.binary())

    text = make_batch_udf(decode, "binary")(coalesce(ids, lit(b"")))
    return when(ids.isNotNull(), make_valid_utf8(text.cast("string")))
