"""Subword lattices that encode every segmentation of a batch of texts and its probability."""

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from skylag.llm.tasks import flatten_binary_array, lengths_to_offsets, concat_ranges
from skylag.llm.vocabularies import PieceModel, load_vocabulary


class PieceTrie:
    """A byte-level trie of a model's pieces, with a log-probability for each piece.

    Unigram models provide log-probabilities directly. BPE models provide only ranks, so their
    probabilities are derived using Zipf's law. Fallback bytes get the lowest piece probability.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        transitions: dict[int, int] = {}
        piece_by_state = {}
        for piece_id in model.ordinary:
            state = 0
            for byte in model.spellings[piece_id]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        self._branches = pd.Index(list(transitions))
        self._pieces = np.full(len(transitions) + 1, -1, np.int32)
        self._pieces[list(piece_by_state)] = list(piece_by_state.values())

        scores = model.scores[model.ordinary]
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probs = np.full(model.size, scores.min())
        self.log_probs[model.ordinary] = scores
        self.spans = np.array(
            [len(piece_bytes) for piece_bytes in model.spellings], np.int16
        )

    def matches(
        self, content: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids matching at each byte, longest first, and their per-byte offsets.

        A match at byte `i` is at most `max_lengths[i]` bytes long. If no piece matches, the byte's
        fallback piece is used.
        """
        starts = np.arange(len(content))
        states = np.zeros(len(content), np.int64)
        counts = np.zeros(len(content), np.int64)
        matches_by_depth = []
        while starts.size:
            depth = len(matches_by_depth)
            states = (
                self._branches.get_indexer(states << 8 | content[starts + depth]) + 1
            )
            piece_ids = self._pieces[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches_by_depth.append((starts[terminal], piece_ids[terminal]))
            counts[starts[terminal]] += 1
            active = np.flatnonzero((states > 0) & (max_lengths[starts] > depth + 1))
            starts, states = starts[active], states[active]
        offsets = lengths_to_offsets(np.maximum(counts, 1))
        write_offsets = offsets[:-1].copy()
        matched_ids = np.empty(offsets[-1], np.int32)
        matched_ids[write_offsets] = self.model.byte_ids[content]
        for starts, piece_ids in reversed(matches_by_depth):
            matched_ids[write_offsets[starts]] = piece_ids
            write_offsets[starts] += 1
        return matched_ids, offsets


@functools.lru_cache(maxsize=2)
def load_trie(path: str) -> PieceTrie:
    """Load the trie for a SentencePiece model, cached per process."""
    return PieceTrie(load_vocabulary(path))


@dataclass(frozen=True)
class Lattice:
    """The candidate pieces at every byte of a batch of texts delimited by `text_bounds`.

    Pieces never cross pre-token boundaries, so identical pre-tokens share nodes. The outgoing edges
    of byte `i` run from `first_edge[nodes[i]]` up to `first_edge[nodes[i] + 1]`. An edge's
    `log_prob` is conditional on a piece starting at that byte, marginalized over all continuations.
    """

    text_bounds: np.ndarray
    pretoken_bounds: np.ndarray
    nodes: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    span: np.ndarray
    log_prob: np.ndarray

    @functools.cached_property
    def _prob(self) -> np.ndarray:
        """Edge probabilities. Each node's last edge is set to infinity to absorb rounding error."""
        probs = np.exp(self.log_prob, dtype=np.float32)
        probs[self.first_edge[1:] - 1] = np.inf
        return probs

    def walk(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample one path per text and return the edge chosen at each byte, or -1 inside a piece.

        `uniforms[i]` determines the choice at byte `i`. Sampling is vectorized across pre-tokens.
        """
        sampled_edges = np.full(len(self.nodes), -1, np.int32)
        positions = self.pretoken_bounds[:-1]
        ends = self.pretoken_bounds[1:]
        while positions.size:
            edges = self.first_edge.take(self.nodes.take(positions))
            residuals = uniforms.take(positions) - self._prob.take(edges)
            pending = np.flatnonzero(residuals >= 0)
            while pending.size:
                edges[pending] += 1
                residuals[pending] -= self._prob.take(edges[pending])
                pending = pending.compress(residuals[pending] >= 0)
            sampled_edges[positions] = edges
            positions = positions + self.span.take(edges)
            active = np.flatnonzero(positions < ends)
            positions = positions.take(active)
            ends = ends.take(active)
        return sampled_edges


def build_lattice(trie: PieceTrie, texts: pa.Array, alpha: float) -> Lattice:
    """Build a lattice that weights each path by its piece probabilities raised to `alpha`."""
    pretokens = trie.model.pretokens(texts)
    content, offsets = flatten_binary_array(pretokens.distinct)
    lengths = np.diff(offsets)
    max_lengths = np.repeat(offsets[1:], lengths) - np.arange(len(content))
    piece_ids, first_edge = trie.matches(content, max_lengths)
    spans = trie.spans[piece_ids]
    out_degrees = np.diff(first_edge)

    # Backward pass: from the end of each pre-token, sum the weights of the paths leaving each node.
    log_prob = alpha * trie.log_probs[piece_ids]
    log_total = np.zeros(len(content) + 1)
    nodes = offsets[1:] - 1
    starts = offsets[:-1]
    distance_to_end = 1
    while nodes.size:
        counts = out_degrees[nodes]
        edges = concat_ranges(first_edge[nodes], counts)
        source_idx = np.repeat(np.arange(len(nodes)), counts)
        edge_spans = spans[edges]
        log_weights = log_prob[edges] + np.where(
            edge_spans < distance_to_end, log_total[nodes[source_idx] + edge_spans], 0
        )
        log_scale = log_weights[lengths_to_offsets(counts)[:-1]]
        log_weights -= log_scale[source_idx]
        log_sums = np.log(np.bincount(source_idx, np.exp(log_weights)))
        log_total[nodes], log_prob[edges] = log_scale + log_sums, np.minimum(
            log_weights - log_sums[source_idx], 0
        )
        active = nodes > starts
        nodes = nodes[active] - 1
        starts = starts[active]
        distance_to_end = distance_to_end + 1

    pretoken_lengths = lengths[pretokens.codes]
    pretoken_bounds = lengths_to_offsets(pretoken_lengths)
    return Lattice(
        text_bounds=pretoken_bounds[pretokens.bounds],
        pretoken_bounds=pretoken_bounds,
        nodes=concat_ranges(offsets[pretokens.codes], pretoken_lengths).astype(
            np.int32
        ),
        first_edge=first_edge.astype(np.int32),
        piece=piece_ids,
        span=spans,
        log_prob=log_prob,
    )
