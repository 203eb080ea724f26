"""Tokenizer loading and pre-tokenization: splitting text without changing its tokens.

Pre-tokens are mostly words with their leading space. They repeat so often in a corpus that it is
faster to deduplicate them before tokenizing.
"""

import functools
import itertools
import os
import string
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skylag.llm.tasks import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

# Size limit for each Python worker's LRU cache of pre-tokens and their ids.
MAX_CACHE_BYTES = 16 << 20

_MAX_CHUNKS = 64
_PRETOKENS_PER_CALL = 256

# The character SentencePiece uses to represent a space inside a piece.
_SPACE_MARK = "▁"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in `folder` or `$TOKENIZER_DIR`. It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens. Text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a flattened 256 x 256 table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class _PretokenCache:
    """LRU cache of packed ids by pre-token. It grows in chunks to minimize copying."""

    def __init__(self) -> None:
        empty = pa.array([], pa.binary())
        self._entries = pa.table({"pretoken": empty, "ids": empty})
        self._last_used = np.empty(0, np.int32)
        self._clock = 0

    def recall(self, pretokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up distinct pre-tokens, returning the input indices and packed ids of cache hits."""
        indices = pc.index_in(self._entries["pretoken"], pretokens)
        is_hit = indices.is_valid()
        self._clock += 1
        self._last_used[is_hit.to_numpy()] = self._clock
        return (
            indices.drop_null().to_numpy(),
            self._entries["ids"].filter(is_hit).combine_chunks(),
        )

    def learn(self, pretokens: pa.Array, ids: pa.Array) -> None:
        """Add entries, evicting the least recently used third while the cache exceeds its limit."""
        new_entries = pa.table([pretokens, ids], schema=self._entries.schema)
        self._entries = pa.concat_tables([self._entries, new_entries])
        self._last_used = np.append(
            self._last_used, np.full(len(ids), self._clock, np.int32)
        )
        while self._entries.nbytes > MAX_CACHE_BYTES:
            keep_indices = np.argsort(self._last_used, kind="stable")[
                len(self._last_used) // 3 + 1 :
            ]
            self._entries, self._last_used = (
                self._entries.take(keep_indices),
                self._last_used[keep_indices],
            )
        if self._entries["ids"].num_chunks > _MAX_CHUNKS:
            self._entries = self._entries.combine_chunks()


class Vocabulary(ABC):
    """Base class for tokenizers that encode each distinct pre-token independently."""

    size: int

    def __init__(self) -> None:
        self._memory = _PretokenCache()

    @abstractmethod
    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        """Return whether a pre-token may start at each byte after the first."""

    @abstractmethod
    def tokenize(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the library's concatenated token ids and the token count of each pre-token."""

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def pretokens(self, texts: pa.Array) -> Pretokens:
        """Split UTF-8 texts into pre-tokens at boundaries that do not affect tokenization."""
        data, offsets = flatten_binary_array(self._prepared(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = build_binary_array(data, boundaries).dictionary_encode()
        return Pretokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and the offsets of each text."""
        pretokens = self.pretokens(texts)
        data, offsets = flatten_binary_array(
            self._packed_ids(pretokens.distinct).take(pretokens.codes)
        )
        return data.view(np.uint32), offsets[pretokens.bounds] // 4

    def _packed_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return the ids of each distinct pre-token as bytes, using the cache where possible."""
        pretokens = pretokens.cast(pa.binary())
        hit_indices, cached_ids = self._memory.recall(pretokens)
        miss_indices = np.delete(np.arange(len(pretokens)), hit_indices)
        uncached = pretokens.take(miss_indices)
        ids, counts = self.tokenize(uncached)
        new_ids = build_binary_array(ids, lengths_to_offsets(counts) * 4).cast(
            pa.binary()
        )
        self._memory.learn(uncached, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


class ByteBpe(Vocabulary):
    """Byte-level BPE backed by `tokenizers`. Special tokens in the text are encoded as their ids.

    The pre-tokenizer regex has no lookbehind, so text can be split wherever a match ending in a
    visible character must end: before whitespace, and between a word and its punctuation.
    """

    def __init__(self, path: str):
        super().__init__()
        # Spark already runs a task per core, so the library's own threads only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self.size = max(token_to_id.values()) + 1
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            self._tokenizer.normalizer
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            or not token_to_id.keys() >= set(ByteLevel.alphabet())
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        # Regular tokens are represented with one character per byte.
        self._spans = np.zeros(self.size, np.int64)
        self._spans[list(token_to_id.values())] = list(map(len, token_to_id))
        for token in added_tokens:
            self._spans[token_to_id[token.content]] = len(token.content.encode())

        def to_byte_values(text: str) -> list[int]:
            return list(text.encode())

        can_split = np.zeros((256, 256), bool)
        can_split[ord(" ") + 1 :, to_byte_values(string.whitespace)] = True
        can_split[
            np.ix_(
                to_byte_values(string.ascii_letters + string.digits),
                to_byte_values(string.punctuation),
            )
        ] = True
        for token in added_tokens:
            for pair in itertools.pairwise(to_byte_values(token.content)):
                can_split[pair] = False
        self._cuts = can_split.ravel()

        # Mark the last two bytes of each non-ASCII whitespace character. U+3000 is the highest.
        multibyte_spaces = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
            multibyte_spaces[*to_byte_values(space)[-2:]] = True
        self._wide_blanks = multibyte_spaces.ravel()

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        pairs = _byte_pairs(data)
        can_split = self._cuts[pairs]
        can_split[1:] &= ~self._wide_blanks[pairs[:-1]]
        return can_split

    def tokenize(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pre-tokens, concatenating those the library would split anyway into one call."""
        data, offsets = flatten_binary_array(pretokens)
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._can_cut(data)[offsets[1:-1] - 1]
        is_boundary[::_PRETOKENS_PER_CALL] = True
        texts = (
            build_binary_array(data, offsets[is_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        id_iter = itertools.chain.from_iterable(encode([text])[0].ids for text in texts)
        ids = np.fromiter(id_iter, np.uint32)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._spans[ids]), offsets)
        )


class PieceModel(Vocabulary):
    """A lossless SentencePiece model: no normalization, and byte fallback for unknown characters.

    Text can be split between any two characters that are not adjacent in any piece. `spellings`
    maps each id to its bytes, and `ordinary` lists the ids that are matched against text.
    """

    def __init__(self, path: str):
        super().__init__()
        self._model = model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        self.unknown = model.unk_id()
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        probe = " Ａﬁ  \n\U0010ffff "
        if model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{path} normalizes text or lacks byte fallback")
        self.prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.scores = np.array(
            [model.get_score(piece_id) for piece_id in range(self.size)]
        )
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id)
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in reserved_checks)
        }
        self.ordinary = list(pieces)
        id_to_bytes = {
            piece_id: pieces[piece_id].replace(_SPACE_MARK, " ").encode()
            for piece_id in pieces
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes[self.unknown] = model.decode([self.unknown]).encode()
        self.spellings = [
            id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)
        ]

        bigrams = {
            pair for text in pieces.values() for pair in itertools.pairwise(text)
        }
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in bigrams:
            variants = ({char, char.replace(_SPACE_MARK, " ")} for char in pair)
            for left, right in itertools.product(*variants):
                can_split[left.encode()[-1], right.encode()[0]] = False
        self._cuts = can_split.ravel()

        # The library prepends `prefix` to every input. A sentinel character that never merges
        # with its neighbours separates that prefix from the pre-token.
        mergeable_chars = {char for pair in bigrams for char in pair}
        self._barrier = next(
            chr(code) for code in itertools.count(1) if chr(code) not in mergeable_chars
        )

    def _prepared(self, texts: pa.Array) -> pa.Array:
        prefixed = [text and self.prefix + text for text in texts.to_pylist()]
        return pa.array(prefixed, pa.large_binary())

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        return self._cuts[_byte_pairs(data)]

    def tokenize(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        prefix_len = len(self._model.encode(self._barrier))
        ids = []
        counts = []
        for batch in itertools.batched(pretokens.to_pylist(), _PRETOKENS_PER_CALL):
            prefixed = [self._barrier + pretoken.decode() for pretoken in batch]
            for encoded in self._model.encode(prefixed, num_threads=1):
                ids += encoded[prefix_len:]
                counts.append(len(encoded) - prefix_len)
        return np.array(ids, np.uint32), np.array(counts, np.int64)


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer from a `.json` or `.model` file, caching it per process."""
    return ByteBpe(path) if path.endswith(".json") else PieceModel(path)
