"""SentencePiece encoding with shared-prefix Viterbi search, and the matching decoder.

The distinct normalised words of a chunk are sorted, which is equivalent to a depth-first traversal
of their trie. Forward scores for the current path are kept on a stack, so only the characters after
the prefix shared with the previous word need to be processed.

For a unigram model, a path's score is the sum of its piece scores. A BPE model has merge ranks
instead, so maximising the sum would not reproduce its segmentation. For BPE, a transition between
two pieces is allowed only if merging their characters produces exactly those two pieces. This
leaves a single path, which is the model's segmentation (Berglund and van der Merwe, "Formalizing
BPE Tokenization").
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from sitewarden.llm.arrays import sizes_to_offsets, concat_ranges
from sitewarden.llm.tasks import Columns, add_columns
from sitewarden.llm.words import WordCache, Words

WORD_BOUNDARY_MARKER = "▁"
_MAX_CACHE_SIZE = 1_000_000
# Three field numbers and two model types from the public model format, sentencepiece_model.proto.
_TRAINER_SPEC, _MODEL_TYPE, _USER_SYMBOLS, _UNIGRAM, _BPE = 2, 3, 31, 1, 2


def encode_pieces(
    docs_df: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Encode the full ``text`` into an ``ids`` column, replacing any column of that name.

    Returns one row per input row, without a shuffle; empty input gives empty output. Null text
    gives null ids and empty text gives an empty array. Out-of-vocabulary characters fall back to
    byte pieces. If ``verify`` is set, the ids are decoded in the same pass and ``round_trip``
    records whether the result matches the original text.
    """
    model = docs_df.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    def encode(texts: pa.Array) -> Columns:
        ids = model.value.encode(texts)
        return (
            [ids, pc.equal(model.value.decode(ids), texts).fill_null(True)]
            if verify
            else [ids]
        )

    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return add_columns(docs_df, [col("text").cast("string")], encode, schema)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any column of that name.

    This inverts :func:`encode_pieces` up to the model's normalisation; in particular, a literal
    ``▁`` decodes to a space. A null array gives null text. Control ids produce no output,
    null or out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))
    ids = col("ids").cast("array<int>")
    return add_columns(
        df, [ids], lambda ids: [model.value.decode(ids)], "decoded string"
    )


class PieceModel:
    """A serialised SentencePiece model. Lookup tables are built lazily, once per Python worker."""

    def __init__(self, content: bytes):
        self._content = content

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model, raising ``ValueError`` if it cannot be used for lossless encoding."""
        content = Path(path).read_bytes()
        model = cls(content)
        settings = model._settings
        if (
            settings.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or _USER_SYMBOLS in settings
        ):
            raise ValueError(
                "only unigram and BPE models without user symbols are supported"
            )
        if not model._processor.is_byte(model._processor.piece_to_id("<0x00>")):
            raise ValueError("the model has no byte fallback")
        return cls(content)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        words = self._marked_words(texts)
        vocabulary = words.vocabulary.to_numpy(False).tolist()
        encoded = list(map(self._cache.covering(vocabulary).__getitem__, vocabulary))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        indices = concat_ranges(
            sizes_to_offsets(sizes)[words.codes], sizes[words.codes]
        )
        ids = np.frombuffer(b"".join(encoded), "<i4")[indices]
        offsets = sizes_to_offsets(sizes[words.codes])[words.bounds].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        unk_id = self._processor.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, unk_id)
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids), mask=id_lists.is_null()
        )
        dummy_prefix = (
            b" "
            if self._processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else b""
        )
        texts = [
            (
                data
                if data is None
                else data.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for data in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def segment(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its piece ids, packed as little-endian 32-bit integers.

        Word boundary markers must already have been replaced with spaces.
        """
        if self._lattice.remembered > _MAX_CACHE_SIZE:
            del self._lattice
        return self._lattice.best_paths(sorted(words))

    def _marked_words(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them wherever no piece can span two adjacent bytes."""
        normalize = self._processor.normalize
        normalized = [
            normalize(text or "").replace(WORD_BOUNDARY_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets.searchsorted(text_offsets),
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False  # Never split before a UTF-8 continuation byte.
        for piece in self._pieces:
            for pair in pairwise(piece.encode()):
                table[pair] = False
        return table

    @cached_property
    def _lattice(self) -> "_Lattice":
        byte_ids = self._processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        return _Lattice(self._pieces, byte_ids, self._settings.get(_MODEL_TYPE) == _BPE)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self.segment, capacity=600_000)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _settings(self) -> dict:
        specs = [
            value
            for field_number, value in _iter_protobuf_fields(self._content)
            if field_number == _TRAINER_SPEC
        ]
        return dict(_iter_protobuf_fields(b"".join(specs)))

    @cached_property
    def _pieces(self) -> dict[str, tuple[float, int]]:
        """Map each non-special piece, with boundary markers as spaces, to its score and id."""
        model = self._processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        return {
            model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " "): (
                model.get_score(piece_id),
                piece_id,
            )
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        }

    @cached_property
    def _spellings(self) -> pa.Array:
        def decode_piece(piece_id: int) -> bytes:
            piece = self._processor.id_to_piece(piece_id).replace(
                WORD_BOUNDARY_MARKER, " "
            )
            if piece in self._pieces:
                return piece.encode()
            if self._processor.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            return self._processor.decode([piece_id]).encode()

        return pa.array(
            map(decode_piece, range(self._processor.get_piece_size())), pa.binary()
        )


class _MemoCache(dict):
    """A dict that computes and caches missing values on first lookup."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class _LatticeEdge(NamedTuple):
    """A lattice edge for one piece. ``may_follow`` tells whether a given piece can precede it."""

    text: str
    size: int
    score: float
    ids: bytes
    may_follow: dict[str, bool]


class _Lattice:
    """Viterbi search over a model's pieces, with cached states, edges and merge histories."""

    def __init__(
        self, pieces: dict[str, tuple[float, int]], byte_ids: list[int], is_bpe: bool
    ):
        self.remembered = 0
        self._pieces = pieces
        self._byte_ids = np.array(byte_ids, "<i4")
        self._by_merges = is_bpe
        self._openings = {
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        }
        self._fallback_score = min(score for score, _ in pieces.values()) - 10
        self._steps = _MemoCache(self._step)
        self._states = _MemoCache(self._state)
        self._histories = _MemoCache(self._history)

    def best_paths(self, sorted_words: list[str]) -> Iterator[tuple[str, bytes]]:
        # One node per character: (state, best score, last piece, that piece's ids, backpointer).
        path = [(self._states[""][0], 0.0, "", b"", None)]
        previous_word, is_bpe = "", self._by_merges
        for word in sorted_words:
            prefix_length = 0
            for current_char, previous_char in zip(word, previous_word, strict=False):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            node, previous_word = path[-1], word
            for character in word[prefix_length:]:
                state, edges = node[0][character]
                best_score = -math.inf
                for piece, size, score, ids, may_follow in edges:
                    predecessor = path[-size]
                    if is_bpe:
                        if may_follow[predecessor[2]]:
                            node = (state, 0.0, piece, ids, predecessor)
                            break
                    elif predecessor[1] + score > best_score:
                        best_score = predecessor[1] + score
                        node = (state, best_score, piece, ids, predecessor)
                path.append(node)
            reversed_ids = []
            while node:
                reversed_ids.append(node[3])
                node = node[4]
            yield word, b"".join(reversed_ids[::-1])

    def _state(self, prefix: str) -> tuple[dict, list[_LatticeEdge]]:
        """Return the transitions out of a state and the edges that end at it.

        ``prefix`` is the longest suffix of the text read so far that is a prefix of some piece.
        """
        suffixes = [prefix[start:] for start in range(len(prefix))]
        edges = [
            self._steps[suffix]
            for suffix in suffixes
            if suffix in self._pieces or len(suffix) == 1
        ]
        return _MemoCache(partial(self._advance, prefix)), edges

    def _advance(self, prefix: str, character: str) -> tuple[dict, list[_LatticeEdge]]:
        self.remembered += 1
        while prefix and prefix + character not in self._openings:
            prefix = prefix[1:]
        return self._states[prefix + character]

    def _step(self, text: str) -> _LatticeEdge:
        byte_fallback = self._fallback_score, self._byte_ids[list(text.encode())]
        score, ids = self._pieces.get(text, byte_fallback)
        may_follow = _MemoCache(partial(self._stays_apart, right=text))
        return _LatticeEdge(
            text, len(text), score, np.array(ids, "<i4").tobytes(), may_follow
        )

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (merge score, first part, last part) before each merge of a piece and at the end.

        The list is empty if merging the characters, highest score first, does not give the piece.
        """
        parts, history = list(piece), []
        while merges := [
            (self._pieces[a + b][0], -index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in self._pieces
        ]:
            score, index = max(merges)
            history.append((score, parts[0], parts[-1]))
            parts[-index : 2 - index] = ["".join(parts[-index : 2 - index])]
        return [*history, (-math.inf, piece, piece)] if len(parts) == 1 else []

    def _stays_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds two adjacent pieces without merging across their boundary."""
        self.remembered += 1
        left_history = self._histories[left]
        right_history = self._histories[right]
        if not (left_history and right_history):
            return bool(right_history) and not left
        i = j = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_history[i],
                right_history[j],
            )
            cross_merge = self._pieces.get(last + first)
            if (
                cross_merge
                and cross_merge[0] > left_score
                and cross_merge[0] >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    Needed because the SentencePiece library does not expose the model type.
    """
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
