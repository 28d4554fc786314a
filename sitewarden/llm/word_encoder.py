"""Tokenize a corpus by encoding its distinct words instead of its full text."""

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sitewarden.llm.words import WordCache, Words

TOKEN_ID = np.dtype("<u4")

_SEPARATOR = "\f"  # whitespace, so it never occurs inside a word
_TRAILING_PUNCTUATION = '.,;:!?")*#$%&'
_WORDS_PER_CALL = 300


class WordEncoder:
    """Encodes text word by word with a serialized tokenizer, built once per Python worker.

    Set ``normalize`` only if the tokenizer lowercases its input and splits between letters and
    punctuation. ``Word,`` then reuses the encoding of ``word``, which needs only the tokenizer's
    model rather than its full pipeline.
    """

    def __init__(self, tokenizer_json: str, normalize: bool):
        self._content = tokenizer_json
        self._folds = normalize

    @classmethod
    def load(cls, path: str) -> "WordEncoder":
        """Load a tokenizer and check on a sample text that it supports word-by-word encoding."""
        tokenizer_json = Path(path).read_text("utf-8")
        punctuated = [f"Wordish{mark} Él{mark}{mark}" for mark in _TRAILING_PUNCTUATION]
        sample = " ".join(["It's  two\nlines, 12", string.ascii_letters, *punctuated])
        expected = (
            Tokenizer.from_str(tokenizer_json)
            .encode(sample, add_special_tokens=False)
            .ids
        )
        for normalize in (True, False):
            [ids] = (
                cls(tokenizer_json, normalize).encode(pa.array([sample]), 0).to_pylist()
            )
            if np.frombuffer(ids, TOKEN_ID)[:-1].tolist() == expected:
                return cls(tokenizer_json, normalize)
        raise ValueError("the tokenizer must treat white space as a mere separator")

    def last_ids(self, texts: Iterable[str]) -> list[int]:
        """Return the last token ID, if any, of each text. Intended for small inputs."""
        encode = Tokenizer.from_str(self._content).encode
        return [
            last
            for text in texts
            for last in encode(text, add_special_tokens=False).ids[-1:]
        ]

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return each text's token IDs followed by ``end_id``, packed as ``TOKEN_ID`` bytes."""
        words = Words.of(texts)
        if self._folds:
            parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
            ids_by_part = self._ids_of(parts.dictionary).take(parts.indices)
            ids_by_word = _join_parts(
                ids_by_part, np.arange(0, len(ids_by_part) + 1, 2)
            )
        else:
            ids_by_word = self._ids_of(words.vocabulary)
        ids_by_text = _join_parts(ids_by_word.take(words.codes), words.bounds)
        return pc.binary_join_element_wise(
            ids_by_text, np.array(end_id, TOKEN_ID).tobytes(), b""
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(False).tolist()
        return pa.array(
            list(map(self._cache.covering(words).__getitem__, words)), pa.binary()
        )

    def _encode_new(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        tokenize = self._tokenizer.model.tokenize
        id_bytes = self._id_bytes
        fallback_words = []
        for word in words:
            if self._folds and word.isascii() and word.isalpha():
                yield word, b"".join([id_bytes[token.id] for token in tokenize(word)])
            else:
                fallback_words.append(word)
        for start in range(0, len(fallback_words), _WORDS_PER_CALL):
            batch = fallback_words[start : start + _WORDS_PER_CALL]
            yield from zip(batch, self._encode_together(batch), strict=True)

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode a batch of words as one text to amortize the tokenizer's per-call overhead."""
        text = _SEPARATOR.join([*words, ""])
        sep_id = self._tokenizer.token_to_id(_SEPARATOR)
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array([sep_id, *encoding.ids], TOKEN_ID)
        data = ids.tobytes()
        offsets = (np.flatnonzero(ids == sep_id) * ids.itemsize).tolist()
        return [
            data[start + TOKEN_ID.itemsize : stop] for start, stop in pairwise(offsets)
        ]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_new, capacity=800_000)

    @cached_property
    def _id_bytes(self) -> list[bytes]:
        max_id = max(self._tokenizer.get_vocab().values())
        return [
            token_id.tobytes() for token_id in np.arange(max_id + 1, dtype=TOKEN_ID)
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its body and any trailing punctuation after a letter.

    ASCII letters are lowercased in parts that are entirely alphabetic.
    """
    words = words.cast(pa.string())
    offsets = np.frombuffer(
        words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset
    )
    data = words.buffers()[2]
    splits = (
        offsets[:-1]
        + pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    )
    follows_letter = np.strings.isalpha(np.frombuffer(data, "S1")[splits - 1])
    part_offsets = np.repeat(offsets, 2)[1:]
    part_offsets[1::2] = np.where(follows_letter, splits, offsets[1:])
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(part_offsets), data
    )
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)


def _join_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), parts), b""
    )
