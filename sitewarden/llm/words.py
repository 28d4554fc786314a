"""Array representations of the words and characters in a batch of texts, for vectorized tasks."""

import sys
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sitewarden.llm.arrays import (
    sizes_to_offsets,
    histograms,
    sizes_to_parent_indices,
    concat_ranges,
    runs,
    mix64,
)

_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from texts split on ASCII whitespace. Null texts have no words.

    Text ``i`` has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = parts.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if is_nonempty.all() else words.filter(is_nonempty)
        ).dictionary_encode()
        offsets = sizes_to_offsets(is_nonempty)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return sizes_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.cast(pa.binary()).to_numpy(False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.codes]

    def window_repeats(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word n-gram and its count within its text."""
        starts = concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
        keys = window_hashes(self.hashes, width)[starts] + self.owners[starts].astype(
            np.uint64
        )
        order = np.argsort(keys)
        _, run_lengths = runs(keys[order])
        return starts[order], np.repeat(run_lengths, run_lengths)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined = mix64(combined + hashes[offset : offset + num_windows])
    return combined


class WordCache:
    """Caches the results of an expensive function for the first ``capacity`` distinct words.

    Frequent words tend to appear early, so they cover most later text. The cache resets when it is
    full and the miss rate exceeds 90%, such as after a change of language. Very long words are
    evicted on the next call.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[tuple]], capacity: int = 300_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._known = {}
        self._too_long = []

    def covering(self, words: list[str]) -> dict:
        """Return a mapping with at least the given distinct words, valid until the next call."""
        entries = self._known
        for word in self._too_long:
            entries.pop(word, None)
        for _ in range(len(entries) - self._capacity):
            entries.popitem()
        misses = [word for word in words if word not in entries]
        if len(entries) == self._capacity and len(misses) > 0.9 * len(words):
            entries.clear()
            misses = words
        entries.update(self._encode(misses))
        self._too_long = [
            word for word in misses if len(word) > _MAX_CACHED_WORD_LENGTH
        ]
        return entries


class CharClass(IntEnum):
    """Character classes derived from Unicode general categories."""

    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    SYMBOL = 6
    OTHER = 7


# Keyed by Unicode general category, or by its first letter as a fallback.
_CHAR_CLASS_BY_CATEGORY = {
    "Ll": CharClass.LOWER,
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "L": CharClass.CASELESS,
    "M": CharClass.CASELESS,
    "N": CharClass.DIGIT,
    "Z": CharClass.SPACE,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
    "C": CharClass.OTHER,
}


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to :class:`CharClass`."""
    classify = cache(
        lambda name: _CHAR_CLASS_BY_CATEGORY.get(
            name, _CHAR_CLASS_BY_CATEGORY[name[0]]
        ).value
    )
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(map(classify, categories), np.uint8)
    classes[to_code_points("\t\n\v\f\r")] = CharClass.SPACE
    classes[to_code_points("#%&*/@\\_{}")] = (
        CharClass.SYMBOL
    )  # Unicode punctuation, but rare in prose
    return classes


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    texts = texts.fill_null("")
    return (
        to_code_points("".join(texts.to_numpy(False))),
        pc.utf8_length(texts).to_numpy(),
    )


def count_char_classes(texts: pa.Array) -> np.ndarray:
    """Count the characters in each text by :class:`CharClass`."""
    code_points, lengths = flatten_code_points(texts)
    return histograms(
        sizes_to_parent_indices(lengths),
        character_kinds()[code_points],
        (len(texts), len(CharClass)),
    )
