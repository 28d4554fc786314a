"""Brute-force reference implementations of the operators, used as test oracles."""

import itertools
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return {tuple(words[start : start + width]) for start in starts}


def find_jaccard_components(
    rows: Sequence[tuple], width=5, threshold=Fraction(3, 4)
) -> list[tuple]:
    """Return (doc_id, shingle count, component ID, component size) for each (doc_id, text)."""
    shingles = [build_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if not shingles[a].isdisjoint(shingles[b]):
            if (
                Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
                >= threshold
            ):
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(doc_shingles), min(member_ids, default=None), len(component))
        for row, doc_shingles, member_ids, component in zip(
            rows, shingles, ids, components, strict=True
        )
    ]


def remove_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's maximal removed spans as (start, stop), and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(d[i : i + length]) for i in range(len(d) - length + 1)] for d in encoded
    ]
    counts = Counter(itertools.chain.from_iterable(window_hashes))
    results = []
    for data, doc_hashes in zip(encoded, window_hashes, strict=True):
        keep_mask = bytearray(b"\1" * len(data))
        for offset, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                keep_mask[offset : offset + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((spans, bytes(itertools.compress(data, keep_mask))))
    return results


def compute_base_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words.

    The last element of the result indicates whether the text fails the base quality checks.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_starts = defaultdict(list)
    for start in range(len(words) - 7):
        ngram_starts[tuple(words[start : start + 8])].append(start)
    repeated_positions = {
        i
        for starts in ngram_starts.values()
        if starts[1:]
        for s in starts
        for i in range(s, s + 8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )
