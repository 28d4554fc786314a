"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document is split at pre-token boundaries into segments of a few hundred characters. These form
the leaves of a segment tree of character and token sums, which is stored alongside the text. An
edit locates the affected leaves by character sums, re-encodes only those, and updates their
ancestors.
"""

import base64
import re
from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import zip_longest
from operator import add
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from sitewarden.llm.corpus import text_or_empty
from sitewarden.llm.tasks import Columns, add_columns
from sitewarden.operators.joins import lookup_join

# The pre-tokenization pattern for byte-level BPE vocabularies of the GPT-2 family.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 256

# No pre-token match or lookahead crosses the start of a whitespace run.
_SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \t\r\n])")
_LONG_SEGMENT = 100_000
_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"

Leaf = tuple[int, int]


def count_tokens(
    docs_df: DataFrame, ranks_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add ``n_tokens`` for ``text``, and its segment tree as ``char_sums`` and ``token_sums``.

    ``ranks_path`` points to a byte-level BPE vocabulary in tiktoken format. Existing columns with
    the output names are replaced. Returns one row per input row, without a shuffle; empty input
    gives empty output. Null and empty texts have a count of 0.
    """
    counter = docs_df.sparkSession.sparkContext.broadcast(
        _TokenCounter(ranks_path, segment_chars)
    )

    def build_trees(texts: pa.Array) -> Columns:
        trees = [
            SegmentTree.over(counter.value.leaves(text)) for text in texts.to_pylist()
        ]
        return list(zip(*[tree.as_row() for tree in trees], strict=True))

    return add_columns(docs_df, [text_or_empty()], build_trees, _TREE_SCHEMA)


def with_edits(docs_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Join rows of ``doc_id, edit_nr, start, length, replacement`` as an ``edits`` array column.

    Edits are sorted by ``edit_nr``, then by their other fields, with nulls first. Documents with
    the same ``doc_id`` get the same edits, and edits with a null ``doc_id`` match no document.
    """
    edit = struct("edit_nr", "start", "length", "replacement")
    doc_edits_df = edits_df.groupBy("doc_id").agg(
        sort_array(collect_list(edit)).alias("edits")
    )
    nested_df = docs_df.drop("edits").select("doc_id", struct("*").alias("document"))
    return lookup_join(nested_df, doc_edits_df, "doc_id").select("document.*", "edits")


def apply_edits(
    docs_df: DataFrame,
    ranks_path: str,
    segment_chars: int = SEGMENT_CHARS,
    counted: bool = False,
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update its token count and segment tree.

    Set ``counted`` if the rows already have trees from :func:`count_tokens` or this function, built
    with the same vocabulary. Otherwise, or if a tree is inconsistent with its text, the tree is
    built from scratch first and any existing tree columns are replaced.

    An edit replaces ``length`` characters at ``start`` with ``replacement``. ``start`` is 0-based
    and refers to the text after all preceding edits. Positions are clamped to the text, null fields
    default to 0 or the empty string, null edits are skipped, and null text is treated as empty.

    The ``edits`` column is dropped. ``n_tokens_before`` is the count before editing, and
    ``reencoded_chars`` is the number of characters re-encoded because of the edits. Returns one row
    per input row; empty input gives empty output.
    """
    counter = docs_df.sparkSession.sparkContext.broadcast(
        _TokenCounter(ranks_path, segment_chars)
    )

    def apply_chunk_edits(*columns: pa.Array) -> Columns:
        rows = map(counter.value.revise, *[column.to_pylist() for column in columns])
        return list(zip(*rows, strict=True))

    tree_columns = [
        col(name) if counted else lit(None).cast("array<int>")
        for name in ("char_sums", "token_sums")
    ]
    schema = f"text string, {_TREE_SCHEMA}, n_tokens_before long, reencoded_chars long"
    return add_columns(
        docs_df, [text_or_empty(), *tree_columns, "edits"], apply_chunk_edits, schema
    ).drop("edits")


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, leaves fill the second half."""

    def __init__(self, char_sums: list[int], token_sums: list[int]):
        self.chars, self.tokens = char_sums, token_sums

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from (character count, token count) leaves, padded to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes, strict=True)))
        tree._sum_above(width, 2 * width - 1)
        return tree

    def fits(self, text: str) -> bool:
        """Return whether the tree is well formed and its character total equals ``len(text)``."""
        size = len(self.chars)
        if size < 2 or size.bit_count() > 1 or size != len(self.tokens):
            return False
        return self.chars[1] == len(text) and all(
            None not in sums
            and sums[1 : size // 2] == list(map(add, sums[2::2], sums[3::2]))
            for sums in (self.chars, self.tokens)
        )

    def as_row(self) -> tuple[int, list[int], list[int]]:
        """Return ``(n_tokens, char_sums, token_sums)``."""
        return self.tokens[1], self.chars, self.tokens

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node and start offset of the leaf at ``position``, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replaced(self, first: int, last: int, leaves: list[Leaf]) -> "SegmentTree":
        """Replace leaves ``first`` to ``last`` in place, or return a new tree on overflow."""
        if len(leaves) > last - first + 1:
            old_nodes = list(zip(self.chars, self.tokens, strict=True))
            all_leaves = (
                old_nodes[len(old_nodes) // 2 : first] + leaves + old_nodes[last + 1 :]
            )
            return SegmentTree.over([leaf for leaf in all_leaves if leaf[0]])
        for node, leaf in zip_longest(range(first, last + 1), leaves, fillvalue=(0, 0)):
            self.chars[node], self.tokens[node] = leaf
        self._sum_above(first, last)
        return self

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


class _TokenCounter:
    """Counts tokens with a BPE vocabulary. The encoder is built lazily, once per Python worker."""

    def __init__(self, ranks_path: str, segment_chars: int):
        self._content = Path(ranks_path).read_bytes()
        self._segment_chars = segment_chars

    def leaves(self, text: str, min_chars: int = 0) -> list[Leaf]:
        """Split ``text`` into segments and return the character and token counts of each."""
        step = max(min_chars, self._segment_chars)
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_SPLIT_PATTERN.search(text, start + step - 1)
            stop = boundary.end() if boundary else len(text)
            leaves.append((stop - start, self._count(text[start:stop])))
            start = stop
        return leaves

    def revise(
        self,
        text: str,
        char_sums: list | None,
        token_sums: list | None,
        edits: Iterable[Mapping] | None,
    ) -> tuple:
        """Apply edits to one document.

        Returns ``(text, n_tokens, char_sums, token_sums, n_tokens_before, reencoded_chars)``.
        """
        tree = SegmentTree(char_sums or [], token_sums or [])
        if not tree.fits(text):
            tree = SegmentTree.over(self.leaves(text))
        n_tokens_before = tree.tokens[1]
        reencoded_chars = 0
        for edit in filter(None, edits or ()):
            start = min(max(edit["start"] or 0, 0), len(text))
            stop = min(start + max(edit["length"] or 0, 0), len(text))
            # Include one unchanged character on each side so both ends stay safe split points.
            first, region_start = tree.leaf_at(start - 1)
            last, region_stop = tree.leaf_at(stop)
            region_stop += tree.chars[last]
            region = (
                text[region_start:start]
                + (edit["replacement"] or "")
                + text[stop:region_stop]
            )
            text = text[:region_start] + region + text[region_stop:]
            # Let leaves grow to four times the segment size before adding new ones.
            min_chars = min(
                -(-len(region) // (last - first + 1)), 4 * self._segment_chars
            )
            tree = tree.replaced(first, last, self.leaves(region, min_chars))
            reencoded_chars += len(region)
        return text, *tree.as_row(), n_tokens_before, reencoded_chars

    def _count(self, segment: str) -> int:
        if len(segment) < _LONG_SEGMENT:
            return len(self._encoding.encode_ordinary(segment))
        # Pre-tokenize here because tiktoken's regex overflows its stack on very long pre-tokens.
        encode = self._unsplit_encoding.encode_ordinary
        return sum(
            len(encode(match[0]))
            for match in regex.finditer(PRE_TOKEN_PATTERN, segment)
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._encoding_with(PRE_TOKEN_PATTERN)

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return self._encoding_with("(?s).+")

    def _encoding_with(self, pattern: str) -> tiktoken.Encoding:
        lines = map(bytes.split, self._content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
