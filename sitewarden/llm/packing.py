"""Pack tokenised documents, in id order, into sequences of bounded length.

The corpus is treated as one token stream, and dynamic programming chooses the cut points that
minimise padding plus truncation penalties. For parallelism, the stream is first partitioned into
blocks of about two million tokens, regardless of document count. This can leave the last sequence
of each block underfilled, but that is only one of several hundred.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, length, lit, pmod, xxhash64

from sitewarden.llm.arrays import sizes_to_offsets, concat_ranges
from sitewarden.llm.corpus import text_or_empty
from sitewarden.llm.tasks import Columns, add_columns, map_batches, repartition_groups
from sitewarden.llm.word_encoder import TOKEN_ID, WordEncoder
from sitewarden.workspace import materialize_as_table, materialize_measuring

# Sentence-ending punctuation, alone or followed by a closing quote or bracket.
SENTENCE_TERMINATORS = (
    ".",
    "!",
    "?",
    "...",
    "!!",
    "?!",
    '."',
    '!"',
    '?"',
    ".)",
    "。",
    "！",
    "？",
    "।",
)

_MARKS_PER_BLOCK = 8
_MAX_BLOCKS = 250_000
_BLOCKS_PER_TASK = 8
_BYTES_AT_ONCE = 1 << 22
_BYTES_PER_DOCUMENT = 128
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)


@dataclass(frozen=True)
class PackingCosts:
    """Cost model for choosing cut points. Penalties are measured in padding tokens.

    A cut between documents is free, and one between sentences costs ``sentence_penalty``. Only
    sentences longer than ``longest_sentence`` tokens may be split, at a cost of ``forced_penalty``.
    """

    window: int = 4096
    sentence_penalty: int = 64
    forced_penalty: int = 256
    longest_sentence: int = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    costs: PackingCosts = PackingCosts(),
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece in each sequence.

    Each ``text`` is encoded in full with a ``tokenizers`` file that ignores whitespace, and
    ``eos_id`` is appended. The output columns are ``doc_id``; the piece's ``start``, ``length`` and
    ``token_ids`` (little-endian 32-bit); ``doc_tokens``; and ``sequence_id`` and ``offset``, which
    locate the piece. Sequence ids increase with document ids, may have gaps, and do not depend on
    the partitioning.

    A null or empty text encodes to just ``eos_id``, and a long text spans multiple sequences. Every
    row is packed: null ids come first, and rows with duplicate ids are adjacent. Other columns are
    ignored, and empty input gives empty output. Token ids are materialised to avoid encoding any
    text twice, and are shuffled once.
    """
    encoder = WordEncoder.load(tokenizer_path)
    terminator_ids = encoder.last_ids(SENTENCE_TERMINATORS)
    sc = docs.sparkSession.sparkContext
    broadcast_encoder = sc.broadcast(encoder)
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    encoded_df = add_columns(
        texts_df,
        ["text"],
        lambda texts: [broadcast_encoder.value.encode(texts, eos_id)],
        "ids binary",
    ).select(
        "doc_id",
        "ids",
        coalesce("doc_id", lit(-(2**63))).alias("place"),
        xxhash64("ids").alias("salt"),
        floor(length("ids") / TOKEN_ID.itemsize).alias("tokens"),
    )
    encoded_df, total_tokens = materialize_measuring(
        encoded_df, F.sum("tokens"), keep=materialize_as_table
    )
    broadcast_blocks = sc.broadcast(
        _Blocks.of(encoded_df, total_tokens or 0, block_tokens)
    )

    def assign_blocks(sort_keys: pa.Array, salts: pa.Array) -> Columns:
        return [broadcast_blocks.value.numbers(sort_keys.to_numpy(), salts.to_numpy())]

    assigned_df = add_columns(encoded_df, ["place", "salt"], assign_blocks, "block int")
    sorted_df = repartition_groups(
        assigned_df.select("block", "doc_id", "ids"),
        "block",
        broadcast_blocks.value.count,
        _BLOCKS_PER_TASK,
    ).sortWithinPartitions("block", "doc_id", "ids")
    return map_batches(
        sorted_df, partial(_pack_partition, terminator_ids, costs), _PIECE_SCHEMA
    )


def choose_cuts(
    positions: list[int], penalties: list[int], window: int, has_more: bool = False
) -> list[int]:
    """Return the minimum-cost cuts among the ascending ``positions``, from the first to the last.

    A sequence from i to j costs ``window - (j - i) + penalty[j]``, so the best i for j minimises
    ``cost[i] + i`` over a sliding window. A monotonic queue finds it in amortised constant time.

    If ``has_more`` is set, more tokens follow, so the final cut is the cheapest in the last window.
    """
    queue = deque([(positions[0], positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        while queue[0][1] < position - window:
            queue.popleft()
        min_value, predecessors[position] = queue[0]
        value = min_value + window + penalty
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position))
    cheapest_cut = min(reversed(queue), key=lambda entry: entry[0] - entry[1])[1]
    cuts = [cheapest_cut if has_more else positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


class _PendingDocument(NamedTuple):
    """A document's token ids that are not yet packed, and their start offset in the document."""

    doc_id: int | None
    ids: bytes
    start: int = 0


def _pack_partition(
    terminator_ids: list[int], costs: PackingCosts, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    next_sequence_id, carryover = 0, []
    for block_id, new_documents, has_more in _iter_document_batches(batches):
        documents = carryover + new_documents
        token_bytes = b"".join(doc.ids for doc in documents)
        doc_offsets = sizes_to_offsets(
            [len(doc.ids) // TOKEN_ID.itemsize for doc in documents]
        )
        doc_origins = doc_offsets[:-1] - [doc.start for doc in documents]
        sentence_ends = (
            np.flatnonzero(
                np.isin(np.frombuffer(token_bytes, TOKEN_ID), terminator_ids)
            )
            + 1
        )
        cuts = np.array(
            choose_cuts(
                *_candidate_cuts(doc_offsets, sentence_ends, costs),
                costs.window,
                has_more,
            )
        )

        piece_offsets = np.union1d(doc_offsets, cuts)
        doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
        sequence_indices = np.searchsorted(cuts, piece_offsets[:-1], side="right") - 1
        first_sequence_id = max(next_sequence_id, block_id << 32)
        next_sequence_id = first_sequence_id + len(cuts) - 1
        doc_ids = [documents[i].doc_id for i in doc_indices]
        token_ids = [
            token_bytes[start:end]
            for start, end in pairwise((piece_offsets * TOKEN_ID.itemsize).tolist())
        ]
        starts = piece_offsets[:-1] - doc_origins[doc_indices]
        sequence_columns = (
            first_sequence_id + sequence_indices,
            piece_offsets[:-1] - cuts[sequence_indices],
        )
        piece_columns = (
            doc_ids,
            starts,
            np.diff(piece_offsets),
            token_ids,
            (doc_offsets[1:] - doc_origins)[doc_indices],
            *sequence_columns,
        )

        num_packed = np.searchsorted(piece_offsets, cuts[-1])
        carryover = list(
            map(
                _PendingDocument,
                doc_ids[num_packed:],
                token_ids[num_packed:],
                starts[num_packed:],
            )
        )
        yield [column[:num_packed] for column in piece_columns]


def _iter_document_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[_PendingDocument], bool]]:
    """Yield memory-bounded batches as (block id, documents, whether the block has more)."""
    current_block = None
    documents = []
    buffered_bytes = 0
    for batch in batches:
        for block_id, doc_id, token_ids in zip(*batch.columns, strict=True):
            if documents and (
                block_id.as_py() != current_block or buffered_bytes >= _BYTES_AT_ONCE
            ):
                yield current_block, documents, block_id.as_py() == current_block
                documents, buffered_bytes = [], 0
            current_block = block_id.as_py()
            documents.append(_PendingDocument(doc_id.as_py(), token_ids.as_py()))
            buffered_bytes += len(documents[-1].ids) + _BYTES_PER_DOCUMENT
    if documents:
        yield current_block, documents, False


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> tuple[list, list]:
    """Return candidate cut positions and their penalties, given document and sentence boundaries."""
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    step = min(costs.longest_sentence, costs.window)
    forced_counts = np.maximum(np.diff(boundaries) - 1, 0) // step
    forced_cuts = np.repeat(boundaries[:-1], forced_counts) + step * concat_ranges(
        np.ones_like(forced_counts), forced_counts
    )
    penalties = np.repeat(
        [0, costs.sentence_penalty, costs.forced_penalty],
        [len(doc_offsets), len(sentence_ends), len(forced_cuts)],
    )
    positions, first_indices = np.unique(
        np.concatenate([doc_offsets, sentence_ends, forced_cuts]), return_index=True
    )
    return positions.tolist(), penalties[first_indices].tolist()


@dataclass(frozen=True)
class _Blocks:
    """Range-partitions document ids into blocks with roughly equal token counts.

    Boundaries come from marks, a hash-based sample of ids weighted by token count. An id with many
    rows gets many marks, and its rows are salted across their blocks. Marks are capped at about
    ``_MARKS_PER_BLOCK * _MAX_BLOCKS`` so that they can be broadcast. Beyond that, blocks grow
    instead, which only reduces padding.
    """

    places: np.ndarray
    marks_before: np.ndarray

    @classmethod
    def of(
        cls, encoded_df: DataFrame, total_tokens: int, block_tokens: int
    ) -> "_Blocks":
        tokens_per_mark = max(
            max(block_tokens, total_tokens // _MAX_BLOCKS) // _MARKS_PER_BLOCK, 1
        )
        dithered_tokens = F.sum("tokens") + pmod(
            xxhash64("place"), lit(tokens_per_mark)
        )
        mark_count = floor(dithered_tokens / tokens_per_mark).alias("marks")
        marks_by_key = (
            encoded_df.groupBy("place")
            .agg(mark_count)
            .filter("marks > 0")
            .toArrow()
            .sort_by("place")
        )
        return cls(
            marks_by_key["place"].to_numpy(),
            sizes_to_offsets(marks_by_key["marks"].to_numpy()),
        )

    @property
    def count(self) -> int:
        return int(self.marks_before[-1]) // _MARKS_PER_BLOCK + 1

    def numbers(self, sort_keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        mark_starts = self.marks_before[
            np.searchsorted(self.places, sort_keys, side="left")
        ]
        mark_ends = self.marks_before[
            np.searchsorted(self.places, sort_keys, side="right")
        ]
        return (
            mark_starts + salts % np.maximum(mark_ends - mark_starts, 1)
        ) // _MARKS_PER_BLOCK
