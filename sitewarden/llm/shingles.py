"""Build shingle (word n-gram) sets for a corpus and find the shingles shared between documents.

Most shingles occur in a single document and affect similarity only through the set size. To find
the shared ones, shingles are hash-partitioned into slices and shuffled as packed binary blocks.
Each slice then holds the complete posting list for each of its shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sitewarden.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    runs,
    mix64,
    split_as_bytes,
)
from sitewarden.llm.tasks import Columns, map_chunks, map_groups, repartition_groups
from sitewarden.llm.words import Words, window_hashes
from sitewarden.workspace import Stage, materialize_measuring

_MIN_SLICES = 64
_SLICES_PER_TASK = 4
_MIN_CHUNK_FREQUENCY = 4


@dataclass(frozen=True)
class SliceConfig:
    """Partitioning settings, which do not affect the results.

    A slice holds about ``postings`` (shingle, document) pairs. Shingles seen in at least
    ``hot_documents`` documents would cause skew, so the ``max_hot`` most frequent of them are
    broadcast and their postings are spread across all slices.
    """

    postings: int = 1_500_000
    hot_documents: int = 10_000
    max_hot: int = 1_000_000


def find_shared_shingles(
    docs_df: DataFrame, width: int, slice_config: SliceConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set size and shared shingles, as two DataFrames.

    The input has columns ``key, doc_id, text, copies``. The first result has
    ``key, doc_id, copies, size``. In the second, shingles that occur in exactly the same documents
    are merged into one ``token``. Its columns are ``key``, ``token``, ``weight`` (the number of
    merged shingles) and ``frequency`` (the token's document frequency).
    """
    stats_df, num_postings = materialize_measuring(
        map_chunks(
            docs_df.select("text", "key", "doc_id", "copies"),
            partial(_compute_shingle_stats, width),
            "key long, doc_id long, copies long, size long, shingle long, noticed long",
        ),
        F.sum("size"),
        keep=stage,
    )
    hot_shingles = (
        stats_df.groupBy("shingle")
        .agg(F.sum("noticed").alias("noticed"))
        .filter(col("noticed") >= slice_config.hot_documents)
        .orderBy(desc("noticed"), "shingle")
        .limit(slice_config.max_hot)
        .toArrow()
    )
    num_slices = max(-(-(num_postings or 0) // slice_config.postings), _MIN_SLICES)
    partitioner = docs_df.sparkSession.sparkContext.broadcast(
        _SlicePartitioner(num_slices, hot_shingles)
    )

    blocks_df = map_chunks(
        docs_df.select("text", "key"),
        lambda texts, keys: partitioner.value.pack(
            *build_shingle_sets(texts, width), keys.to_numpy()
        ),
        "slice int, keys binary, counts binary, shingles binary",
    )
    partial_weights_df = map_groups(
        repartition_groups(blocks_df, "slice", num_slices, _SLICES_PER_TASK),
        "slice",
        lambda group: partitioner.value.tokens(group),
        "key long, token long, frequency long, weight long",
    )
    return (
        stats_df.filter(col("key").isNotNull()).select(
            "key", "doc_id", "copies", "size"
        ),
        partial_weights_df.groupBy("key", "token", "frequency").agg(
            F.sum("weight").alias("weight")
        ),
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes, and the text index of each hash.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words produces a single
    shingle containing all of them.
    """
    words = Words.of(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    shingles = window_hashes(padded, width)[
        concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], counts)
    ]
    for start, stop in pairwise(sizes_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    doc_indices = sizes_to_parent_indices(counts)
    distinct_indices, _ = runs(shingles, doc_indices)
    return shingles[distinct_indices].view(np.int64), doc_indices[distinct_indices]


def _compute_shingle_stats(
    width: int, texts: pa.Array, *doc_columns: pa.Array
) -> Iterator[Columns]:
    """Yield rows with each document's set size, then rows for the chunk's frequent shingles."""
    shingles, doc_indices = build_shingle_sets(texts, width)
    yield *doc_columns, np.bincount(doc_indices, minlength=len(texts)), *[
        pa.nulls(len(texts))
    ] * 2
    shingles.sort()
    starts, counts = runs(shingles)
    is_frequent = counts >= _MIN_CHUNK_FREQUENCY
    yield *[pa.nulls(is_frequent.sum())] * 4, shingles[starts[is_frequent]], counts[
        is_frequent
    ]


@dataclass(frozen=True)
class _SlicePartitioner:
    """Assigns postings to slices. ``hot`` holds hot shingles and their frequency lower bounds."""

    slices: int
    hot: pa.Table

    def pack(
        self, shingles: np.ndarray, doc_indices: np.ndarray, keys: np.ndarray
    ) -> Iterator[Columns]:
        """Pack one block per slice: document keys, shingle counts per document, and shingles."""
        slice_ids = shingles.view(np.uint64).copy()
        hot_indices = np.flatnonzero(self._hot_rank(shingles) >= 0)
        slice_ids[hot_indices] = mix64(keys.view(np.uint64))[doc_indices[hot_indices]]
        slice_ids = ((slice_ids >> np.uint64(24)) % self.slices).astype(
            np.min_scalar_type(self.slices)
        )
        order = np.argsort(slice_ids, kind="stable")
        slice_ids = slice_ids[order]
        doc_indices = doc_indices[order]

        run_starts, counts = runs(slice_ids, doc_indices)
        block_starts, _ = runs(slice_ids[run_starts])
        yield (
            slice_ids[run_starts[block_starts]].astype(np.int32),
            split_as_bytes(keys[doc_indices[run_starts]], block_starts),
            split_as_bytes(counts.astype(np.int32), block_starts),
            split_as_bytes(shingles[order], run_starts[block_starts]),
        )

    def tokens(self, blocks: pa.Table) -> Columns:
        """Compute the weighted tokens of each document in one slice."""
        keys, counts, shingles = (
            np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
            for name, dtype in (
                ("keys", np.int64),
                ("counts", np.int32),
                ("shingles", np.int64),
            )
        )
        order = np.argsort(shingles)
        shingles = shingles[order]
        keys = np.repeat(keys, counts)[order]
        del order
        starts, sizes = runs(shingles)
        shingles = shingles[starts]
        ranks = self._hot_rank(shingles)
        is_shared = (sizes > 1) | (ranks >= 0)
        keys = keys[np.repeat(is_shared, sizes)]
        shingles = shingles[is_shared]
        sizes = sizes[is_shared]
        ranks = ranks[is_shared]

        # A token id is a hash of its document set, so it is the same in every slice.
        # A slice has only some of a hot shingle's postings, so that shingle stays a separate token.
        key_hashes = mix64(mix64(~keys.view(np.uint64)) + np.uint64(1))
        tokens = np.add.reduceat(key_hashes, sizes_to_offsets(sizes)[:-1]).view(
            np.int64
        )
        frequencies, is_hot = sizes.copy(), ranks >= 0
        tokens[is_hot], frequencies[is_hot] = (
            shingles[is_hot],
            self.hot["noticed"].to_numpy()[ranks[is_hot]],
        )

        fields = ["key", "token", "frequency"]
        table = pa.table(
            [keys, np.repeat(tokens, sizes), np.repeat(frequencies, sizes)], fields
        )
        weighted = table.group_by(fields, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [weighted[name].combine_chunks() for name in (*fields, "count_all")]

    def _hot_rank(self, shingles: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(shingles, self.hot["shingle"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
