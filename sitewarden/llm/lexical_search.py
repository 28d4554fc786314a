"""Exact BM25 search with integer scores over an inverted index stratified by document length.

Document length affects the score only through the normaliser ``m``, so documents with the same
``m`` form a stratum. Within a stratum, a term's postings are grouped into runs of equal term
frequency ``tf``, and each run shares one impact across all queries. The first run of each term
gives an upper bound on the stratum's scores. A query scans strata in descending order of upper
bound and stops once the bound falls below its top-k threshold.

The index is split into segments of bounded size, each containing slices of many strata, so frequent
terms and large strata are spread across tasks. Segments are searched in geometrically growing
waves. Each wave starts from the score thresholds of the previous ones, so in a large index most
segments scan few strata and return no candidates.
"""

import heapq
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    translate,
    when,
    xxhash64,
)

from sitewarden.llm.arrays import sizes_to_offsets, concat_ranges, runs, split_as_bytes
from sitewarden.llm.corpus import text_or_empty
from sitewarden.llm.tasks import (
    Columns,
    add_columns,
    map_batches,
    map_groups,
    repartition_groups,
)
from sitewarden.llm.words import Words
from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import (
    Stage,
    materialize_as_table,
    materialize_measuring,
    staging_area,
)

# Matches runs of ASCII letters, digits and any non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maps each byte to lowercase, or to a space if it cannot be part of a term.
_NORMALIZATION_TABLE = bytes(
    byte if re.match(TERM_PATTERN, chr(byte)) else 32 for byte in range(256)
).lower()
_SLICES_PER_SEGMENT = 8
_SEGMENTS_PER_TASK = 8
_WAVE_GROWTH = 16
_RUN_DTYPE = np.dtype([("stratum", "<u4"), ("tf", "<u4"), ("size", "<u4")])
_POSTING_DTYPE = np.dtype("<u4")
_INDEX_SCHEMA = (
    "segment long, term string, df long, runs binary, places binary,"
    " doc_ids array<long>, normalisers array<long>"
)


def build_index(
    docs: DataFrame, length_percent: int = 90, segment_terms: int = 1_500_000
) -> DataFrame:
    """Build an inverted index of all terms in ``text``. Store it as a table for :func:`search`.

    Terms are matches of ``TERM_PATTERN``, with A-Z lowercased. A document's normaliser ``m`` is
    ``100 - length_percent + floor(length_percent * term_count / mean_term_count)``.

    There is one row per ``segment`` and ``term``, with the term's ``df`` in that segment, its
    ``runs`` (stratum, ``tf`` and size, highest ``tf`` first) and ``places``, the offsets of their
    documents within the stratum. The empty term marks a header row with the segment's ``doc_ids``
    and ``normalisers``. The texts are read twice and shuffled once. ``segment_terms`` sets the
    segment size and does not affect search results.

    Texts that are null or have no terms are excluded from the index and its statistics. Rows with
    null or duplicate ids are indexed as separate documents. Other columns are ignored, and empty
    input gives an empty index.
    """
    if not 0 <= length_percent <= 100:
        raise ValueError("length_percent must be between 0 and 100")
    texts_df = docs.select(text_or_empty().alias("text"), col("doc_id").cast("long"))
    lengths_df = add_columns(
        texts_df, ["text"], lambda texts: [_count_terms(texts)], "length long"
    )
    # Safe to collect: distinct lengths sum to at most the total term count T, so there are O(sqrt(T)).
    length_histogram = lengths_df.groupBy("length").count().toArrow().sort_by("length")
    layout = _Layout.of(length_histogram, length_percent, segment_terms)
    broadcast_layout = docs.sparkSession.sparkContext.broadcast(layout)

    def assign_segments(texts: pa.Array, salts: pa.Array) -> Columns:
        return broadcast_layout.value.place(_count_terms(texts), salts.to_numpy())

    salt = xxhash64("doc_id", "text")
    assigned_df = add_columns(
        texts_df, ["text", salt], assign_segments, "normaliser long, segment int"
    )
    partitioned_df = repartition_groups(
        assigned_df, "segment", layout.segments, _SEGMENTS_PER_TASK
    )
    build_segments = partial(_index_partition, 16 * segment_terms)
    return map_batches(
        partitioned_df.sortWithinPartitions("segment"), build_segments, _INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = 10,
    saturation: int = 8,
    block_terms: int = 500_000,
    first_wave: int | None = None,
) -> DataFrame:
    """Return the ``top`` hits per query as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``item_id`` and ``text``. With ``N`` indexed documents, a term with
    document frequency ``df`` has the IDF weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A score
    is the sum, over distinct query terms, of the weight times the impact
    ``10^9 tf div (1000 tf + saturation m)``, so ``saturation`` is ten times BM25's k1. Only
    positive scores are returned. Ties are broken by ascending ``doc_id``, nulls last.

    Rows with the same ``item_id``, including null, are merged into one query. Null or empty texts
    match nothing, long texts are not truncated, and other columns are ignored. Queries are
    broadcast in blocks of about ``block_terms`` terms. Each block searches the whole index,
    starting with ``first_wave`` segments (default: two per core). Neither setting affects results.
    """
    if first_wave is None:
        first_wave = 2 * index.sparkSession.sparkContext.defaultParallelism
    if min(top, first_wave) < 1 or saturation < 0:
        raise ValueError(
            "top and first_wave must be positive, and saturation not negative"
        )
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = array_append(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0), "")
    query_terms = queries.select("item_id", explode(terms).alias("term")).distinct()
    with staging_area(index.sparkSession, "search") as stage:
        query_terms, num_terms = materialize_measuring(
            query_terms, F.count("*"), keep=stage
        )
        postings, num_docs, num_segments = materialize_measuring(
            lookup_join(
                index, stage(query_terms.select("term").distinct()), "term", "left_semi"
            ),
            F.sum(when(col("term") == "", col("df"))),
            count_if(col("term") == ""),
            keep=stage,
        )
        idf = log(lit(2.0 * (num_docs or 0) + 2) / (2 * F.sum("df") + 1))
        weights = postings.groupBy("term").agg(floor(1000 * idf).alias("weight"))
        weighted_terms = stage(
            lookup_join(query_terms.filter(col("term") != ""), weights, "term", "inner")
        )

        num_blocks = num_terms // block_terms + 1
        block_id = pmod(xxhash64("item_id"), lit(num_blocks))
        waves = _split_into_waves(postings, num_segments, first_wave)
        search_block = partial(_search_block, waves, top, saturation, stage)
        block_results = [
            search_block(weighted_terms.filter(block_id == i))
            for i in range(num_blocks)
        ]
        return materialize_as_table(reduce(DataFrame.union, block_results))


def _split_into_waves(
    postings: DataFrame, num_segments: int, first_wave: int
) -> list[tuple[DataFrame, int]]:
    """Return each wave's postings and segment count. The last wave gets all remaining segments."""
    waves, start, stop = [], 0, first_wave
    while 2 * stop <= num_segments:
        waves.append(
            (postings.filter(col("segment").between(start, stop - 1)), stop - start)
        )
        start, stop = stop, stop * _WAVE_GROWTH
    return [*waves, (postings.filter(col("segment") >= start), num_segments - start)]


def _search_block(
    waves: list[tuple[DataFrame, int]],
    top: int,
    saturation: int,
    stage: Stage,
    weighted_terms: DataFrame,
) -> DataFrame:
    terms_by_query = weighted_terms.groupBy("item_id").agg(
        collect_list(struct("term", "weight")).alias("t")
    )
    queries = terms_by_query.select("item_id", "t.term", "t.weight").toArrow()
    broadcast = weighted_terms.sparkSession.sparkContext.broadcast
    broadcast_queries = broadcast(queries)
    lookup_terms = weighted_terms.select(
        explode(array("term", lit(""))).alias("term")
    ).distinct()

    def find_candidates(
        postings: DataFrame, num_segments: int, thresholds: dict[int, int]
    ) -> DataFrame:
        matched_postings = lookup_join(postings, lookup_terms, "term", "left_semi")
        broadcast_thresholds = broadcast(thresholds)
        return map_groups(
            repartition_groups(
                matched_postings, "segment", num_segments, _SEGMENTS_PER_TASK
            ),
            "segment",
            lambda rows: _Segment(rows, saturation).search_all(
                broadcast_queries.value, top, broadcast_thresholds.value
            ),
            f"item long, item_id {dict(weighted_terms.dtypes)['item_id']}, doc_id long, score long",
        )

    def select_top_hits(candidates: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("item").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked_df = candidates.withColumn("rank", row_number().over(rank_window))
        return stage(ranked_df.filter(col("rank") <= top))

    top_hits = select_top_hits(find_candidates(*waves[0], {}))
    for wave in waves[1:]:
        thresholds = dict(
            top_hits.filter(col("rank") == top).select("item", "score").collect()
        )
        top_hits = select_top_hits(
            top_hits.drop("rank").union(find_candidates(*wave, thresholds))
        )
    return top_hits.select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class _Layout:
    """Assigns slices of the corpus, ordered by document length, to segments round-robin."""

    lengths: np.ndarray
    normalisers: np.ndarray
    bounds: np.ndarray
    slice_terms: int
    segments: int

    @classmethod
    def of(
        cls, histogram: pa.Table, length_percent: int, segment_terms: int
    ) -> "_Layout":
        lengths, counts = (column.to_numpy() for column in histogram.columns)
        num_docs = int(counts[lengths > 0].sum())
        total_terms = max(int(lengths @ counts), 1)
        scaled_lengths = [
            length_percent * length * num_docs // total_terms
            for length in lengths.tolist()
        ]
        offsets = sizes_to_offsets((lengths + 1) * counts)
        return cls(
            lengths,
            np.array(scaled_lengths, np.int64) + 100 - length_percent,
            offsets,
            max(segment_terms // _SLICES_PER_SEGMENT, 1),
            int(offsets[-1]) // segment_terms + 1,
        )

    def place(self, lengths: np.ndarray, salts: np.ndarray) -> Columns:
        """Return each document's normaliser and segment id, given its term count and salt."""
        bins = np.searchsorted(self.lengths, lengths)
        positions = self.bounds[bins] + salts % (
            self.bounds[bins + 1] - self.bounds[bins]
        )
        return self.normalisers[bins], positions // self.slice_terms % self.segments


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated, lowercased bytes with separators as spaces, and the text offsets."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        b"".join(texts.cast(pa.binary()).to_pylist()).translate(_NORMALIZATION_TABLE),
        offsets,
    )


def _count_terms(texts: pa.Array) -> np.ndarray:
    data, offsets = _normalize_texts(texts)
    is_term_byte = np.frombuffer(data + b" ", np.uint8) != 32
    is_term_start = is_term_byte.copy()
    is_term_start[1:] &= ~is_term_byte[:-1]
    is_term_start[offsets] = is_term_byte[offsets]
    return np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))


def _index_partition(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Index each segment in a partition, splitting any that duplicate rows have made oversized."""
    buffer = []
    buffered_bytes = 0
    current_segment = None
    split_index = 0
    for batch in batches:
        segment_ids = batch["segment"].to_numpy()
        for start, count in zip(*runs(segment_ids), strict=True):
            if buffer and (
                segment_ids[start] != current_segment or buffered_bytes > max_bytes
            ):
                yield from _index_segment(
                    current_segment + (split_index << 32), pa.Table.from_batches(buffer)
                )
                buffer = []
                buffered_bytes = 0
                split_index = (
                    split_index + 1 if segment_ids[start] == current_segment else 0
                )
            current_segment = int(segment_ids[start])
            buffer.append(batch.slice(start, count))
            buffered_bytes += buffer[-1].nbytes
    if buffer:
        yield from _index_segment(
            current_segment + (split_index << 32), pa.Table.from_batches(buffer)
        )


def _index_segment(segment_id: int, docs: pa.Table) -> Iterator[Columns]:
    data, text_offsets = _normalize_texts(docs["text"].combine_chunks())
    buffers = [None, pa.py_buffer(text_offsets.astype(np.int32)), pa.py_buffer(data)]
    words = Words.of(pa.Array.from_buffers(pa.string(), len(docs), buffers))
    row_indices = pc.sort_indices(
        docs, [("normaliser", "ascending"), ("doc_id", "ascending")]
    )
    row_indices = row_indices.to_numpy()[words.counts[row_indices.to_numpy()] > 0]
    if not len(row_indices):
        return
    normalisers = docs["normaliser"].to_numpy()[row_indices]
    doc_ids = docs["doc_id"].take(row_indices).to_pylist()
    yield [segment_id], [""], [len(row_indices)], [b""], [b""], [doc_ids], [normalisers]

    doc_indices = np.zeros(len(docs), np.int64)
    doc_indices[row_indices] = np.arange(len(row_indices))
    term_doc_keys = np.sort(
        words.codes.astype(np.int64) << 32 | doc_indices[words.owners]
    )
    key_starts, tfs = runs(term_doc_keys)
    term_ids = term_doc_keys[key_starts] >> 32
    doc_indices = term_doc_keys[key_starts] & 0xFFFFFFFF
    stratum_starts, stratum_sizes = runs(normalisers)
    strata = np.repeat(np.arange(len(stratum_starts)), stratum_sizes)[doc_indices]

    # Postings are already sorted by term and stratum, so only reorder them within those groups.
    _, group_sizes = runs(term_ids, strata)
    order = np.argsort(
        np.repeat(np.arange(len(group_sizes)) << 32, group_sizes) - tfs, kind="stable"
    )
    tfs = tfs[order]
    doc_offsets = (doc_indices - stratum_starts[strata])[order]
    run_starts, run_sizes = runs(term_ids, strata, tfs)
    run_records = (
        np.column_stack([strata[run_starts], tfs[run_starts], run_sizes])
        .astype(_POSTING_DTYPE)
        .view(_RUN_DTYPE)
    )
    first_runs, _ = runs(term_ids[run_starts])
    yield (
        np.full(len(first_runs), segment_id),
        words.vocabulary,
        np.add.reduceat(run_sizes, first_runs),
        split_as_bytes(run_records.ravel(), first_runs),
        split_as_bytes(doc_offsets.astype(_POSTING_DTYPE), run_starts[first_runs]),
        *[pa.nulls(len(first_runs))] * 2,
    )


class _Segment:
    """In-memory postings for a subset of one segment's terms, with a precomputed impact per run."""

    def __init__(self, rows: pa.Table, saturation: int):
        [header] = rows.filter(pc.equal(rows["term"], "")).to_pylist()
        self._doc_ids = pa.array(header["doc_ids"], pa.int64())
        self._id_ranks = (
            pc.rank(self._doc_ids, tiebreaker="first").to_numpy().astype(np.int64)
        )
        normalisers = np.array(header["normalisers"])
        self._stratum_starts, self._stratum_sizes = runs(normalisers)

        self._terms = rows["term"].combine_chunks()
        self._term_bounds = sizes_to_offsets(
            pc.binary_length(rows["runs"]).to_numpy() // _RUN_DTYPE.itemsize
        )
        run_records = np.frombuffer(b"".join(rows["runs"].to_pylist()), _RUN_DTYPE)
        self._strata, tfs, self._sizes = (
            run_records[name].astype(np.int64) for name in _RUN_DTYPE.names
        )
        self._starts = sizes_to_offsets(self._sizes)
        self._places = np.frombuffer(
            b"".join(rows["places"].to_pylist()), _POSTING_DTYPE
        )
        damping = saturation * normalisers[self._stratum_starts]
        self._impacts = 1_000_000_000 * tfs // (1000 * tfs + damping[self._strata])

    def search_all(
        self, queries: pa.Table, top: int, thresholds: dict[int, int]
    ) -> Columns:
        """Return each query's top hits as query index, ``item_id``, ``doc_id`` and ``score``.

        ``thresholds`` maps a query index to the minimum score that can still enter its results.
        Hits equal to the threshold are included because they may win the tie-break.
        """
        term_ids = (
            pc.index_in(pc.list_flatten(queries["term"]), self._terms)
            .fill_null(-1)
            .to_numpy()
        )
        weights = pc.list_flatten(queries["weight"]).to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(queries["term"]).to_numpy())
        hits = []
        for query_index in range(len(queries)):
            matched = offsets[query_index] + np.flatnonzero(
                term_ids[offsets[query_index] : offsets[query_index + 1]] >= 0
            )
            top_hits = self.search(
                term_ids[matched], weights[matched], top, thresholds.get(query_index, 1)
            )
            hits += [
                (query_index, doc_index, score) for score, _, doc_index in top_hits
            ]
        query_indices, doc_indices, scores = np.array(hits, np.int64).reshape(-1, 3).T
        item_ids = queries["item_id"].combine_chunks().take(query_indices)
        return query_indices, item_ids, self._doc_ids.take(doc_indices), scores

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, top: int, threshold: int = 1
    ) -> list:
        """Return one query's top hits, each as [score, negated id rank, document index]."""
        run_counts = self._term_bounds[term_ids + 1] - self._term_bounds[term_ids]
        run_indices = concat_ranges(self._term_bounds[term_ids], run_counts)
        run_scores = np.repeat(weights, run_counts) * self._impacts[run_indices]
        strata = self._strata[run_indices]
        top_runs, _ = runs(np.repeat(term_ids, run_counts), strata)
        upper_bounds = np.zeros(len(self._stratum_starts), np.int64)
        np.add.at(upper_bounds, strata[top_runs], run_scores[top_runs])

        runs_by_stratum = np.argsort(strata, kind="stable")
        stratum_offsets = sizes_to_offsets(
            np.bincount(strata, minlength=len(upper_bounds))
        )
        top_hits = []
        for stratum in np.argsort(-upper_bounds).tolist():
            if upper_bounds[stratum] < threshold:
                break
            stratum_runs = runs_by_stratum[
                stratum_offsets[stratum] : stratum_offsets[stratum + 1]
            ]
            scores = self.scores(
                stratum, run_indices[stratum_runs], run_scores[stratum_runs]
            )
            doc_offsets = np.flatnonzero(scores >= threshold)
            if len(doc_offsets):
                doc_offsets = doc_offsets[
                    np.argsort(-scores[doc_offsets], kind="stable")[:top]
                ]
                doc_indices = doc_offsets + self._stratum_starts[stratum]
                candidates = np.column_stack(
                    [scores[doc_offsets], -self._id_ranks[doc_indices], doc_indices]
                )
                top_hits = heapq.nlargest(top, top_hits + candidates.tolist())
                threshold = top_hits[-1][0] if len(top_hits) == top else threshold
        return top_hits

    def scores(
        self, stratum: int, run_indices: np.ndarray, run_scores: np.ndarray
    ) -> np.ndarray:
        """Sum the score contributions of the given runs for each document in a stratum."""
        scores = np.zeros(self._stratum_sizes[stratum], np.int64)
        run_sizes = self._sizes[run_indices]
        np.add.at(
            scores,
            self._places[concat_ranges(self._starts[run_indices], run_sizes)],
            np.repeat(run_scores, run_sizes),
        )
        return scores
