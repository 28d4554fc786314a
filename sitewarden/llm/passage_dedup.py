"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of ``length`` bytes, and its anchor (minimizer) is the shorter substring
inside it with the lowest hash. Equal windows have equal anchors, so texts are split into
overlapping regions whose windows share an anchor, regions are sharded by anchor, and each shard's
suffix array finds all of its repeats. No repeat is missed across shards, and each shard stays small
enough for one task to sort:

- a region whose anchor occurs only once in the corpus cannot contain a repeat and is filtered out;
- identical regions are deduplicated before sharding and carry an occurrence count;
- the regions of an anchor that is still skewed are split recursively with a longer anchor, up to
  the full window length.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sitewarden.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    runs,
    mix64,
)
from sitewarden.llm.corpus import corpus_staging, assign_document_keys, text_or_empty
from sitewarden.llm.suffix_array import build_plcp_array, build_suffix_array
from sitewarden.llm.tasks import Columns, map_chunks, map_groups
from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import Stage, materialize_as_table, materialize_measuring

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Matching runs on the UTF-8 bytes of the original texts. All occurrences are removed, including
    the first, even if they overlap or are in the same document. Matches never cross document
    boundaries. Adds these columns, replacing any of the same name:

    - ``removed_spans``: the maximal removed ranges, as byte offsets ``start`` and ``stop``;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as text, with partial characters and any U+FFFD trimmed
      from the ends of each segment.

    Returns one row per input row. A null text is treated as empty but its ``kept_text`` stays null,
    and a text shorter than ``length`` is never changed. Rows with a null or duplicate id are treated
    as ordinary documents, so a duplicate row counts as a repeat. Long texts are not truncated, and
    empty input returns no rows.
    """
    if not 0 < length <= 1 << 20:
        raise ValueError("length must be between 1 and 2**20")
    with corpus_staging(docs.sparkSession, "passages") as stage:
        key, distinct_docs = assign_document_keys(docs)
        texts = distinct_docs.select(
            col("text").cast("binary").alias("data"), "key", "copies"
        )
        spans = _find_repeated_spans(texts, length, length * 5 // 6, shard_bytes, stage)
        sorted_spans = sort_array(collect_list(struct("start", "stop")))
        spans_by_key = materialize_as_table(
            spans.groupBy("key").agg(sorted_spans.alias("spans"))
        )

    keyed_docs = docs.drop("removed_spans").select(
        key.alias("key"), struct("*").alias("document")
    )
    empty_spans = array().cast(spans_by_key.schema["spans"].dataType)
    docs_with_spans = lookup_join(
        keyed_docs, _hint_hash_join(spans_by_key), "key"
    ).select("document.*", coalesce("spans", empty_spans).alias("removed_spans"))
    parts = _parts_between(text_or_empty().cast("binary"), col("removed_spans"))
    valid_parts = transform(
        parts, lambda part: btrim(make_valid_utf8(part), lit("\ufffd"))
    )
    is_unchanged = F.size("removed_spans") == 0
    return docs_with_spans.withColumns(
        {
            "kept_bytes": array_join(parts, "").cast("binary"),
            "kept_text": when(is_unchanged, col("text")).otherwise(
                array_join(valid_parts, "")
            ),
        }
    )


def _hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with this narrow table as the build side, to avoid sorting the texts.

    The table grows with the corpus and expands to many times its stored size, so a broadcast join
    is not suitable either.
    """
    return df.hint("shuffle_hash")


def _parts_between(data: Column, spans: Column) -> Column:
    """Return the segments outside the spans, as strings that may not be valid UTF-8."""

    def slice_parts(bound_data: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], F.length(bound_data))
        return zip_with(
            starts, stops, lambda a, b: substr(bound_data, a + 1, b - a).cast("string")
        )

    # Bind the bytes to a lambda argument so they are evaluated once rather than once per span.
    return transform(array(data), slice_parts)[0]


def _find_repeated_spans(
    texts: DataFrame, length: int, slack: int, shard_bytes: int, stage: Stage
) -> DataFrame:
    """Return ``key, start, stop`` of repeats in ``data``, with anchors of ``length - slack`` bytes."""
    regions = stage(
        map_chunks(
            texts,
            partial(_extract_regions, length, slack),
            f"key {dict(texts.dtypes)['key']}, start int, size int, anchor long, digest binary,"
            " copies long, sightings long",
        )
    )
    anchor_counts = regions.groupBy("anchor").agg(F.sum("sightings").alias("total"))
    candidates = stage(
        lookup_join(regions, anchor_counts.filter("total > 1"), "anchor", "left_semi")
    )
    distinct_regions, total_bytes = materialize_measuring(
        _deduplicate_regions(candidates, texts), F.sum("size"), keep=stage
    )

    skewed_results = []
    anchor_sizes = distinct_regions.groupBy("anchor").agg(F.sum("size").alias("load"))
    skewed_anchors = anchor_sizes.filter(col("load") > shard_bytes // 4)
    if slack and not (skewed_anchors := stage(skewed_anchors)).isEmpty():
        skewed_regions = stage(
            lookup_join(distinct_regions, skewed_anchors, "anchor", "left_semi").select(
                "data", col("digest").alias("key"), "copies"
            )
        )
        skewed_results.append(
            stage(
                _find_repeated_spans(
                    skewed_regions, length, slack // 8, shard_bytes, stage
                )
            )
        )
        distinct_regions = lookup_join(
            distinct_regions, skewed_anchors, "anchor", "left_anti"
        )

    shard = pmod(xxhash64("anchor"), lit((total_bytes or 0) // shard_bytes + 1))
    sharded = distinct_regions.select(shard.alias("shard"), "digest", "copies", "data")
    repeats = map_groups(
        sharded,
        "shard",
        partial(_search_shard, length),
        "digest binary, first int, last int",
    )
    for skewed_repeats in skewed_results:
        repeats = repeats.union(skewed_repeats)
    spans = lookup_join(candidates, repeats, "digest", "inner").select(
        "key",
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last")).alias("stop"),
    )
    return _merge_overlapping_spans(spans)


def _deduplicate_regions(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct region, with its bytes read from one of its occurrences."""
    region = struct("at.start", "size", "digest", "anchor", "copies")
    regions_by_key = (
        regions.groupBy("digest", "anchor", "size")
        .agg(F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("at"))
        .groupBy("at.key")
        .agg(collect_list(region).alias("all"))
    )
    joined = texts.join(_hint_hash_join(regions_by_key), "key").select(
        "data", inline(sort_array("all"))
    )
    data = substr("data", col("start") + 1, "size")
    return joined.select("digest", "anchor", "size", "copies", data.alias("data"))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _extract_regions(
    length: int, slack: int, texts: pa.Array, keys: pa.Array, copies: pa.Array
) -> Iterator[Columns]:
    rows, batch_results, digests = [], [], []
    for row, data in enumerate(texts.to_pylist()):
        for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
            batch = data[offset : offset + _WINDOWS_PER_BATCH + length - 1]
            starts, stops, anchors, anchor_repeated = _find_anchored_regions(
                batch, length, slack
            )
            rows += [row] * len(starts)
            batch_results.append(
                (starts + offset, stops - starts, anchors, anchor_repeated)
            )
            spans = zip(starts.tolist(), stops.tolist(), strict=True)
            digests += [blake2b(batch[a:b], digest_size=16).digest() for a, b in spans]
    if rows:
        starts, sizes, anchors, anchor_repeated = map(
            np.concatenate, zip(*batch_results, strict=True)
        )
        anchors = anchors.view(np.int64)
        counts = copies.to_numpy()[rows]
        yield keys.take(
            rows
        ), starts, sizes, anchors, digests, counts, counts + anchor_repeated


def _find_anchored_regions(
    data: bytes, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return each region's start, stop and anchor, and whether the anchor repeats within it."""
    hashes = _hash_windows(data, length - slack)
    # Pack the position into the low bits so the sliding-window minimum also gives the argmin.
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_shifts(1, slack + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    positions = (minimizers & _POSITION_MASK).view(np.int64)
    anchors = hashes[positions]

    starts, window_counts = runs(anchors)
    if (
        window_counts.max() > length
    ):  # Periodic text can keep the same anchor indefinitely.
        num_splits = -(-window_counts // length)
        starts = np.repeat(starts, num_splits) + length * concat_ranges(
            np.zeros_like(starts), num_splits
        )
        window_counts = np.diff(starts, append=len(anchors))
    last_windows = starts + window_counts - 1
    return (
        starts,
        last_windows + length,
        anchors[starts],
        positions[starts] != positions[last_windows],
    )


def _hash_windows(data: bytes, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``size`` bytes."""
    width = 8 if size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    for step in _doubling_shifts(width, size):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def _doubling_shifts(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a window from ``width`` to exactly ``target`` by doubling."""
    while width < target:
        step = min(width, target - width)
        yield step
        width += step


def _search_shard(length: int, shard: pa.Table) -> Columns:
    """Return the byte spans covered by repeated windows in each region of a shard."""
    regions = shard["data"].to_pylist()
    sizes = np.array([len(region) + 1 for region in regions])
    offsets = sizes_to_offsets(sizes)
    # Add 2 to each byte to reserve 1 for the separator and 0 for the terminating sentinel.
    text = np.frombuffer(b"\0".join([*regions, b""]), np.uint8) + np.uint16(2)
    text[offsets[1:] - 1] = 1
    text[-1] = 0

    suffix_array = build_suffix_array(text)
    is_repeated = build_plcp_array(text, suffix_array) >= length
    is_repeated[suffix_array[:-1][is_repeated[suffix_array[1:]]]] = True
    is_repeated |= np.repeat(shard["copies"].to_numpy() > 1, sizes)

    window_starts = concat_ranges(offsets[:-1], sizes - length)
    mask = is_repeated[window_starts]
    window_starts = window_starts[mask]
    region_indices = sizes_to_parent_indices(sizes - length)[mask]
    run_starts, run_lengths = runs(window_starts - np.arange(len(window_starts)))
    region_indices = region_indices[run_starts]
    starts = window_starts[run_starts] - offsets[region_indices]
    return (
        shard["digest"].combine_chunks().take(region_indices),
        starts,
        starts + run_lengths + length - 1,
    )
