"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field. The first pass
therefore computes each byte range's final quote state for both possible initial states. Chaining
these results gives the actual initial state of every range. The second pass assembles lines into
records within each partition, so only records that cross a range boundary are shuffled.

As in Spark's own reader, a quote opens a quoted field only at the start of a field. An inch mark in
an unquoted field therefore does not affect the quote state.
"""

import itertools
import re
import sys
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    assert_true,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    from_csv,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, StructType

from sitewarden.operators.columns import with_computed_columns
from sitewarden.schemas import TEXT
from sitewarden.sources import filesystem
from sitewarden.workspace import create_session_folder

# Serialize this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum record size in bytes, since each record is assembled in a single task. Exceeding it is an
# error and most likely indicates an unclosed quote.
LONGEST_RECORD = 512 << 20

_QUOTED = '"(?:[^"]++|"")*+'
_ENDS_WITHIN_QUOTES = rf'^(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
_MIN_RANGE_BYTES = 1 << 16
_WHOLE_FILE_BYTES = 1 << 42

# ``part_of`` is null for a complete record. For a fragment, it is the range where the record began.
_PIECES_SCHEMA = pa.schema(
    [("record", pa.binary()), ("part_of", pa.int64()), ("range_nr", pa.int64())]
)


class _RangeStart(NamedTuple):
    """Parser state at the start of a range. A file header continues a negative-numbered range."""

    number: int
    within_quotes: bool
    continues: int | None


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum file split size in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Return glob-escaped paths of non-blank files, grouped by header line and sorted by name.

    Runs one task per file, which reads only the beginning of that file.
    """
    session = _create_fixed_split_session(spark, _WHOLE_FILE_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", _WHOLE_FILE_BYTES)
    line = btrim("value", lit("\ufeff\r")).alias("line")
    lines = session.read.text(path, lineSep="\n").select("_metadata.file_path", line)
    paths_by_header = {}
    for file, header in sorted(
        lines.where("line != ''").mapInArrow(_take_first_row, lines.schema).collect()
    ):
        paths_by_header.setdefault(header, []).append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
        )
    return list(paths_by_header.values())


def _take_first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[:1] for batch in itertools.islice(batches, 1))


def read_in_ranges(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    options: Mapping[str, object],
    range_bytes: int | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files whose headers all match the column names and order of ``schema``.

    Lines may end in LF or CRLF, and blank lines are skipped. ``options`` are passed to
    ``from_csv``. The range size defaults to Spark's split size. Files are parsed eagerly and staged
    as Parquet until the application ends, so later scans can prune columns and push down filters.
    """
    total_bytes = sum(filesystem.get_total_bytes(spark, path) for path in paths)
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    session = _create_fixed_split_session(
        spark,
        range_bytes
        or min(get_max_split_bytes(spark), max(bytes_per_core, _MIN_RANGE_BYTES)),
    )
    lines = _read_lines(session, paths)
    range_starts = spark.sparkContext.broadcast(_chained_ranges(lines))
    raw_df = lines.mapInArrow(
        lambda batches: _pieces(range_starts.value, batches),
        from_arrow_schema(_PIECES_SCHEMA),
    )
    parse_records = partial(
        _parse_complete_records,
        types=[field.dataType for field in schema],
        options=options,
    )

    staging_dir = create_session_folder(spark, "csv")
    parsed_df = parse_records(raw_df)
    parsed_df.write.parquet(f"{staging_dir}/in_place", compression="zstd")
    read_staged = spark.read.schema(parsed_df.schema).parquet
    merged_df = _merge_fragments(
        read_staged(f"{staging_dir}/in_place").where(col("part_of").isNotNull())
    )
    parse_records(
        _validate_and_drop_headers(merged_df, schema.names, options)
    ).write.parquet(f"{staging_dir}/stitched")
    records_df = read_staged(
        f"{staging_dir}/in_place", f"{staging_dir}/stitched"
    ).where(col("part_of").isNull())
    return records_df.drop(*_PIECES_SCHEMA.names).toDF(*schema.names)


def _create_fixed_split_session(spark: SparkSession, range_bytes: int) -> SparkSession:
    """Clone the session so both passes use the same splits, even if the executor count changes."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines and flag whether each one ends inside quotes.

    ``opens`` assumes the line starts a record; ``stays`` assumes it starts inside a quoted field.
    """
    line = col("value")
    has_quote = line.contains('"')
    return spark.read.text(paths, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        line.cast("binary").alias("line"),
        (has_quote & line.rlike(_ENDS_WITHIN_QUOTES)).alias("opens"),
        (~has_quote | concat(lit('"'), line).rlike(_ENDS_WITHIN_QUOTES)).alias("stays"),
    )


def _chained_ranges(lines: DataFrame) -> dict[tuple[int, int], _RangeStart]:
    """Compute the initial parser state of each range, keyed by file hash and start offset.

    Holds one entry per range on the driver, as Spark's own scan planning does.
    """
    opens = col("opens")
    stays = col("stays")
    position = col("place")
    # Each line preserves the quote state, toggles it, or resets it regardless of the prior state.
    last_reset = F.max(when(opens == stays, struct(position, opens)))
    toggles = collect_list(when(opens & ~stays, position))
    toggles_after_reset = F.filter(
        "flips", lambda toggle: toggle > coalesce("settled.place", lit(-1))
    )
    summary_df = (
        lines.withColumn("place", monotonically_increasing_id())
        .groupBy("file", "start")
        .agg(
            last_reset.alias("settled"),
            toggles.alias("flips"),
            bool_and(stays).alias("unclosed"),
        )
        .select(
            "file",
            "start",
            "settled.opens",
            size(toggles_after_reset) % 2 == 1,
            "unclosed",
        )
    )
    range_starts = {}
    first_open_offsets = {}
    within_quotes = False
    origin_range = None
    for range_id, (file, start, reset_state, has_odd_toggles, unclosed) in enumerate(
        sorted(summary_df.collect())
    ):
        if start == 0:
            within_quotes, origin_range = False, -1 - range_id
        range_starts[file, start] = _RangeStart(range_id, within_quotes, origin_range)
        if (
            within_quotes
            and start - first_open_offsets.setdefault(origin_range, start)
            > LONGEST_RECORD
        ):
            raise ValueError(
                f"a CSV field that is open at byte {first_open_offsets[origin_range]} is not closed by {start}"
            )
        if not (within_quotes and unclosed):
            within_quotes = (
                within_quotes if reset_state is None else reset_state
            ) != has_odd_toggles
            origin_range = range_id if within_quotes else None
    return range_starts


def _pieces(
    range_starts: Mapping[tuple[int, int], _RangeStart],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the complete records in each range and the fragments at its boundaries."""
    for key, range_batches in itertools.groupby(
        _split_batches_by_range(batches), lambda item: item[0]
    ):
        range_id, within_quotes, origin_range = range_starts[key]
        pending_lines = pa.array([], pa.binary())
        for _, batch in range_batches:
            quote_states = _compute_quote_states(batch, within_quotes)
            offsets = np.append(
                0, np.flatnonzero(~quote_states) + 1 + len(pending_lines)
            )
            lines = pa.concat_arrays([pending_lines, batch["line"].cast(pa.binary())])
            records = _join_lines(lines, offsets)
            pending_lines = lines[offsets[-1] :]
            within_quotes = quote_states[-1]
            records = records.filter(
                pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
            )
            if origin_range is not None and len(records):
                yield _build_record_batch(records[:1], origin_range, range_id)
                records, origin_range = records[1:], None
            yield _build_record_batch(records, None, range_id)
        if len(pending_lines):
            part_of = range_id if origin_range is None else origin_range
            yield _build_record_batch(
                _join_lines(pending_lines, np.array([0, len(pending_lines)])),
                part_of,
                range_id,
            )


def _split_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        files = batch["file"].to_numpy()
        starts = batch["start"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        )
        for first, stop in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (int(files[first]), int(starts[first])), batch[first:stop]


def _compute_quote_states(lines: pa.RecordBatch, within_quotes: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside quotes."""
    opens, stays = (
        np.append(within_quotes, lines[name].to_numpy(False))
        for name in ("opens", "stays")
    )
    toggle_counts = np.cumsum(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return (opens[last_reset] != (toggle_counts - toggle_counts[last_reset]) % 2)[1:]


def _join_lines(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), lines), b"\n"
    )


def _build_record_batch(records: pa.Array, *range_ids: int | None) -> pa.RecordBatch:
    id_columns = [
        pa.repeat(pa.scalar(range_id, pa.int64()), len(records))
        for range_id in range_ids
    ]
    return pa.record_batch([records, *id_columns], schema=_PIECES_SCHEMA)


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    sorted_fragments = sort_array(collect_list(struct("range_nr", "record")))["record"]
    record = array_join(sorted_fragments.cast("array<string>"), "\n").cast("binary")
    return fragments_df.groupBy("part_of").agg(
        record.alias("record"), F.min("range_nr").alias("range_nr")
    )


def _validate_and_drop_headers(
    merged_df: DataFrame, column_names: list[str], options: Mapping
) -> DataFrame:
    """Drop header rows and mark the remaining records as complete. Fail on a mismatched header."""
    header = _parse_fields(
        col("record"), [TEXT] * len(column_names), {**options, "mode": "PERMISSIVE"}
    )
    # An empty header field matches any column name.
    name_matches = [
        lower(coalesce(header[f"c{index}"], lit(name))) == lower(lit(name))
        for index, name in enumerate(column_names)
    ]
    error_message = concat(
        lit(f"expected the CSV header {column_names}, not "), col("record").cast(TEXT)
    )
    header_check = assert_true(
        array_min(array(*name_matches)), error_message
    ).isNotNull()
    records_df = merged_df.where(when(col("part_of") < 0, header_check).otherwise(True))
    return records_df.withColumn("part_of", lit(None).cast("long"))


def _parse_complete_records(
    raw_df: DataFrame, types: list[DataType], options: Mapping
) -> DataFrame:
    """Parse complete records into positional columns and pass fragments through unchanged."""
    is_complete = col("part_of").isNull()
    fields = when(is_complete, _parse_fields(col("record"), types, options))
    return with_computed_columns(raw_df, fields=fields).select(
        *[f"fields.c{index}" for index in range(len(types))],
        when(~is_complete, col("record")).alias("record"),
        "part_of",
        "range_nr",
    )


def _parse_fields(record: Column, types: list[DataType], options: Mapping) -> Column:
    # Prepend a dummy field so the parser cannot mistake a record's start for a byte-order mark.
    text = concat(lit("0,"), record.cast("string"))
    text = when(text.endswith("\r"), substr(text, lit(1), length(text) - 1)).otherwise(
        text
    )
    columns_ddl = ", ".join(
        f"c{index} {dtype.simpleString()}" for index, dtype in enumerate(types)
    )
    return from_csv(text, f"own string, {columns_ddl}", options)
