"""Read members, headers and validated, typed records from snapshot archives."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    bool_and,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    get,
    least,
    lit,
    map_keys,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from sitewarden.functions.csv_fields import is_malformed, split_fields
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.partitions import repartition_for_parallelism, get_parallelism
from sitewarden.schemas import DATASET_SCHEMAS, TEXT, build_schema
from sitewarden.sources import unzip
from sitewarden.sources.snapshots import (
    DEFAULT_LAYOUT,
    ArchiveLayout,
    parse_snapshot_paths,
)
from sitewarden.workspace import materialize_measuring, create_session_folder

EXTRA_FIELDS_TYPE = ArrayType(build_schema(name=TEXT, value=TEXT))

ARCHIVE_COLUMNS = ["file_path", "folder", "dataset", "snapshot_date"]
MEMBER_KEY = ["file_path", "member_name"]

# A member with at most this many chunks is parsed by the task that decompresses it.
_MAX_UNSHUFFLED_CHUNKS = 2

# Target uncompressed bytes per task. A single member is always decompressed by one task.
_BYTES_PER_TASK = 128 << 20


def list_members(
    archives_df: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List snapshot archive members without decompressing them, flagging the ``recent`` ones."""
    return (
        _with_snapshot_metadata(
            _members(archives_df, False, layout, with_content=False), layout
        )
        .where(col("member_name").isNotNull())
        .select(
            "folder",
            "dataset",
            "member_name",
            "size_bytes",
            "is_data",
            "shard",
            col("wanted").alias("recent"),
        )
    )


def read_headers(
    archives_df: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read the ``header`` column names of every data member in the snapshot archives.

    Only the start of each member is decompressed. A member is skipped if that part is corrupt.
    """
    members_df = repartition_for_parallelism(
        _select_members(archives_df, True, layout), *MEMBER_KEY
    )
    chunks_df = _inflated(members_df, layout, headers_only=True)
    headers_df = chunks_df.where(col("is_data") & ~_is_corrupt_member())
    return headers_df.select("folder", "dataset", "member_name", "header")


def read_records(
    archives_df: DataFrame,
    full_history: bool,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    chunk_characters: int = unzip.CHUNK_CHARACTERS,
    staging_dir: str | None = None,
) -> DataFrame:
    """Parse and validate snapshot records, including older shards only with ``full_history``.

    A ``good`` record has its ``values`` in schema order and its non-null undeclared fields in
    ``extra_fields``. A ``bad`` record has a ``reason``, its ``fields`` and its ``header``.
    Rows whose ``verdict`` is ``none`` are placeholders for the archive itself and for members
    without records, so that these can be counted too.

    The result is partitioned by dataset and verdict and staged in ``staging_dir``, or in a
    temporary directory that lasts until the application ends. An archive with a corrupt member is
    not ``readable`` and yields no records.
    """
    spark = archives_df.sparkSession
    path = f"{staging_dir or create_session_folder(spark, 'records')}/checked"

    def stage_to_parquet(df: DataFrame) -> DataFrame:
        df.write.partitionBy("dataset", "verdict").parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(df.columns)

    validated_df = _parse_and_validate(
        read_chunks(archives_df, full_history, layout, chunk_characters)
    )
    records_df, corrupt_count = materialize_measuring(
        validated_df, count_if(_is_corrupt_member()), keep=stage_to_parquet
    )
    return _drop_corrupt_archive_records(records_df) if corrupt_count else records_df


def read_chunks(
    archives_df: DataFrame,
    full_history: bool,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    chunk_characters: int = unzip.CHUNK_CHARACTERS,
    bytes_per_task: int = _BYTES_PER_TASK,
) -> DataFrame:
    """Read snapshot ``records`` as text, in chunks partitioned for parallel parsing.

    Members are decompressed in parallel, once each, with the task count derived from the sizes in
    the ZIP directories. Only the chunks of large members are rebalanced, so the text of the other
    members is never shuffled.
    """
    is_large = (
        col("size_bytes") > _MAX_UNSHUFFLED_CHUNKS * chunk_characters
    ).eqNullSafe(True)
    # Cap each member at one task, whatever size a corrupt ZIP directory reports for it.
    task_fraction = least(coalesce("size_bytes", lit(0)) / bytes_per_task, lit(1.0))
    members_df, large_count, estimated_tasks = materialize_measuring(
        _select_members(archives_df, full_history, layout),
        count_if(is_large),
        ceil(F.sum(task_fraction)),
    )
    num_partitions = max(
        get_parallelism(archives_df.sparkSession), estimated_tasks or 0
    )

    def decompress_members(condition: Column) -> DataFrame:
        partitioned_df = members_df.where(condition).repartition(
            num_partitions, *MEMBER_KEY
        )
        return _inflated(partitioned_df, layout, chunk_characters=chunk_characters)

    chunks_df = decompress_members(~is_large)
    if large_count:
        chunks_df = chunks_df.union(
            decompress_members(is_large).hint(
                "rebalance", *MEMBER_KEY, "records_before"
            )
        )
    return chunks_df


def _is_corrupt_member() -> Column:
    return col("readable").eqNullSafe(False) & col("member_name").isNotNull()


def _drop_corrupt_archive_records(records_df: DataFrame) -> DataFrame:
    """Keep only the archive-level placeholder row for each archive with a corrupt member."""
    corrupt_members_df = records_df.where(
        (col("verdict") == "none") & _is_corrupt_member()
    )
    corrupt_archives_df = corrupt_members_df.select(
        "file_path", lit(True).alias("damaged")
    ).distinct()
    return (
        lookup_join(records_df, corrupt_archives_df, "file_path")
        .where(col("damaged").isNull() | col("member_name").isNull())
        .withColumn("readable", when(col("damaged"), False).otherwise(col("readable")))
        .drop("damaged")
    )


def _parse_and_validate(chunks_df: DataFrame) -> DataFrame:
    records_df = _with_column_positions(chunks_df).select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    records_df = with_computed_columns(records_df, fields=split_fields("record"))
    first_malformed = array_position(zip_with("fields", "types", is_malformed), True)
    records_df = with_computed_columns(
        records_df,
        bad_place=when(size("fields") == size("header"), first_malformed.cast("int")),
    )

    def get_element(array_column: str, position: Column) -> Column:
        return get(array_column, position - 1)

    def build_extra_field(position: Column) -> Column:
        return struct(
            get_element("header", position).alias("name"),
            get_element("fields", position).alias("value"),
        )

    error_position = col("bad_place")
    is_valid = error_position == 0
    is_invalid = col("record").isNotNull() & ~error_position.eqNullSafe(0)
    reason = when(error_position.isNull(), "field_count").otherwise("bad_value")
    values = transform(
        "declared_places", lambda position: get_element("fields", position)
    )
    extra_fields = F.filter(
        transform("extra_places", build_extra_field),
        lambda field: field["value"].isNotNull(),
    )
    return records_df.select(
        *ARCHIVE_COLUMNS,
        "readable",
        "member_name",
        "shard",
        (col("records_before") + col("place") + 1).alias("record_nr"),
        when(is_valid, "good")
        .when(is_invalid, "bad")
        .otherwise("none")
        .alias("verdict"),
        when(is_valid, values).alias("values"),
        when(is_valid, sort_array(extra_fields))
        .cast(EXTRA_FIELDS_TYPE)
        .alias("extra_fields"),
        when(is_invalid, reason).alias("reason"),
        get_element("header", error_position).alias("bad_column"),
        get_element("fields", error_position).alias("bad_value"),
        when(is_invalid, col("header")).alias("header"),
        when(is_invalid, col("fields")).alias("fields"),
    )


def get_typed_records(
    records_df: DataFrame, dataset: str, *lineage_columns: str
) -> DataFrame:
    """Return a dataset's valid records: lineage columns, typed columns and ``extra_fields``."""
    typed_columns = [
        get("values", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(DATASET_SCHEMAS[dataset])
    ]
    valid_df = records_df.where(
        (col("dataset") == dataset) & (col("verdict") == "good")
    )
    return valid_df.select(*lineage_columns, *typed_columns, "extra_fields")


def extra_fields_as_text() -> Column:
    """Format a record's undeclared fields as ``name=value|name=value``, or null if it has none."""
    pairs = transform(
        "extra_fields", lambda field: concat_ws("=", field["name"], field["value"])
    )
    return when(size("extra_fields") > 0, array_join(pairs, "|"))


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return invalid records with their lineage, rejection reason and raw fields."""
    rejected_df = records_df.where(col("verdict") == "bad")
    return rejected_df.drop("readable", "verdict", "values", "extra_fields")


def count_records(records_df: DataFrame) -> DataFrame:
    """Return each archive's load status and its counts of members, loaded and rejected rows."""
    member_counts_df = records_df.groupBy(*ARCHIVE_COLUMNS, "member_name").agg(
        bool_and("readable").alias("readable"),
        count_if(col("verdict") == "good").alias("good"),
        count_if(col("verdict") == "bad").alias("bad"),
    )
    return member_counts_df.groupBy(*ARCHIVE_COLUMNS).agg(
        when(bool_and("readable"), "loaded").otherwise("unreadable").alias("status"),
        count("member_name").alias("members_read"),
        F.sum("good").alias("rows_loaded"),
        F.sum("bad").alias("rows_rejected"),
    )


def declared_types() -> Column:
    """Return a map of column names to type names for each row's dataset, in schema order."""
    types = {
        dataset: {field.name: field.dataType.simpleString() for field in schema}
        for dataset, schema in DATASET_SCHEMAS.items()
    }
    types_by_dataset = from_json(
        lit(json.dumps(types)), "map<string,map<string,string>>"
    )
    return try_element_at(types_by_dataset, col("dataset"))


def _with_column_positions(chunks_df: DataFrame) -> DataFrame:
    """Resolve the header against the declared schema once per chunk rather than per record."""
    types_by_column = declared_types()
    header_types = transform(
        "header", lambda name: try_element_at(types_by_column, name)
    )
    extra_positions = transform(
        header_types, lambda type_name, index: when(type_name.isNull(), index + 1)
    )
    declared_positions = transform(
        map_keys(types_by_column), lambda name: array_position("header", name)
    )
    return with_computed_columns(
        chunks_df,
        types=header_types,
        declared_places=declared_positions.cast("array<int>"),
        extra_places=array_compact(extra_positions),
    )


def _members(
    archives_df: DataFrame,
    full_history: bool,
    layout: ArchiveLayout,
    with_content: bool,
) -> DataFrame:
    source_column = "file_bytes" if "file_bytes" in archives_df.columns else "file_uri"
    requests_df = archives_df.select(
        "file_path",
        source_column,
        layout.member_pattern().alias("member_pattern"),
        layout.first_shard(full_history).alias("first_shard"),
    )
    if source_column == "file_uri":
        requests_df = repartition_for_parallelism(requests_df, "file_path")
    return requests_df.mapInArrow(
        partial(unzip.list_batches, with_content=with_content),
        from_arrow_schema(unzip.MEMBERS_SCHEMA),
    )


def _select_members(
    archives_df: DataFrame, full_history: bool, layout: ArchiveLayout
) -> DataFrame:
    members_df = _members(archives_df, full_history, layout, with_content=True)
    return members_df.where(col("wanted") | col("member_name").isNull())


def _inflated(
    members_df: DataFrame,
    layout: ArchiveLayout,
    headers_only: bool = False,
    chunk_characters: int = unzip.CHUNK_CHARACTERS,
) -> DataFrame:
    decompress = partial(
        unzip.inflate_batches,
        headers_only=headers_only,
        chunk_characters=chunk_characters,
    )
    chunks_df = members_df.mapInArrow(
        decompress, from_arrow_schema(unzip.CHUNKS_SCHEMA)
    )
    column_names = transform(
        split_fields("header_record"), lambda name: coalesce(name, lit(""))
    )
    return with_computed_columns(
        _with_snapshot_metadata(chunks_df, layout),
        header=coalesce(column_names, array()),
    )


def _with_snapshot_metadata(df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    return parse_snapshot_paths(df, layout).withColumn(
        "shard", col("shard_digits").try_cast("int")
    )
