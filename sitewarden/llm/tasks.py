"""Helpers for shipping Python code to executors and running it on size-bounded chunks of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitewarden.llm.arrays import sizes_to_offsets, runs
from sitewarden.sources.filesystem import write_bytes
from sitewarden.workspace import create_session_folder

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 22

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def add_columns(
    rows: DataFrame,
    input_columns: Sequence[str | Column],
    work: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing any with the same name.

    ``work`` takes one Arrow array per input column and returns one array per new column. Rows are
    chunked by the byte size of the first input column.
    """
    spark_schema, arrow_schema = _resolve_schemas(rows, schema)

    @arrow_udf(spark_schema)
    def compute(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                work(*[column[chunk] for column in columns]), arrow_schema
            ).to_struct_array()
            for chunk in _iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    result_struct = compute(*input_columns)
    return rows.withColumns({name: result_struct[name] for name in spark_schema.names})


def map_chunks(
    rows: DataFrame, work: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each chunk, passed as one Arrow array per column.

    Rows are chunked by the byte size of the first column.
    """

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in _iter_chunk_slices(batch.column(0), CHUNK_BYTES):
                yield from work(*batch[chunk].columns)

    return map_batches(rows, process_chunks, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition, passed as an iterator of Arrow record batches."""
    spark_schema, arrow_schema = _resolve_schemas(rows, schema)
    return rows.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in work(batches)),
        spark_schema,
    )


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each group as an Arrow table. The caller must bound the group size."""
    spark_schema, arrow_schema = _resolve_schemas(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(work(group), arrow_schema)])

    return rows.groupBy(key).applyInArrow(process_group, spark_schema)


def repartition_groups(
    rows: DataFrame, key: str, num_groups: int, groups_per_task: int
) -> DataFrame:
    """Repartition bounded-size groups by ``key``, scaling the partition count with ``num_groups``.

    Keys of type ``int`` are assumed to be consecutive ids from 0, and are assigned to partitions
    round-robin instead of by hash.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_groups, 4 * parallelism), -(-num_groups // groups_per_task), 1
    )
    if (key, "int") in rows.dtypes:
        return rows.repartitionById(num_partitions, key)
    return rows.repartition(num_partitions, key)


def _resolve_schemas(rows: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    _ship_package(rows.sparkSession)
    spark_schema = rows.sparkSession.createDataFrame([], schema).schema
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        archive_path = (
            f"{create_session_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
        )
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)


def _iter_chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows of about ``chunk_bytes``. Larger values are never split."""
    if pa.types.is_list(values.type):
        width = values.type.value_type.byte_width
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            * width
        )
    elif pa.types.is_integer(values.type):
        sizes = np.full(len(values), values.type.byte_width)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts, counts = runs(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
    return map(slice, starts.tolist(), (starts + counts).tolist())


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
