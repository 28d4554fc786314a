"""Shared utilities for streaming jobs.

A job takes streaming DataFrames and an output directory, and returns unstarted :data:`Writers`.
Checkpoints are stored in the output directory and each write is keyed by batch ID, so a job can be
stopped and restarted at any time without losing or duplicating rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from sitewarden.schemas import TABLE_SCHEMAS
from sitewarden.workspace import scratch_folder

Writers = list[DataStreamWriter]


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<table_name>`` using the table's declared schema.

    A backlog is processed in batches of about ``batch_bytes``, oldest files first.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{landing_dir}/{table_name}")


def create_batch_writer(
    stream_df: DataFrame,
    output_dir: str,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` with each batch's new or updated rows and ID."""
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoints/{checkpoint_name}")
        .foreachBatch(write_batch)
    )


def run_streams(writers: Writers, trigger_interval: str | None = None) -> None:
    """Process all available data and stop, or keep running at an interval such as ``"1 hour"``.

    If one query fails, the others are stopped and the exception is raised.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in its first batch, with ``aggregates`` over its rows in that batch.

    Unlike ``dropDuplicates``, this is an aggregation, so duplicates are combined before the shuffle
    and a hot key does not overload one task. State never expires, because rows can be re-sent after
    any delay. This relies on Spark keeping a batch's timestamp constant, even across replays.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            *aggregates,
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_first"),
        )
        .filter("_is_first")
        .drop("_is_first")
    )


@contextmanager
def staged(spark: SparkSession, batch_df: DataFrame) -> Iterator[DataFrame]:
    """Stage a micro-batch as Parquet and read it back in ``spark``, deleting the files on exit.

    The staged batch can be read more than once, its size is known to the planner, and its joins use
    adaptive query execution, which is disabled in the session of a stateful stream.
    """
    with scratch_folder(spark, "batch") as scratch_dir:
        batch_df.write.parquet(f"{scratch_dir}/rows")
        yield spark.read.schema(batch_df.schema).parquet(f"{scratch_dir}/rows")
