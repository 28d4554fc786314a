"""Materialize intermediate results on shared storage that survives executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import itertools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sitewarden.sources.filesystem import resolve_hadoop_path

Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results.

    It must be configured on a cluster. In local mode it falls back to the ``SITEWARDEN_WORK_DIR``
    environment variable, then to a directory in the SQL warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = os.environ.get(
            "SITEWARDEN_WORK_DIR", f"{warehouse_dir}/sitewarden-work"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that is deleted recursively when the application exits."""
    folder = make_unique_path(spark, prefix)
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def make_temp_output_path(spark: SparkSession, prefix: str) -> str:
    """Return an output path that does not exist yet and is deleted when the application exits."""
    return f"{create_session_folder(spark, prefix)}/output"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted recursively when the context exits."""
    folder = make_unique_path(spark, prefix)
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


def materialize_measuring(
    rows: DataFrame, *aggregates: Column, keep: Stage = materialize
) -> tuple:
    """Return ``keep(rows)`` followed by the values of ``aggregates``, observed in the same pass."""
    observation = Observation()
    metrics = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return keep(observed_df), *[observation.get[name] for name in metrics]


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    A checkpoint inherits the planner's size estimate, whereas a table reports its actual size. This
    lets Spark broadcast a small result of a large input, and keeps estimation errors from
    compounding across loop iterations.
    """
    return _materialize(rows, make_temp_output_path(rows.sparkSession, "table"))


@contextmanager
def staging_area(spark: SparkSession, prefix: str) -> Iterator[Stage]:
    """Yield a variant of :func:`materialize_as_table` whose tables are deleted on context exit."""
    with scratch_folder(spark, prefix) as folder:
        table_ids = itertools.count()
        yield lambda rows: _materialize(rows, f"{folder}/{next(table_ids)}")


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently so that a small one does not leave executors idle.

    Waits for all actions to finish, then returns their results or raises the first exception.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
