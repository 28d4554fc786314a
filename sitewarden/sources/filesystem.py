"""File system utilities that use Spark's Hadoop configuration."""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Folders created by each Spark application. The library never deletes any other folders.
_created_folders: dict[tuple[str, str], tuple[JavaObject, JavaObject]] = {}


class CleanupResult(NamedTuple):
    """Superseded folders that were ``removed``, and those ``left`` to storage lifecycle rules."""

    removed: list[str]
    left: list[str]


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    filesystem, path = resolve_hadoop_path(spark, location)
    uri = filesystem.makeQualified(path).toUri()
    encoded_path = re.sub(r"^[^:]+:(//[^/]*)?", "", uri.toASCIIString())
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{encoded_path}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return [status.getPath().getName() for status in entries]


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(path) or []
    return sum(
        filesystem.getContentSummary(status.getPath()).getLength() for status in matches
    )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file. Fail if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marked(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new folder, followed by a ``_SUCCESS`` marker."""
    with making(df.sparkSession, folder):
        df.write.option(_MARK_SUCCESS_KEY, True).partitionBy(*partition_by).parquet(
            folder
        )


@contextmanager
def making(spark: SparkSession, folder: str) -> Iterator[str]:
    """Manage a write to a new folder, raising ``FileExistsError`` if the path already exists.

    The folder is deleted if the block fails. On success it is registered as owned by this
    application, so :func:`remove_owned_folders` can delete it later.
    """
    filesystem, path = resolve_hadoop_path(spark, folder)
    if filesystem.exists(path):
        raise FileExistsError(f"{folder} is not new")
    try:
        yield folder
    except Exception:
        filesystem.delete(path, True)
        raise
    _created_folders[
        spark.sparkContext.applicationId, get_qualified_uri(spark, folder)
    ] = (filesystem, path)


def remove_owned_folders(
    spark: SparkSession, superseded: Iterable[str]
) -> CleanupResult:
    """Delete the superseded folders this application created, and report any that remain."""
    result = CleanupResult([], [])
    for folder in superseded:
        key = spark.sparkContext.applicationId, get_qualified_uri(spark, folder)
        if key in _created_folders:
            filesystem, path = _created_folders.pop(key)
            filesystem.delete(path, True)
            result.removed.append(folder)
        elif exists(spark, folder):
            result.left.append(folder)
    if any(result):
        logger.info(
            "removed %d superseded folders, and left %d to expire", *map(len, result)
        )
    return result
