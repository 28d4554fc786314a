"""Streaming ingestion of snapshot archives from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitewarden.jobs.consolidation import loading
from sitewarden.sources.commits import AppendTable
from sitewarden.sources.snapshots import (
    DEFAULT_LAYOUT,
    ArchiveLayout,
    list_landed_files,
    parse_snapshot_paths,
)
from sitewarden.streaming.runner import Writers, create_batch_writer


def get_ingest_log(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the log table, with one row per archive processed by :func:`ingest_archives`."""
    return AppendTable(spark, f"{output_dir}/ingest_log")


def get_history_folder(output_dir: str) -> str:
    """Return the directory where :func:`ingest_archives` writes dataset and quarantine tables."""
    return f"{output_dir}/all_snapshots"


def watch_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the paths and URIs of new files under the landing directory.

    Downloads must be renamed to their final name only once complete. Spark skips empty files.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    return files_df.select(
        col("path").alias("file_path"), col("_metadata.file_path").alias("file_uri")
    )


def ingest_archives(
    files_df: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    landing_dir: str | None = None,
) -> Writers:
    """Append each snapshot's valid records to its dataset table and quarantine invalid ones.

    If ``files_df`` comes from :func:`watch_landed_files`, also pass its ``landing_dir``. Each batch
    then scans it for the empty files that the stream skips and logs them as unreadable.
    """
    ingest_log = get_ingest_log(files_df.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if landing_dir:
            empty_files_df = _find_new_empty_files(landing_dir, ingest_log, batch_id)
            batch_df = batch_df.unionByName(
                parse_snapshot_paths(empty_files_df, layout)
            )
        with loading(
            batch_df, True, layout, get_history_folder(output_dir), batch_id
        ) as counts_df:
            ingest_log.append(counts_df.drop("folder"), batch_id)

    return [
        create_batch_writer(
            parse_snapshot_paths(files_df, layout),
            output_dir,
            "ingest_log",
            write_batch,
        )
    ]


def _find_new_empty_files(
    landing_dir: str, ingest_log: AppendTable, batch_id: int
) -> DataFrame:
    """Return empty files not logged by an earlier batch. A replay overwrites its own entries."""
    empty_files_df = (
        list_landed_files(ingest_log.spark, landing_dir)
        .filter("file_size = 0")
        .drop("file_size")
    )
    if empty_files_df.isEmpty() or not (
        prior_commits := [
            commit for commit in ingest_log.commits() if commit < batch_id
        ]
    ):
        return empty_files_df
    logged_df = ingest_log.read_commits(prior_commits).filter(
        col("status") == "unreadable"
    )
    return empty_files_df.join(logged_df, "file_path", "left_anti")
