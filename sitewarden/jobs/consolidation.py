"""Consolidate the offices' landed archives into one table per dataset."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from sitewarden.schemas import DATASET_SCHEMAS
from sitewarden.sources.archives import (
    count_records,
    read_records,
    get_rejected_records,
    get_typed_records,
)
from sitewarden.sources.commits import COMMIT_COLUMN, AppendTable
from sitewarden.sources.consolidated import (
    LOAD_LOG_SCHEMA,
    ORIGIN_SCHEMA,
    SOURCE_KEY,
    dataset_table,
    load_log,
    quarantine_table,
)
from sitewarden.sources.snapshots import (
    DEFAULT_LAYOUT,
    ArchiveLayout,
    filter_selected_archives,
    select_snapshots,
)
from sitewarden.workspace import run_concurrently, scratch_folder

logger = logging.getLogger(__name__)


@contextmanager
def loading(
    archives: DataFrame,
    full_history: bool,
    layout: ArchiveLayout,
    output_dir: str,
    commit_id: int,
) -> Iterator[DataFrame]:
    """Write archive records to the dataset and quarantine tables, and yield counts per archive.

    Records are staged by dataset and validation result, so each archive member is decompressed
    and validated once, and each of the eight writes reads only its own partitions. The counts are
    valid only inside the ``with`` block.
    """
    spark = archives.sparkSession
    with scratch_folder(spark, "records") as staging_dir:
        staged_records = read_records(
            archives, full_history, layout, staging_dir=staging_dir
        )

        def write_dataset(dataset: str) -> None:
            typed_records = get_typed_records(
                staged_records, dataset, *ORIGIN_SCHEMA.names
            )
            dataset_table(spark, output_dir, dataset).append(
                typed_records, commit_id, partition_by=["shard"]
            )

        def write_quarantine() -> None:
            quarantine_table(spark, output_dir).append(
                get_rejected_records(staged_records), commit_id
            )

        write_tasks = [partial(write_dataset, dataset) for dataset in DATASET_SCHEMAS]
        run_concurrently(spark, [*write_tasks, write_quarantine])
        yield count_records(staged_records)


def consolidate(
    files: DataFrame,
    output_dir: str,
    run_date: date,
    full_history: bool = False,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load each office's snapshots for ``run_date`` and return this run's load log entries.

    ``files`` is a table of landed files or a listing of a landing directory. A successfully loaded
    snapshot replaces all of its office's rows in that dataset, even if the snapshot is empty. A
    ``missing`` or ``unreadable`` snapshot is logged and leaves the existing rows unchanged.
    """
    log_table = load_log(files.sparkSession, output_dir)
    commit_id = log_table.next_commit()
    archives = filter_selected_archives(files, run_date, layout)
    with loading(
        archives, full_history, layout, output_dir, commit_id
    ) as record_counts:
        expected_sources = select_snapshots(files, run_date, layout).select(*SOURCE_KEY)
        log_entries = (
            expected_sources.join(record_counts, SOURCE_KEY, "left")
            .fillna({"status": "missing"})
            .fillna(0)
        )
        log_table.append(log_entries.select(LOAD_LOG_SCHEMA.names), commit_id)
    logger.info(
        "consolidated the snapshots of %s as commit %d in %s",
        run_date,
        commit_id,
        output_dir,
    )
    return log_table.read_commits([commit_id]).drop(COMMIT_COLUMN)


def quarantine_records(
    files: DataFrame,
    output_dir: str,
    run_date: date,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Validate all shards of a run's snapshots without loading them, and return rejected records.

    These are written to ``check_quarantine``, separately from records rejected during a load.
    """
    spark = files.sparkSession
    quarantine = AppendTable(spark, f"{output_dir}/check_quarantine")
    commit_id = quarantine.next_commit()
    archives = filter_selected_archives(files, run_date, layout)
    with scratch_folder(spark, "records") as staging_dir:
        records = read_records(archives, True, layout, staging_dir=staging_dir)
        quarantine.append(get_rejected_records(records), commit_id)
    return quarantine.read_commits([commit_id]).drop(COMMIT_COLUMN)
