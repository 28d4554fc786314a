"""Vacuum the consolidated tables so that only one copy of each row is stored.

Each nightly run adds a commit with a full snapshot of each office. An older commit is superseded
only once the load log references a newer one for all of its offices, so a single office that stops
sending snapshots would block cleanup of a nationwide copy. Its live rows are therefore copied to a
new commit first.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from sitewarden.operators.joins import lookup_join
from sitewarden.sources.commits import COMMIT_COLUMN, AppendTable
from sitewarden.sources.consolidated import (
    CARRIED,
    LOAD_LOG_SCHEMA,
    LOGGED_IN,
    SOURCE_KEY,
    ConsolidatedTables,
    dataset_table,
    load_log,
    load_summary_table,
    quarantine_table,
)
from sitewarden.sources.filesystem import CleanupResult, remove_owned_folders
from sitewarden.workspace import run_concurrently, staging_area

logger = logging.getLogger(__name__)

# The load log is summarised once readers would have to open this many of its commits.
SUMMARY_THRESHOLD = 8


def vacuum(
    spark: SparkSession,
    output_dir: str,
    min_live_share: float = 1.0,
    summarise_at: int = SUMMARY_THRESHOLD,
) -> CleanupResult:
    """Remove commits that the load log shows to be superseded, leaving table contents unchanged.

    If a commit's fraction of live rows is below ``min_live_share``, those rows are copied to a new
    commit. Like a load, the copy takes effect only once it is logged, and nothing is removed before
    then. A failed run's commit is not in the log, so it supersedes nothing and is left untouched.

    A new log summary is written after ``summarise_at`` commits. The log itself is never truncated.
    """
    if not 0 <= min_live_share <= 1 or summarise_at < 1:
        raise ValueError(
            "min_live_share must be from 0 to 1, and summarise_at positive"
        )
    tables = ConsolidatedTables(spark, output_dir)
    if len(tables.commits) > 1:
        sparse_commits = tables.usage().filter(
            col("rows_held") < min_live_share * col("rows_written")
        )
        with staging_area(spark, "vacuum") as stage:
            live_entries = lookup_join(
                tables.holdings(),
                sparse_commits,
                ["dataset", COMMIT_COLUMN],
                "left_semi",
            )
            _copy_to_new_commit(stage(live_entries), output_dir)
        tables = ConsolidatedTables(spark, output_dir)
    if len(tables.recent_commits) >= summarise_at:
        summary_entries = tables.needed_entries().withColumnRenamed(
            COMMIT_COLUMN, LOGGED_IN
        )
        load_summary_table(spark, output_dir).append(
            summary_entries.hint("rebalance"), tables.commits[-1]
        )
        tables = ConsolidatedTables(spark, output_dir)
    return remove_owned_folders(spark, tables.superseded_folders())


def _copy_to_new_commit(live_entries: DataFrame, output_dir: str) -> None:
    """Copy the valid and quarantined records of ``live_entries`` to a new commit, then log it."""
    spark = live_entries.sparkSession
    commits_by_dataset = dict(
        live_entries.groupBy("dataset").agg(collect_set(COMMIT_COLUMN)).collect()
    )
    if not commits_by_dataset:
        return
    log_table = load_log(spark, output_dir)
    commit_id = log_table.next_commit()

    def copy_live_rows(
        table: AppendTable,
        source_commits: list[int],
        entries: DataFrame,
        *partition_by: str
    ) -> None:
        df = table.read_commits(sorted(source_commits))
        join_keys = [
            name for name in (*SOURCE_KEY, COMMIT_COLUMN) if name in df.columns
        ]
        table.append(
            lookup_join(df, entries, join_keys, "left_semi").drop(COMMIT_COLUMN),
            commit_id,
            partition_by,
        )

    def copy_dataset(name: str) -> None:
        dataset_entries = live_entries.filter(col("dataset") == name)
        copy_live_rows(
            dataset_table(spark, output_dir, name),
            commits_by_dataset[name],
            dataset_entries,
            "shard",
        )

    all_source_commits = list(set().union(*commits_by_dataset.values()))
    copy_quarantine = partial(
        copy_live_rows,
        quarantine_table(spark, output_dir),
        all_source_commits,
        live_entries,
    )
    run_concurrently(
        spark,
        [
            *(partial(copy_dataset, name) for name in commits_by_dataset),
            copy_quarantine,
        ],
    )
    log_table.append(
        live_entries.withColumn("status", lit(CARRIED)).select(LOAD_LOG_SCHEMA.names),
        commit_id,
    )
    logger.info(
        "carried rows of %s over to commit %d",
        ", ".join(sorted(commits_by_dataset)),
        commit_id,
    )
