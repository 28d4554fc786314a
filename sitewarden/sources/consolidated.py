"""Table definitions and readers for the consolidation output.

An output directory contains ``tables/<dataset>``, ``quarantine`` and ``load_log``. A run adds one
commit to each and writes the log last. Readers take each office's rows from the commit recorded
for it in the log, so a run is atomic across all seven tables.

The log is retained indefinitely. Readers start from its latest checkpoint in ``load_summary``, if
there is one, so the cost of opening the tables does not grow with their history.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    collect_set,
    count,
    lit,
    sequence,
    sort_array,
    when,
)
from pyspark.sql.types import StructField, StructType

from sitewarden.functions.common import or_zero
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.versions import get_latest_records
from sitewarden.schemas import BIGINT, DATASET_SCHEMAS, DATE, INT, TEXT, build_schema
from sitewarden.sources.archives import EXTRA_FIELDS_TYPE, extra_fields_as_text
from sitewarden.sources.commits import COMMIT_COLUMN, AppendTable

# Log status of a previously loaded snapshot that was carried forward to this commit.
CARRIED = "carried"

# Summary column holding the log commit that an entry came from.
LOGGED_IN = "logged_in"

SOURCE_KEY = ["folder", "dataset"]
ORIGIN_SCHEMA = build_schema(folder=TEXT, snapshot_date=DATE, shard=INT)
LOAD_LOG_SCHEMA = build_schema(
    folder=TEXT,
    dataset=TEXT,
    status=TEXT,
    snapshot_date=DATE,
    members_read=BIGINT,
    rows_loaded=BIGINT,
    rows_rejected=BIGINT,
)


def dataset_table(spark: SparkSession, output_dir: str, dataset: str) -> AppendTable:
    """Return a dataset's table: lineage columns, declared columns, then ``extra_fields``."""
    schema = StructType(
        [
            *ORIGIN_SCHEMA,
            *DATASET_SCHEMAS[dataset],
            *build_schema(extra_fields=EXTRA_FIELDS_TYPE),
        ]
    )
    return AppendTable(spark, f"{output_dir}/tables/{dataset}", schema)


def quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of rejected records."""
    return AppendTable(spark, f"{output_dir}/quarantine")


def load_log(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table that logs each run's snapshot load status per office and dataset."""
    return AppendTable(spark, f"{output_dir}/load_log", LOAD_LOG_SCHEMA)


def load_summary_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the log checkpoint table, whose commit N summarizes the log through commit N."""
    schema = StructType([*LOAD_LOG_SCHEMA, StructField(LOGGED_IN, BIGINT)])
    return AppendTable(spark, f"{output_dir}/load_summary", schema)


class ConsolidatedTables:
    """A view of :func:`consolidate` output as of the last run completed before it was opened."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        log_table = load_log(spark, output_dir)
        summary_table = load_summary_table(spark, output_dir)
        self.summarised = max(summary_table.last_commits(), default=0)
        self.recent_commits = log_table.commits(after=self.summarised)
        # Each run uses the number after the last completed commit, so numbers are contiguous.
        self.commits = [*range(1, self.summarised + 1), *self.recent_commits]
        self.log = log_table.read_commits(self.recent_commits)
        if self.summarised:
            summary_df = summary_table.read_commits([self.summarised]).drop(
                COMMIT_COLUMN
            )
            self.log = self.log.unionByName(
                summary_df.withColumnRenamed(LOGGED_IN, COMMIT_COLUMN)
            )

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset's rows from each office's last successfully loaded snapshot."""
        table = dataset_table(self.spark, self.output_dir, dataset)
        commits = self._live_commits[dataset]
        df = table.read_commits(commits[-1:])
        if len(commits) > 1:
            current_loads_df = self.holdings().filter(col("dataset") == dataset)
            older_df = table.read_commits(commits[:-1])
            df = df.union(
                lookup_join(
                    older_df, current_loads_df, ["folder", COMMIT_COLUMN], "left_semi"
                )
            )
        return df.drop(COMMIT_COLUMN)

    def as_input(self, dataset: str) -> DataFrame:
        """Read a dataset for reports and analyses: declared columns, then ``extra_fields``.

        ``extra_fields`` holds the undeclared columns as text. Inspections with a null
        ``activity_nr`` or ``load_dt`` are dropped because their versions cannot be distinguished.
        """
        extra_fields = extra_fields_as_text().alias("extra_fields")
        df = self.read(dataset).select(*DATASET_SCHEMAS[dataset].names, extra_fields)
        return (
            df.dropna(subset=["activity_nr", "load_dt"])
            if dataset == "inspection"
            else df
        )

    def holdings(self) -> DataFrame:
        """Return the latest ``loaded`` or ``carried`` log entry for each folder and dataset."""
        return get_latest_records(
            self.log.filter(col("status").isin("loaded", CARRIED)),
            SOURCE_KEY,
            COMMIT_COLUMN,
        )

    def usage(self) -> DataFrame:
        """Sum ``rows_written`` and ``rows_held`` per dataset and live commit from the log alone."""
        written_df, live_df = (
            entries_df.groupBy("dataset", COMMIT_COLUMN).agg(
                F.sum("rows_loaded").alias(name)
            )
            for entries_df, name in (
                (self.log, "rows_written"),
                (self.holdings(), "rows_held"),
            )
        )
        return written_df.join(live_df, ["dataset", COMMIT_COLUMN])

    def needed_entries(self) -> DataFrame:
        """Return the log entries that this class depends on, now or after later runs.

        These are the latest entry per source and status, plus all entries of each dataset's live
        commits. Their count grows with the number of offices, not the number of runs.
        """
        latest_df = get_latest_records(self.log, [*SOURCE_KEY, "status"], COMMIT_COLUMN)
        live_commits_df = self.holdings().select("dataset", COMMIT_COLUMN).distinct()
        return latest_df.union(
            lookup_join(self.log, live_commits_df, live_commits_df.columns, "left_semi")
        ).distinct()

    def quarantine(self) -> DataFrame:
        """Read the rejected records of the current snapshots."""
        rejected_df = quarantine_table(self.spark, self.output_dir).read_commits(
            self._live_anywhere
        )
        return lookup_join(
            rejected_df, self.holdings(), [*SOURCE_KEY, COMMIT_COLUMN], "left_semi"
        ).drop(COMMIT_COLUMN)

    def freshness(self) -> DataFrame:
        """Label each folder and dataset ``refreshed`` (by the last run), ``stale`` or ``absent``."""
        key_dfs = [
            self.read(name).select("folder", lit(name).alias("dataset"))
            for name in DATASET_SCHEMAS
        ]
        row_counts_df = (
            reduce(DataFrame.union, key_dfs)
            .groupBy(*SOURCE_KEY)
            .agg(count("*").alias("rows_held"))
        )
        latest_loads_df = get_latest_records(
            self.log.filter(col("status") == "loaded"), SOURCE_KEY, COMMIT_COLUMN
        )
        compaction_commits = (
            self.log.filter(col("status") == CARRIED)
            .agg(collect_set(COMMIT_COLUMN))
            .scalar()
        )
        commits = sequence(lit(0), lit(max(self.commits, default=0)).cast(BIGINT))
        last_run_commit = array_max(array_except(commits, compaction_commits))
        status = (
            when(col(COMMIT_COLUMN).isNull(), "absent")
            .when(col(COMMIT_COLUMN) == last_run_commit, "refreshed")
            .otherwise("stale")
        )
        return (
            self.log.select(*SOURCE_KEY)
            .distinct()
            .join(latest_loads_df, SOURCE_KEY, "left")
            .join(row_counts_df, SOURCE_KEY, "left")
            .select(
                *SOURCE_KEY,
                status.alias("status"),
                "snapshot_date",
                or_zero("rows_held"),
            )
        )

    def stored_rows(self) -> DataFrame:
        """Count ``rows_stored`` per folder and dataset, including superseded rows."""
        tables = {
            name: dataset_table(self.spark, self.output_dir, name)
            for name in DATASET_SCHEMAS
        }
        key_dfs = [
            table.read().select("folder", lit(name)) for name, table in tables.items()
        ]
        all_keys_df = reduce(DataFrame.union, key_dfs).toDF(*SOURCE_KEY)
        return all_keys_df.groupBy(*SOURCE_KEY).agg(count("*").alias("rows_stored"))

    def superseded_folders(self) -> list[str]:
        """List the directories of logged commits with no live data and of older summaries."""
        table_commits = [
            (dataset_table(self.spark, self.output_dir, dataset), live_commits)
            for dataset, live_commits in self._live_commits.items()
        ]
        table_commits.append(
            (quarantine_table(self.spark, self.output_dir), self._live_anywhere)
        )
        retained_summary_commits = [self.summarised, *self.recent_commits]
        table_commits.append(
            (load_summary_table(self.spark, self.output_dir), retained_summary_commits)
        )
        return [
            folder
            for table, live_commits in table_commits
            for folder in table.all_folders(
                sorted(set(self.commits) - set(live_commits))
            )
        ]

    @property
    def _live_anywhere(self) -> list[int]:
        return sorted(set(self.commits[-1:]).union(*self._live_commits.values()))

    @cached_property
    def _live_commits(self) -> dict[str, list[int]]:
        if len(self.commits) < 2:
            return dict.fromkeys(DATASET_SCHEMAS, self.commits)
        live_commits_df = (
            self.holdings()
            .groupBy("dataset")
            .agg(sort_array(collect_set(COMMIT_COLUMN)))
        )
        return dict.fromkeys(DATASET_SCHEMAS, []) | dict(live_commits_df.collect())
