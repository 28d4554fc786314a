"""List landed snapshot files, parse their paths and select the snapshots for a run.

Each office delivers a daily full dump of each dataset to its own landing folder, named
``<prefix>_<dataset>_<yyyyMMdd>.csv.zip``.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from sitewarden.operators.partitions import repartition_for_parallelism
from sitewarden.schemas import DATASET_SCHEMAS
from sitewarden.sources.filesystem import get_qualified_uri
from sitewarden.workspace import materialize_as_table


@dataclass(frozen=True)
class ArchiveLayout:
    """A publisher's naming conventions for archives and their members.

    Shards are numbered oldest first; partial-history loads start at ``first_recent_shard``.
    Datasets in ``unsharded`` have a single, unnumbered member. A run can fall back to a snapshot
    that is up to ``lookback_days`` old.
    """

    prefix: str = "enf"
    lookback_days: int = 1
    first_recent_shard: Mapping[str, int] = field(
        default_factory=lambda: {"inspection": 3, "violation_event": 8, "violation": 11}
    )
    unsharded: tuple[str, ...] = ("accident", "accident_abstract", "accident_injury")

    def member_pattern(self) -> Column:
        """Build a per-dataset regex that matches data members and captures the shard number."""
        shard_pattern = when(col("dataset").isin(*self.unsharded), "()").otherwise(
            "([0-9]+)"
        )
        return concat(
            lit(re.escape(self.prefix) + "_"), "dataset", shard_pattern, lit(r"\.csv")
        )

    def first_shard(self, full_history: bool) -> Column:
        """Return the lowest shard number to read for each row's dataset."""
        min_shards = {} if full_history else self.first_recent_shard
        cases = [
            when(col("dataset") == name, shard) for name, shard in min_shards.items()
        ]
        return coalesce(*cases, lit(0))


DEFAULT_LAYOUT = ArchiveLayout()


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the files under a landing folder, as an alternative to loading their binary content.

    Office folders are listed in parallel without reading file contents. Downstream tasks open
    ``file_uri`` directly, so archives can exceed the 2 GiB limit on a single value. Empty files
    are included with a ``file_size`` of 0. Names starting with a dot or an underscore are skipped.
    """
    schema = "file_path string, file_uri string, file_size long, is_folder boolean"

    def expand_folders(batches: Iterator[pa.RecordBatch], recursive: bool):
        for batch in batches:
            yield batch.filter(
                [not is_folder for is_folder in batch["is_folder"].to_pylist()]
            )
            for uri in batch.filter(batch["is_folder"])["file_uri"].to_pylist():
                filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
                selector = pyarrow.fs.FileSelector(folder, recursive=recursive)
                rows = []
                for info in filesystem.get_file_info(selector):
                    relative_path = info.path.removeprefix(folder)
                    if not re.search("/[._]", relative_path):
                        path_and_uri = unquote(uri) + relative_path, uri + quote(
                            relative_path
                        )
                        values = *path_and_uri, info.size, not info.is_file
                        rows.append(dict(zip(batch.schema.names, values, strict=True)))
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

    root_df = spark.createDataFrame(
        [("", get_qualified_uri(spark, landing_dir), None, True)], schema
    )
    offices_df = repartition_for_parallelism(
        root_df.mapInArrow(partial(expand_folders, recursive=False), schema),
        "file_path",
    )
    entries_df = offices_df.mapInArrow(partial(expand_folders, recursive=True), schema)
    return materialize_as_table(entries_df.filter(~col("is_folder")).drop("is_folder"))


def folder_of(path_column: str = "file_path") -> Column:
    """Extract the parent folder of a path, or an empty string if the path has no slash."""
    return regexp_extract(path_column, "(?s)^(.*)/", 1)


def parse_snapshot_paths(
    files_df: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Filter to snapshot files and add the folder, dataset and date parsed from each path."""
    pattern = rf"(?:^|/){re.escape(layout.prefix)}_({'|'.join(DATASET_SCHEMAS)})_([0-9]{{8}})\.csv\.zip\z"
    date_digits = regexp_extract("file_path", pattern, 2)
    snapshot_date = regexp_replace(
        date_digits, "^(?!0000)(....)(..)(..)|.+", "$1-$2-$3"
    ).try_cast("date")
    return files_df.withColumns(
        {
            "folder": folder_of(),
            "dataset": regexp_extract("file_path", pattern, 1),
            "snapshot_date": snapshot_date,
        }
    ).filter(col("snapshot_date").isNotNull())


def select_snapshots(
    files_df: DataFrame, run_date: date, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Select the latest snapshot per folder and dataset within the run date's lookback window.

    ``snapshot_date`` and ``file_path`` are null if no snapshot qualifies. Only paths are read.
    """
    expected_df = files_df.select(
        folder_of().alias("folder"),
        explode(lit(list(DATASET_SCHEMAS))).alias("dataset"),
    )
    candidates_df = _find_candidate_snapshots(
        files_df.select("file_path"), run_date, layout
    )
    return (
        expected_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy("folder", "dataset")
        .agg(F.max(struct("snapshot_date", "file_path")).alias("newest"))
        .select("folder", "dataset", "newest.*")
    )


def filter_selected_archives(
    files_df: DataFrame, run_date: date, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Filter to the files that :func:`select_snapshots` selects and add snapshot metadata.

    The selection is computed first, from paths alone, to avoid shuffling archive contents.
    """
    candidates_df = _find_candidate_snapshots(files_df, run_date, layout)
    latest_df = candidates_df.groupBy("folder", "dataset").agg(
        F.max(struct("snapshot_date", "file_path"))["file_path"].alias("file_path")
    )
    return candidates_df.join(
        materialize_as_table(latest_df), ["dataset", "file_path"], "left_semi"
    )


def _find_candidate_snapshots(
    files_df: DataFrame, run_date: date, layout: ArchiveLayout
) -> DataFrame:
    start_date = run_date - timedelta(days=layout.lookback_days)
    return parse_snapshot_paths(files_df, layout).filter(
        col("snapshot_date").between(start_date, run_date)
    )
