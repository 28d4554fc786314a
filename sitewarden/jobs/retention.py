"""Discover the datasets in an output directory and list their superseded directories.

The library never deletes data written by an earlier application. It only lists such directories,
leaving deletion to the process that enforces the storage retention policy.
"""

from pyspark.sql import SparkSession

from sitewarden.jobs.location_store import location_store
from sitewarden.sources import filesystem
from sitewarden.sources.commits import KeyedTable
from sitewarden.sources.consolidated import ConsolidatedTables
from sitewarden.sources.editions import POINTER_DIR, VersionedExport
from sitewarden.sources.ranges import RETAINED_STATE_VERSIONS, list_superseded_ranges
from sitewarden.sources.segments import SegmentedTable
from sitewarden.streaming.matching import get_pending_table


def list_exports(spark: SparkSession, output_dir: str) -> list[VersionedExport]:
    """List the published exports in an output directory and its per-state subdirectories."""
    return [
        VersionedExport(spark, path)
        for path in _find_outputs_containing(spark, output_dir, POINTER_DIR)
    ]


def list_location_stores(spark: SparkSession, output_dir: str) -> list[SegmentedTable]:
    """List the location store of each state."""
    state_dirs = _find_dirs_containing(spark, f"{output_dir}/state=*", "locations")
    return [location_store(spark, state_dir) for state_dir in state_dirs]


def superseded_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List replaced export versions, compacted segments, and obsolete table and stream commits."""
    datasets = [
        *list_exports(spark, output_dir),
        *list_location_stores(spark, output_dir),
        ConsolidatedTables(spark, output_dir),
        *[
            KeyedTable(spark, path, keys=[])
            for path in _find_outputs_containing(spark, output_dir, "base")
        ],
    ]
    folders = [
        folder for dataset in datasets for folder in dataset.superseded_folders()
    ]
    for path in _find_dirs_containing(spark, f"{output_dir}/*", "index"):
        folders += list_superseded_ranges(spark, path)
    pending_table = get_pending_table(spark, output_dir)
    return folders + pending_table.all_folders(
        pending_table.commits()[:-RETAINED_STATE_VERSIONS]
    )


def _find_outputs_containing(
    spark: SparkSession, output_dir: str, child_name: str
) -> list[str]:
    patterns = (f"{output_dir}/*", f"{output_dir}/state=*/*")
    return [
        path
        for pattern in patterns
        for path in _find_dirs_containing(spark, pattern, child_name)
    ]


def _find_dirs_containing(
    spark: SparkSession, pattern: str, child_name: str
) -> list[str]:
    return [
        path.removesuffix(f"/{child_name}")
        for path in filesystem.glob(spark, f"{pattern}/{child_name}")
    ]
