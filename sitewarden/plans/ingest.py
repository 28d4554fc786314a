"""Dataset loading, schema drift detection and snapshot diffs for office archives."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    bool_or,
    col,
    count_if,
    map_keys,
    size,
    sort_array,
    when,
)

from sitewarden.operators.joins import lookup_join
from sitewarden.schemas import DATASET_SCHEMAS
from sitewarden.sources.archives import declared_types, read_records, get_typed_records
from sitewarden.sources.snapshots import (
    DEFAULT_LAYOUT,
    ArchiveLayout,
    filter_selected_archives,
    parse_snapshot_paths,
)


def load_dataset(
    files: DataFrame,
    dataset: str,
    run_date: date,
    full_history: bool = False,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load a dataset's valid, typed records from a run's snapshots, with folder and shard."""
    archives = filter_selected_archives(files, run_date, layout).filter(
        col("dataset") == dataset
    )
    return get_typed_records(
        read_records(archives, full_history, layout), dataset, "folder", "shard"
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Find archive members whose column names or order differ from their dataset's schema."""
    actual = col("header")
    expected = map_keys(declared_types())
    return headers.filter(actual != expected).select(
        "folder",
        "dataset",
        "member_name",
        _array_join_or_null(sort_array(array_except(actual, expected)), ",").alias(
            "added_columns"
        ),
        _array_join_or_null(sort_array(array_except(expected, actual)), ",").alias(
            "missing_columns"
        ),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
    )


def snapshot_changes(
    files: DataFrame,
    old_date: date,
    new_date: date,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Find inspections added, removed or changed between two snapshots of each office.

    Offices missing a readable snapshot for either date are excluded, so a failed download is not
    reported as a mass deletion. Differences in ``load_dt``, shard or column order are ignored.
    """
    archives = parse_snapshot_paths(files, layout).filter(
        (col("dataset") == "inspection") & col("snapshot_date").isin(old_date, new_date)
    )
    records = read_records(archives, True, layout)
    comparable_folders = (
        records.filter("readable").groupBy("folder").count().filter(col("count") == 2)
    )

    compared_columns = [
        name for name in DATASET_SCHEMAS["inspection"].names if name != "load_dt"
    ]
    distinct_records = (
        get_typed_records(records, "inspection", "folder", "snapshot_date")
        .filter(col("activity_nr").isNotNull())
        .groupBy("folder", *compared_columns)
        .agg(
            bool_or(col("snapshot_date") == old_date).alias("in_old"),
            bool_or(col("snapshot_date") == new_date).alias("in_new"),
        )
    )
    changes = (
        distinct_records.groupBy("folder", "activity_nr")
        .agg(
            count_if("in_old").alias("old_records"),
            count_if("in_new").alias("new_records"),
            bool_or(col("in_old") != col("in_new")).alias("differs"),
        )
        .filter("differs")
    )
    change_type = (
        when(col("old_records") == 0, "added")
        .when(col("new_records") == 0, "removed")
        .otherwise("changed")
    )
    return lookup_join(changes, comparable_folders, "folder", "inner").select(
        "folder",
        "activity_nr",
        change_type.alias("change_type"),
        "old_records",
        "new_records",
    )


def _array_join_or_null(items: Column, separator: str) -> Column:
    return when(size(items) > 0, array_join(items, separator))
