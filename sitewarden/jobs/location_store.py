"""Write and compact the append-only store of geocoded inspection locations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, to_date, trunc

from sitewarden.plans.inspections import current_inspections
from sitewarden.plans.locations import LOCATION_COLUMNS, SITE_COLUMNS, with_locations
from sitewarden.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, build_schema
from sitewarden.sources.filesystem import CleanupResult, remove_owned_folders
from sitewarden.sources.segments import SegmentedTable
from sitewarden.workspace import materialize_as_table

LOCATION_SCHEMA = build_schema(
    activity_nr=BIGINT,
    run_nr=INT,
    load_month=DATE,
    address=TEXT,
    lon=DOUBLE,
    lat=DOUBLE,
    geometry=TEXT,
)

# A report run compacts its store once this many small segments have accumulated.
MAINTAIN_AT = 8


def location_store(spark: SparkSession, state_dir: str) -> SegmentedTable:
    """Return the location store in a state's directory."""
    return SegmentedTable(
        spark, f"{state_dir}/locations", LOCATION_SCHEMA, "activity_nr"
    )


def to_location_rows(geocoded: DataFrame, run_nr: int | None = None) -> DataFrame:
    """Project ``with_locations`` output to the store's schema, dropping rows with no location."""
    return geocoded.filter(col("address").isNotNull()).select(
        "activity_nr",
        lit(run_nr).cast(INT).alias("run_nr"),
        trunc(to_date("load_dt"), "month").alias("load_month"),
        *LOCATION_COLUMNS,
    )


def append_new_locations(
    store: SegmentedTable, locations: DataFrame, range_filter: Column | None = None
) -> None:
    """Append locations for inspections not yet in the store, so that retries are idempotent.

    Only the key ranges covering ``locations`` are read; pass ``range_filter`` if they are known.
    """
    existing = (
        store.read_around(locations)
        if range_filter is None
        else store.read().filter(range_filter)
    )
    store.append(locations.join(existing, "activity_nr", "left_anti"))


def compact_locations(store: SegmentedTable, min_segments: int = 2) -> CleanupResult:
    """Compact the store's small segments, and only then remove the superseded ones.

    No rows change, and compaction is safe to retry after an interruption at any point.
    """
    store.compact(min_segments)
    return remove_owned_folders(store.spark, store.superseded_folders())


def build_monthly_backfill(
    inspections: DataFrame, gazetteer: DataFrame, first_month: date
) -> dict[date, DataFrame]:
    """Return all locations for a backfill, batched by each inspection's latest load month.

    Batches are ordered oldest first. The ``first_month`` batch also includes all earlier months.
    """
    geocoded = with_locations(
        current_inspections(inspections, *SITE_COLUMNS), gazetteer
    )
    clamped_month = greatest("load_month", lit(first_month))
    locations = to_location_rows(geocoded).withColumn("load_month", clamped_month)
    locations = materialize_as_table(locations.sortWithinPartitions("load_month"))
    months = sorted(
        month for (month,) in locations.select("load_month").distinct().collect()
    )
    return {month: locations.filter(col("load_month") == month) for month in months}
