"""Named queries on addresses and maps."""

from pyspark.sql import DataFrame, SparkSession

from sitewarden.jobs import location_store
from sitewarden.plans import locations, maps
from sitewarden.queries.parameters import FIRST_LOCATION_MONTH, MAINTENANCE_MONTH
from sitewarden.sources.csv_files import publish_csv
from sitewarden.sources.tables import read_table, read_tables
from sitewarden.workspace import make_temp_output_path


def assemble_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single-line address and its join key for each inspection."""
    addresses = locations.build_site_addresses(
        read_table(spark, data_dir, "inspection")
    )
    return addresses.select("activity_nr", "address", "address_key")


def geocode_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the inspections whose address has a match in the gazetteer."""
    return locations.geocode_inspections(*_read_geocoding_inputs(spark, data_dir))


def maintain_location_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location store after a monthly backfill, two compactions and a replayed append."""
    store = location_store.location_store(
        spark, make_temp_output_path(spark, "backfill")
    )
    batches_by_month = location_store.build_monthly_backfill(
        *_read_geocoding_inputs(spark, data_dir), FIRST_LOCATION_MONTH
    )
    earlier_batches = [
        df for month, df in batches_by_month.items() if month < MAINTENANCE_MONTH
    ]
    later_batches = [
        df for month, df in batches_by_month.items() if month >= MAINTENANCE_MONTH
    ]
    for batches in (earlier_batches, later_batches):
        for df in batches:
            location_store.append_new_locations(store, df)
        location_store.compact_locations(store)
    if batches_by_month:
        location_store.append_new_locations(
            store, batches_by_month[min(batches_by_month)]
        )
    return store.read().drop("run_nr", "geometry")


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a CSV backlog of the addresses missing from the gazetteer."""
    backlog = locations.geocode_backlog(*_read_geocoding_inputs(spark, data_dir))
    return publish_csv(backlog, make_temp_output_path(spark, "backlog"))


def geocode_misspelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode addresses with minor typos using fuzzy matching."""
    return locations.geocode_misspelled(*_read_geocoding_inputs(spark, data_dir))


def geocode_with_postal_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each inspection by address, falling back to its postal area centroid."""
    return locations.geocode_with_postal_fallback(
        *_read_geocoding_inputs(spark, data_dir)
    )


def violation_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inspections and violations per grid cell at three zoom levels."""
    return maps.aggregate_map_grid(_load_map_input(spark, data_dir))


def inspections_near_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enforcement activity within one kilometre of each fatality site."""
    injuries = read_table(spark, data_dir, "accident_injury")
    return maps.inspections_near_deaths(_load_map_input(spark, data_dir), injuries)


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of cited sites."""
    return maps.violation_hotspots(_load_map_input(spark, data_dir))


def _read_geocoding_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "inspection", "gazetteer")


def _load_map_input(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_tables(spark, data_dir, "inspection", "violation", "gazetteer")
    return maps.build_map_input(*inputs)
