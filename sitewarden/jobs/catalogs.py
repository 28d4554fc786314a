"""Publish the rule catalogs extracted from stored pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitewarden.jobs.merges import merge_into
from sitewarden.jobs.parsed_pages import refresh_parsed_pages
from sitewarden.plans.catalog import combine_catalogs, select_catalog_columns
from sitewarden.plans.federal_rules import (
    federal_catalog,
    parse_listed_pages,
    rejected_pages,
)
from sitewarden.plans.links import SAFETY_PARTS
from sitewarden.plans.state_rules import StateSite, state_catalog
from sitewarden.schemas import CATALOG_SCHEMA
from sitewarden.sources.csv_files import read_csv, write_csv
from sitewarden.sources.tables import validate_inputs, get_lookup_table
from sitewarden.workspace import materialize, run_concurrently


def publish_catalog(rules: DataFrame, path: str) -> DataFrame:
    """Write a catalog as CSV in the fixed column order and read it back with string columns."""
    write_csv(select_catalog_columns(rules), path)
    return read_csv(rules.sparkSession, path, CATALOG_SCHEMA)


def publish_federal_catalog(
    pages: DataFrame,
    output_dir: str,
    index_url: str,
    parts: Sequence[str] = SAFETY_PARTS,
    incremental: bool = False,
) -> DataFrame:
    """Write ``federal_catalog`` and ``rejected_pages``, and return the catalog.

    An ``incremental`` run also maintains ``parsed_pages`` and parses only new or changed pages.
    """
    validate_inputs(rule_pages=pages)
    if incremental:
        parsed_pages = refresh_parsed_pages(pages, output_dir, index_url, parts)
    else:
        parsed_pages = materialize(parse_listed_pages(pages, index_url, parts))
    write_csv(rejected_pages(parsed_pages), f"{output_dir}/rejected_pages")
    return publish_catalog(
        federal_catalog(parsed_pages), f"{output_dir}/federal_catalog"
    )


def publish_state_catalog(
    pages: DataFrame, output_dir: str, site: StateSite
) -> DataFrame:
    """Write and return ``state_catalog``."""
    validate_inputs(rule_pages=pages)
    return publish_catalog(state_catalog(pages, site), f"{output_dir}/state_catalog")


def publish_catalogs(
    pages: DataFrame,
    output_dir: str,
    index_url: str,
    site: StateSite,
    parts: Sequence[str] = SAFETY_PARTS,
    incremental: bool = False,
) -> DataFrame:
    """Write the federal and state catalogs and return a lookup table built from their files."""
    federal_rules, state_rules = run_concurrently(
        pages.sparkSession,
        [
            lambda: publish_federal_catalog(
                pages, output_dir, index_url, parts, incremental
            ),
            lambda: publish_state_catalog(pages, output_dir, site),
        ],
    )
    return combine_catalogs(federal_rules, state_rules)


def refresh_catalog(
    pages: DataFrame,
    output_dir: str,
    index_url: str,
    site: StateSite,
    parts: Sequence[str] = SAFETY_PARTS,
) -> DataFrame:
    """Publish both catalogs, upsert them into the stored lookup table and return the merged table.

    Rules removed from the pages are retained so that old citations still resolve to their text.
    Federal pages are parsed only if they have changed since the last refresh.
    """
    latest_catalog = publish_catalogs(
        pages, output_dir, index_url, site, parts, incremental=True
    )
    return merge_into(
        get_lookup_table(pages.sparkSession, output_dir),
        select_catalog_columns(latest_catalog),
    )
