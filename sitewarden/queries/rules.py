"""Named queries on the stored rule pages and the rule catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, to_date

from sitewarden.jobs import catalogs
from sitewarden.jobs.parsed_pages import refresh_parsed_pages
from sitewarden.plans import catalog, federal_rules, links, state_rules, wordings
from sitewarden.queries.parameters import EARLIER_CATALOG_DAY, INDEX_URL, STATE_SITE
from sitewarden.sources.tables import (
    get_lookup_table,
    publish_table,
    read_table,
    read_tables,
)
from sitewarden.workspace import make_temp_output_path


def page_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of every stored page."""
    return federal_rules.extract_page_texts(_read_rule_pages(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from every page fetch as absolute URLs."""
    return links.extract_links(_read_rule_pages(spark, data_dir))


def discover_rule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rule pages two links away from the index."""
    return links.discover_rule_pages(_read_rule_pages(spark, data_dir), INDEX_URL)


def missing_rule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked rule pages that were never fetched successfully."""
    return links.missing_rule_pages(_read_rule_pages(spark, data_dir))


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's crawl depth from the index, if it is reachable."""
    return links.crawl_depths(_read_rule_pages(spark, data_dir), INDEX_URL)


def rule_reference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rule pages by centrality in the cross-reference graph."""
    return links.rank_rule_pages(_read_rule_pages(spark, data_dir))


def page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six header fields of each discovered rule page, or its rejection reason."""
    return federal_rules.parse_listed_pages(
        _read_rule_pages(spark, data_dir), INDEX_URL
    ).drop("blocks")


def rule_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paragraph blocks of every page, with their numbers and text."""
    return federal_rules.rule_blocks(_read_rule_pages(spark, data_dir))


def rule_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paragraphs that were added, removed or reworded between fetches."""
    return federal_rules.rule_revisions(_read_rule_pages(spark, data_dir))


def rule_wording_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a history table of paragraph wordings with source pages and validity periods."""
    history = wordings.build_wording_history(_read_rule_pages(spark, data_dir))
    return publish_table(history, make_temp_output_path(spark, "wordings"))


def rule_wording_at_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation's rule text as of issuance, and whether it has changed since."""
    violations = read_table(spark, data_dir, "violation")
    return wordings.with_wording_at_citation(
        violations, rule_wording_history(spark, data_dir)
    )


def catalog_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listed pages an incremental refresh had to parse, and each page's result."""
    pages = _read_rule_pages(spark, data_dir)
    output_dir = make_temp_output_path(spark, "catalogs")
    for fetched_pages in (
        pages.filter(to_date("fetched_at") < EARLIER_CATALOG_DAY),
        pages,
    ):
        parsed_pages = refresh_parsed_pages(fetched_pages, output_dir, INDEX_URL)
    paragraph_count = array_size("blocks").alias("paragraphs")
    return parsed_pages.select(
        "url", "page_status", "standard_number", paragraph_count, "reject_reason"
    )


def federal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and publish the federal rule catalog."""
    output_dir = make_temp_output_path(spark, "catalogs")
    return catalogs.publish_federal_catalog(
        _read_rule_pages(spark, data_dir), output_dir, INDEX_URL
    )


def state_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and publish the state rule catalog."""
    output_dir = make_temp_output_path(spark, "catalogs")
    return catalogs.publish_state_catalog(
        _read_rule_pages(spark, data_dir), output_dir, STATE_SITE
    )


def skipped_state_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state rules excluded from the catalog, with the reason for each."""
    return state_rules.skipped_state_rules(
        _read_rule_pages(spark, data_dir), STATE_SITE
    )


def combine_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored federal and state catalogs into a lookup table with one row per rule."""
    return catalog.combine_catalogs(
        *read_tables(spark, data_dir, "standards", "state_standards")
    )


def refresh_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rules from the stored pages into the existing lookup table and return it."""
    output_dir = make_temp_output_path(spark, "catalogs")
    stored_catalog = catalog.select_catalog_columns(combine_catalogs(spark, data_dir))
    get_lookup_table(spark, output_dir).replace(stored_catalog)
    return catalogs.refresh_catalog(
        _read_rule_pages(spark, data_dir), output_dir, INDEX_URL, STATE_SITE
    )


def _read_rule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_pages")
