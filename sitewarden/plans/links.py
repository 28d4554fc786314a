"""Link extraction and link graph analysis for stored web pages.

``pages`` always has one row per fetch: ``url``, ``fetched_at`` and ``html`` (null on failure).
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    lit,
    posexplode,
    when,
    xxhash64,
)

from sitewarden.functions.common import or_zero
from sitewarden.functions.entities import decode_entities
from sitewarden.functions.markup import (
    extract_all_matches,
    tag_with_attribute,
    strip_hidden_markup,
)
from sitewarden.functions.urls import resolve_url, strip_fragment
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.graphs import breadth_first_search, page_rank
from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import materialize, materialize_as_table

# Parts of the federal regulations that contain workplace safety rules.
SAFETY_PARTS = ("1904", "1910", "1915", "1917", "1918", "1926", "1928")

# URL patterns for rule pages and the subset that are appendices.
RULE_URL_PATTERN = "[0-9]{4}/[0-9]{4}[.][0-9]"
APPENDIX_URL_PATTERN = "App[A-Z]"


def is_rule_url(column_name: str) -> Column:
    """Return whether a column contains a rule page URL, excluding appendices."""
    return col(column_name).rlike(RULE_URL_PATTERN) & ~col(column_name).rlike(
        APPENDIX_URL_PATTERN
    )


def get_successful_fetches(pages: DataFrame) -> DataFrame:
    """Return the distinct successful fetches."""
    return (
        pages.filter(col("html").isNotNull())
        .select("url", "fetched_at", "html")
        .distinct()
    )


def get_stored_urls(pages: DataFrame) -> DataFrame:
    """Return the distinct URLs with at least one successful fetch."""
    return pages.filter(col("html").isNotNull()).select("url").distinct()


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract the links from each fetch as absolute URLs, with their position in the page.

    Links are extracted before deduplicating fetches to avoid shuffling the page HTML.
    """
    raw_hrefs = extract_all_matches(
        strip_hidden_markup("html"), tag_with_attribute("a", "href")
    )
    fetches = pages.filter(col("html").isNotNull()).select(
        "url", "fetched_at", xxhash64("html"), raw_hrefs.alias("all_written")
    )
    links = fetches.distinct().select(
        "url", "fetched_at", posexplode(concat("all_written")).alias("pos", "written")
    )
    decoded_href = decode_entities(col("written"), in_attribute=True)
    links = with_computed_columns(links, link=btrim(decoded_href, lit(" \t\n\f\r")))
    return with_computed_columns(links, href=resolve_url("url", "link")).drop(
        "written", "link"
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return distinct (``src``, ``dst``) edges across all fetches, with link fragments removed."""
    links = extract_links(pages)
    return links.select(
        col("url").alias("src"), strip_fragment("href").alias("dst")
    ).distinct()


def discover_rule_pages(
    pages: DataFrame, index_url: str, parts: Sequence[str] = SAFETY_PARTS
) -> DataFrame:
    """Find stored rule pages two hops from the index and count the ``listings`` linking to each."""
    return extract_listed_rule_urls(pages, index_url, parts).join(
        get_stored_urls(pages), "url", "left_semi"
    )


def extract_listed_rule_urls(
    pages: DataFrame, index_url: str, parts: Sequence[str]
) -> DataFrame:
    """Extract rule URLs from the listing pages for ``parts``, parsing only those and the index."""
    parts_pattern = "|".join(map(re.escape, parts)) or "(?!)"
    listings = materialize_as_table(
        extract_page_links(pages.filter(col("url") == index_url))
        .filter(col("dst").rlike(parts_pattern))
        .select(col("dst").alias("url"))
    )
    return (
        extract_page_links(lookup_join(pages, listings, "url", "left_semi"))
        .filter(is_rule_url("dst"))
        .groupBy(col("dst").alias("url"))
        .agg(count("*").alias("listings"))
    )


def missing_rule_pages(pages: DataFrame) -> DataFrame:
    """Find linked rule pages with no successful fetch, to be queued for the next crawl."""
    linked_urls = (
        extract_page_links(pages)
        .filter(is_rule_url("dst"))
        .groupBy(col("dst").alias("url"))
        .agg(
            count("*").alias("linking_pages"), F.min("src").alias("first_linking_page")
        )
    )
    success_counts = pages.groupBy("url").agg(count("html").alias("successes"))
    status = when(col("successes").isNull(), "never_fetched").when(
        col("successes") == 0, "fetch_failed"
    )
    return (
        linked_urls.join(success_counts, "url", "left")
        .select("url", status.alias("status"), "linking_pages", "first_linking_page")
        .filter(col("status").isNotNull())
    )


def crawl_depths(pages: DataFrame, index_url: str) -> DataFrame:
    """Compute the minimum hop count from the index to each stored page, or null if unreachable."""
    urls = materialize(get_stored_urls(pages))
    depths = breadth_first_search(
        _get_links_between(pages, urls), urls.filter(col("url") == index_url)
    )
    return urls.join(depths.withColumnRenamed("node", "url"), "url", "left")


def rank_rule_pages(pages: DataFrame) -> DataFrame:
    """Compute each rule page's referrer count and PageRank within the graph of rule pages."""
    rule_pages = pages.filter(is_rule_url("url"))
    urls = materialize(get_stored_urls(rule_pages))
    links = _get_links_between(rule_pages, urls)
    referrer_counts = links.groupBy(col("dst").alias("url")).agg(
        count("*").alias("referrers")
    )
    scores = page_rank(urls, links).withColumnRenamed("node", "url")
    return scores.join(referrer_counts, "url", "left").select(
        "url", or_zero("referrers"), "score"
    )


def _get_links_between(pages: DataFrame, urls: DataFrame) -> DataFrame:
    links = extract_page_links(pages).filter(col("src") != col("dst"))
    return materialize(lookup_join(links, urls.toDF("dst"), "dst", "inner"))
