"""Cache the parse result of each rule page so that only changed pages are reparsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from sitewarden.operators.joins import lookup_join
from sitewarden.plans.federal_rules import (
    get_current_pages,
    compute_page_digests,
    parse_pages,
)
from sitewarden.plans.links import SAFETY_PARTS, is_rule_url, extract_listed_rule_urls
from sitewarden.sources.commits import KeyedTable
from sitewarden.workspace import materialize_as_table, materialize_measuring


def parsed_pages_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table with the ``digest`` and ``parse_pages`` output of every page ever listed."""
    return KeyedTable(spark, f"{output_dir}/parsed_pages", ["url"])


def refresh_parsed_pages(
    pages: DataFrame,
    output_dir: str,
    index_url: str,
    parts: Sequence[str] = SAFETY_PARTS,
) -> DataFrame:
    """Refresh the cache and return the rows of ``parse_listed_pages`` with a ``page_status``.

    A page is ``unchanged`` if its latest fetch matches the stored digest, however often it was
    fetched. Unchanged pages are neither shuffled nor parsed; all others are ``new`` or ``changed``.
    A page that is no longer listed is excluded, but stays cached in case it is listed again.
    """
    table = parsed_pages_table(pages.sparkSession, output_dir)
    is_initial_load = table.last_commit() is None
    rule_pages = pages.filter(is_rule_url("url"))
    listed_urls = extract_listed_rule_urls(pages, index_url, parts)
    current_digests = compute_page_digests(rule_pages).join(
        listed_urls, "url", "left_semi"
    )
    stored_digests = (
        current_digests.limit(0) if is_initial_load else table.read()
    ).select("url", col("digest").alias("stored"))
    status = (
        when(col("stored").isNull(), "new")
        .when(col("stored") != col("digest"), "changed")
        .otherwise("unchanged")
    )
    needs_parsing = col("page_status") != "unchanged"
    page_statuses, parse_count = materialize_measuring(
        current_digests.join(stored_digests, "url", "left").withColumn(
            "page_status", status
        ),
        count_if(needs_parsing),
        keep=materialize_as_table,
    )
    if parse_count or is_initial_load:
        pages_to_parse = materialize_as_table(
            page_statuses.filter(needs_parsing).select(current_digests.columns)
        )
        fetches = lookup_join(
            rule_pages, pages_to_parse, ["url", "fetched_at"], "left_semi"
        )
        write = table.replace if is_initial_load else table.upsert
        write(
            parse_pages(
                get_current_pages(fetches).join(pages_to_parse, "url"), "digest"
            )
        )
    return page_statuses.select("url", "page_status").join(
        table.read().drop("digest"), "url"
    )
