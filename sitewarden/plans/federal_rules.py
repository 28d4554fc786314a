"""Build the federal rule catalog from stored rule pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    size,
    stack,
    struct,
    transform,
    when,
)

from sitewarden.functions.common import let, null_if_empty
from sitewarden.functions.entities import decode_entities
from sitewarden.functions.markup import (
    ANY_ELEMENT,
    NO_CONTENT,
    extract_all_matches,
    content_before,
    end_tag,
    extract_first_match,
    extract_list_items,
    extract_nested_elements,
    plain_text,
    start_tag,
    tag_with_attribute,
    strip_hidden_markup,
    remove_elements,
)
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import has_crowded_key
from sitewarden.operators.sequences import epoch_hour, in_sequence
from sitewarden.operators.versions import get_latest_records
from sitewarden.plans.catalog import RULE_KEY, select_catalog_columns
from sitewarden.plans.links import (
    SAFETY_PARTS,
    is_rule_url,
    extract_listed_rule_urls,
    get_successful_fetches,
)
from sitewarden.workspace import materialize

# CSS classes and link prefix used in the publisher's rule page HTML.
HEADER_CLASS = "bulleted-list-header node-header"
BLOCK_CLASS = "field--item"
NUMBER_CLASS = "paragraph--type--regulations-standard-number"
NUMBER_LINK = "/laws-regs/interlinking/standards/"
BODY_CLASS = "standard-paragraph-body-p"

# Fields in a page's header list, in order.
HEADER_FIELDS = (
    "part_number",
    "part_title",
    "subpart",
    "subpart_title",
    "standard_number",
    "standard_title",
)

# Included in every page digest. Increment whenever `parse_pages` changes to force a full reparse.
PARSER_VERSION = 1


def get_current_pages(pages: DataFrame) -> DataFrame:
    """Return the visible ``markup`` of the latest successful fetch for each ``url``."""
    fetches = pages.filter(col("html").isNotNull()).select("url", "fetched_at", "html")
    latest_fetches = get_latest_records(fetches, ["url"], "fetched_at")
    return with_computed_columns(
        latest_fetches, markup=strip_hidden_markup("html")
    ).select("url", "markup")


def compute_page_digests(pages: DataFrame) -> DataFrame:
    """Return the timestamp and ``digest`` of the latest successful fetch for each ``url``."""
    digest = sha2(concat(lit(f"{PARSER_VERSION} "), "html"), 256).alias("digest")
    fetches = pages.filter(col("html").isNotNull()).select("url", "fetched_at", digest)
    return get_latest_records(fetches, ["url"], "fetched_at")


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract the full plain text of each current page."""
    return get_current_pages(pages).select(
        "url", plain_text("markup").alias("page_text")
    )


def parse_listed_pages(
    pages: DataFrame, index_url: str, parts: Sequence[str] = SAFETY_PARTS
) -> DataFrame:
    """Apply :func:`parse_pages` to the current rule pages found through the index."""
    listed_urls = extract_listed_rule_urls(pages, index_url, parts).select("url")
    return parse_pages(
        get_current_pages(pages.filter(is_rule_url("url"))).join(listed_urls, "url")
    )


def parse_pages(current_pages: DataFrame, *columns: str) -> DataFrame:
    """Parse each page's header fields and numbered ``blocks``, keeping ``url`` and ``columns``.

    Pages with a missing or incomplete header get a ``reject_reason`` and null parsed fields.
    """
    header = get(extract_nested_elements("markup", "ul", exact_class=HEADER_CLASS), 0)
    header_values = transform(
        F.slice(extract_list_items(header), 1, len(HEADER_FIELDS)),
        lambda item: plain_text(remove_elements(item, "strong")),
    )
    reject_reason = when(col("values").isNull(), "no_header").when(
        size("values") < len(HEADER_FIELDS), "short_header"
    )
    fields = [
        when(reject_reason.isNull(), get("values", index)).alias(name)
        for index, name in enumerate(HEADER_FIELDS)
    ]
    blocks = when(
        reject_reason.isNull(), _filter_numbered_blocks(_extract_blocks("markup"))
    )
    return with_computed_columns(current_pages, values=header_values).select(
        "url",
        *columns,
        *fields,
        reject_reason.alias("reject_reason"),
        blocks.alias("blocks"),
    )


def federal_catalog(listed: DataFrame) -> DataFrame:
    """Build one catalog row per numbered block in the valid pages from :func:`parse_listed_pages`.

    Each page also gets a section-level row, so citations without a paragraph number still match.
    """
    section = struct(
        col("standard_number").alias(RULE_KEY),
        col("standard_title").alias("paragraph_text"),
    )
    entries = array_append("blocks", section)
    valid_pages = listed.filter(col("reject_reason").isNull())
    return select_catalog_columns(valid_pages.select(*HEADER_FIELDS, inline(entries)))


def rejected_pages(listed: DataFrame) -> DataFrame:
    """Return the pages rejected by :func:`parse_listed_pages`, with their ``reject_reason``."""
    return listed.filter(col("reject_reason").isNotNull()).select(
        "url", "reject_reason"
    )


def rule_blocks(pages: DataFrame) -> DataFrame:
    """Extract the paragraph number and text of all blocks, including nested ones, on current pages."""
    blocks = posexplode(_extract_blocks("markup")).alias("pos", "block")
    return (
        get_current_pages(pages).select("url", blocks).select("url", "pos", "block.*")
    )


def parse_page_versions(pages: DataFrame) -> DataFrame:
    """Parse the numbered ``blocks`` of each fetch, dropping fetches that have none."""
    blocks = _filter_numbered_blocks(_extract_blocks(strip_hidden_markup("html")))
    parsed = with_computed_columns(get_successful_fetches(pages), blocks=blocks)
    return parsed.filter(size("blocks") > 0).drop("html")


def rule_revisions(pages: DataFrame) -> DataFrame:
    """Find paragraphs added, removed or reworded between consecutive fetches of a page.

    Fetches without numbered blocks, such as error pages, are skipped. Pages fetched only once
    are filtered out before parsing.
    """
    refetch_flags = pages.groupBy("url").agg(
        (F.min("fetched_at") < F.max("fetched_at")).alias("again")
    )
    fetches = lookup_join(pages, refetch_flags.filter("again"), "url", "left_semi")
    versions = materialize(parse_page_versions(fetches))
    fetch_keys = ["url", "fetched_at"]
    time_bucket = (
        epoch_hour("fetched_at") if has_crowded_key(pages, ["url"], 1000) else None
    )

    # Each version is the new side of its own diff and the old side of the next version's diff.
    diff_timestamp = when(col("previous").isNotNull(), col("fetched_at"))
    diff_sides = stack(lit(2), diff_timestamp, lit(True), col("following"), lit(False))
    paragraphs = (
        in_sequence(versions, ["url"], "fetched_at", time_bucket)
        .select("url", "blocks", diff_sides.alias("fetched_at", "is_new"))
        .filter(col("fetched_at").isNotNull())
        .select(*fetch_keys, "is_new", posexplode("blocks").alias("pos", "block"))
    )
    text_with_position = struct("pos", "block.paragraph_text")
    paragraph_pairs = paragraphs.groupBy(*fetch_keys, f"block.{RULE_KEY}").agg(
        F.min(when(~col("is_new"), text_with_position)).alias("old"),
        F.min(when(col("is_new"), text_with_position)).alias("new"),
    )
    old_text = col("old.paragraph_text")
    new_text = col("new.paragraph_text")
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~old_text.eqNullSafe(new_text), "reworded")
    )
    return paragraph_pairs.filter(change_type.isNotNull()).select(
        *fetch_keys,
        RULE_KEY,
        change_type.alias("change_type"),
        old_text.alias("old_text"),
        new_text.alias("new_text"),
    )


def extract_paragraph_key(block: Column) -> Column:
    """Extract a block's number from its number div's leading link, falling back to a span id."""
    link_pattern = (
        start_tag("div", NUMBER_CLASS) + NO_CONTENT + tag_with_attribute("a", "href")
    )
    links = F.filter(
        extract_all_matches(block, link_pattern),
        lambda href: href.contains(NUMBER_LINK),
    )
    link_key = regexp_extract(get(links, 0), f"(?s){NUMBER_LINK}(.*)", 1)
    raw_key = coalesce(
        link_key, extract_first_match(block, tag_with_attribute("span", "id"))
    )
    return let(decode_entities(raw_key, in_attribute=True), null_if_empty)


def paragraph_text(block: Column) -> Column:
    """Extract the text of a block's bold italic heading, falling back to its body."""
    heading_pattern = (
        rf"{start_tag('strong')}[\t\n]*+{start_tag('em')}({content_before(end_tag('em'))})"
        rf"{end_tag('em')}[\t\n]*+{end_tag('strong')}"
    )
    body_pattern = (
        f"{start_tag(ANY_ELEMENT, BODY_CLASS)}({content_before(end_tag('div'))})"
    )
    return plain_text(
        coalesce(
            extract_first_match(block, heading_pattern),
            extract_first_match(block, body_pattern),
        )
    )


def _extract_blocks(markup: Column | str) -> Column:
    return transform(
        extract_nested_elements(markup, "div", has_class=BLOCK_CLASS),
        lambda block: struct(
            extract_paragraph_key(block).alias(RULE_KEY),
            paragraph_text(block).alias("paragraph_text"),
        ),
    )


def _filter_numbered_blocks(blocks: Column) -> Column:
    return F.filter(blocks, lambda block: block[RULE_KEY].isNotNull())
