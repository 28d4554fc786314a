"""The state rule catalog, extracted from the rule tables on stored division pages."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    size,
    substring_index,
    transform,
    when,
)

from sitewarden.functions.markup import (
    bare_start_tag,
    content_before,
    end_tag,
    extract_first_match,
    extract_flat_elements,
    extract_nested_elements,
    plain_text,
    start_tag,
)
from sitewarden.operators.columns import with_computed_columns
from sitewarden.plans.catalog import RULE_KEY, select_catalog_columns
from sitewarden.plans.federal_rules import get_current_pages


@dataclass(frozen=True)
class StateSite:
    """URL and HTML parsing configuration for a state's rules website.

    ``division_url`` is a template with a ``{}`` placeholder for the division number.
    """

    division_url: str
    divisions: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    rule_prefix: str = "437"
    section_class: str = "anchor rule-section"
    title_class: str = "text-green"

    def is_division_page(self) -> Column:
        """Check whether ``url`` is a division page URL, ignoring any query string."""
        urls = [self.division_url.format(number) for number in self.divisions]
        url_prefix = self.division_url.partition("{")[0]
        return col("url").startswith(url_prefix) & substring_index("url", "?", 1).isin(
            urls
        )


def extract_page_sections(pages: DataFrame, site: StateSite) -> DataFrame:
    """Extract ``section`` markup from the current division pages, with page and section titles."""
    heading_pattern = f"{start_tag('h2')}({content_before(end_tag('h2'))})"
    title_pattern = (
        f"{start_tag('h4', site.title_class)}({content_before(start_tag('br'))})<"
    )
    divisions = with_computed_columns(
        get_current_pages(pages.filter(site.is_division_page())),
        part_title=plain_text(extract_first_match("markup", heading_pattern)),
    )
    section = explode(
        extract_nested_elements("markup", "div", exact_class=site.section_class)
    )
    sections = divisions.select("url", "part_title", section.alias("section"))
    return with_computed_columns(
        sections,
        standard_title=plain_text(extract_first_match("section", title_pattern)),
    )


def extract_table_rows(sections: DataFrame) -> DataFrame:
    """Extract each HTML table ``row`` with its ``cells`` and its attribute-free ``bare_cells``."""
    rows = sections.withColumn(
        "row", explode(extract_flat_elements("section", "tr", "tr|table"))
    )
    rows = with_computed_columns(
        rows.drop("section"), cells=extract_flat_elements("row", "td", "td|th")
    )
    return with_computed_columns(
        rows, bare_cells=F.filter("cells", lambda cell: _has_no_attributes(cell, "td"))
    )


def state_catalog(pages: DataFrame, site: StateSite) -> DataFrame:
    """Build the state rule catalog from HTML table rows.

    A row qualifies if it has no attributes and exactly two attribute-free cells, the first of
    which starts with a rule number.
    """
    rules = extract_table_rows(extract_page_sections(pages, site)).filter(
        _is_rule_row(site)
    )
    rule_number = col("texts")[0]
    subject = col("texts")[1]
    return select_catalog_columns(
        with_computed_columns(
            rules, texts=transform("bare_cells", plain_text)
        ).withColumns(
            {
                RULE_KEY: rule_number,
                "standard_number": rule_number,
                "paragraph_text": subject,
            }
        )
    )


def skipped_state_rules(pages: DataFrame, site: StateSite) -> DataFrame:
    """Find rule rows excluded from the catalog due to irregular markup, with the reason."""
    skipped = extract_table_rows(extract_page_sections(pages, site)).filter(
        ~_is_rule_row(site)
    )
    has_attributes = ~_has_no_attributes(col("row"), "tr") | (
        size("bare_cells") < size("cells")
    )
    reason = (
        when(has_attributes, "attributes")
        .when(size("cells") != 2, "cell_count")
        .otherwise("leading_markup")
    )
    return (
        with_computed_columns(skipped, rule_number=plain_text(get("cells", 0)))
        .filter(col("rule_number").startswith(site.rule_prefix))
        .select("url", "rule_number", reason.alias("reason"))
    )


def _has_no_attributes(element: Column, tag_name: str) -> Column:
    return element.rlike("^" + bare_start_tag(tag_name))


def _is_rule_row(site: StateSite) -> Column:
    has_rule_prefix = get("bare_cells", 0).rlike(
        rf"^<[^>]*+>[\t\n]*+{re.escape(site.rule_prefix)}"
    )
    return (
        _has_no_attributes(col("row"), "tr")
        & (size("bare_cells") == 2)
        & has_rule_prefix
    )
