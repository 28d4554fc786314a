"""Spark expressions for extracting elements, attributes and plain text from HTML.

Preprocess each page once with :func:`strip_hidden_markup`. This guarantees that every ``<`` starts
a real tag ending at the next ``>``, which the other functions rely on. Matching ignores tag case
and attribute quoting style.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from sitewarden.functions.common import ColumnOrName, as_column, let, null_if_empty
from sitewarden.functions.entities import decode_entities

_NAME_END = r"(?=[\s/>])"
_RAW_TEXT_START = rf"<(?:script|style){_NAME_END}"
_HIDDEN_MARKUP = (
    r"<!--(?:-?>|.*?(?:--!?>|\z))"
    rf"|<(script|style){_NAME_END}.*?(?:</\1{_NAME_END}[^>]*+>|\z)"
    r"|<[!?][^>]*+>?"
)
_ANY_TAG = r"""</?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
_WELL_FORMED_TAG = (
    r"""</?[a-z](?:[^<>=]++|=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|(?!["'])))*+>"""
)
_WELL_FORMED_MARKUP = rf"[^<]++|(?!{_RAW_TEXT_START}){_WELL_FORMED_TAG}"

_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^">]*+"|'[^'>]*+'|[^\s>]*+))?"""
_CAPTURED_VALUE = r"""(?:\s*+=\s*+["']?+((?<=")[^">]*+|(?<=')[^'>]*+|[^\s>]*+))?"""

ANY_ELEMENT = r"[a-z][^\s/>]*+"
NO_CONTENT = r"(?:\s|<!>)*+"


def strip_hidden_markup(html: ColumnOrName) -> Column:
    """Replace each comment, doctype, script and style with the placeholder tag ``<!>``.

    Stray ``<`` characters and angle brackets inside a tag are escaped.
    """

    def normalize_token(token: Column) -> Column:
        inner = substr(token, lit(2), length(token) - 2)
        escaped = replace(replace(inner, lit("<"), lit("&lt;")), lit(">"), lit("&gt;"))
        return (
            when(token == "<", "&lt;")
            .when(token.rlike(f"(?i)^(?:{_WELL_FORMED_MARKUP})"), token)
            .when(token.rlike(f"(?i)^(?:<[!?]|{_RAW_TEXT_START})"), "<!>")
            .otherwise(concat(lit("<"), escaped, lit(">")))
        )

    tokens = regexp_extract_all(
        html, lit(f"(?is)(?:{_WELL_FORMED_MARKUP})++|{_HIDDEN_MARKUP}|{_ANY_TAG}|<"), 0
    )
    return array_join(transform(tokens, normalize_token), "")


def clean_whitespace(text: ColumnOrName) -> Column:
    """Remove tabs and line feeds, collapse spaces and trim. Non-breaking spaces are preserved."""
    return trim(regexp_replace(regexp_replace(text, r"[\t\n]+", ""), "  +", " "))


def plain_text(markup: ColumnOrName) -> Column:
    """Strip tags from preprocessed markup, decode entities and clean whitespace; null if empty."""
    text = decode_entities(regexp_replace(markup, "<[^>]*+>", ""))
    return let(clean_whitespace(text), null_if_empty)


def strip_markup(html: ColumnOrName) -> Column:
    """Extract plain text from raw HTML."""
    return plain_text(strip_hidden_markup(html))


def start_tag(
    name: str, has_class: str | None = None, exact_class: str | None = None
) -> str:
    """Build a regex for a start tag, optionally requiring one class or an exact ``class`` value."""
    if has_class:
        escaped_class = re.escape(has_class)
        value_pattern = rf"""(?:"(?:[^">]*\s)?{escaped_class}[\s"]|'(?:[^'>]*\s)?{escaped_class}[\s']|{escaped_class}[\s>])"""
    elif exact_class:
        escaped_value = re.escape(exact_class)
        value_pattern = rf"""(?:"{escaped_value}"|'{escaped_value}')"""
    else:
        return f"<(?i:{name}){_NAME_END}[^>]*+>"
    return rf"{_attribute_prefix_pattern(name, 'class')}\s*+=\s*+(?={value_pattern})[^>]*+>"


def bare_start_tag(name: str) -> str:
    """Build a regex for a start tag without attributes."""
    return rf"<(?i:{name})\s*+>"


def end_tag(name: str) -> str:
    """Build a regex for an end tag."""
    return f"</(?i:{name}){_NAME_END}[^>]*+>"


def tag_with_attribute(name: str, attribute: str) -> str:
    """Build a regex for a start tag with the given attribute, capturing its undecoded value."""
    return _attribute_prefix_pattern(name, attribute) + _CAPTURED_VALUE


def content_before(stop_pattern: str) -> str:
    """Build a regex for all markup up to the next tag matching ``stop_pattern`` or end of input."""
    return f"(?:[^<]++|(?!{stop_pattern})<)*+"


def extract_all_matches(markup: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of every match."""
    return regexp_extract_all(markup, lit(pattern), 1)


def extract_first_match(markup: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return get(extract_all_matches(markup, pattern), 0)


def extract_flat_elements(
    markup: ColumnOrName, name: str, closed_by: str | None = None
) -> Column:
    """Extract the start tag and content of each ``name`` element, allowing omitted end tags.

    An element ends at the next start or end tag matching ``closed_by``, which defaults to ``name``.
    """
    stop_pattern = f"</?(?i:{closed_by or name}){_NAME_END}"
    return extract_all_matches(
        markup, f"({start_tag(name)}{content_before(stop_pattern)})"
    )


def extract_nested_elements(
    markup: ColumnOrName, name: str, **class_filters: str
) -> Column:
    """Extract the start tag and content of matching elements at any depth, in document order.

    ``class_filters`` are passed to :func:`start_tag`. Unclosed elements extend to the end of input.
    """
    boundary = f"</?(?i:{name}){_NAME_END}"
    start_pattern = f"^{start_tag(name, **class_filters)}"

    def assemble_elements(parts: Column) -> Column:
        spans = F.filter(
            _find_element_spans(parts),
            lambda span: parts[span["start"]].rlike(start_pattern),
        )
        return transform(
            sort_array(spans),
            lambda span: array_join(
                transform(
                    sequence(span["start"], span["stop"] - 1), lambda i: parts[i]
                ),
                "",
            ),
        )

    return let(
        extract_all_matches(
            as_column(markup), f"({boundary}{content_before(boundary)})"
        ),
        assemble_elements,
    )


def extract_list_items(markup: ColumnOrName) -> Column:
    """Extract the start tag and content of each ``li`` at any depth, allowing omitted end tags."""
    content_pattern = content_before(f"</?(?i:li|[uo]l){_NAME_END}")
    open_item_pattern = f"(?:{start_tag('li')}|{end_tag('[uo]l')}){content_pattern}"
    implied_end_pattern = (
        f"({open_item_pattern})(?={start_tag('li')}|{end_tag('[uo]l')})"
    )
    return extract_nested_elements(
        regexp_replace(markup, implied_end_pattern, "$1</li>"), "li"
    )


def remove_elements(markup: ColumnOrName, name: str) -> Column:
    """Remove all ``name`` elements. Unclosed elements extend to the end of input."""

    def accumulate_part(acc: Column, part: Column) -> Column:
        is_start, is_end = (
            part.rlike(f"^{build_pattern(name)}").cast("int")
            for build_pattern in (start_tag, end_tag)
        )
        depth = greatest(acc["depth"] + is_start - is_end, lit(0))
        output = concat(acc["kept"], when(depth == 0, part).otherwise(""))
        return struct(depth.alias("depth"), output.alias("kept"))

    parts = split(markup, f"(?=</?(?i:{name}){_NAME_END})")
    initial_state = struct(lit(0).alias("depth"), lit("").alias("kept"))
    return aggregate(parts, initial_state, accumulate_part)["kept"]


def _find_element_spans(parts: Column) -> Column:
    """Pair the index of each start tag in ``parts`` with the index of its matching end tag.

    The n-th start tag, at index i, follows i - n end tags, which gives its depth without a running
    total; likewise for end tags. Sorting by depth and index puts each end tag after its start tag.
    """
    tags = transform(
        parts,
        lambda part, i: struct(i.alias("at"), part.startswith("</").alias("ends")),
    )
    start_tags = transform(
        F.filter(tags, lambda tag: ~tag["ends"])["at"],
        lambda i, n: struct((2 * n - i).alias("depth"), i.alias("at")),
    )
    end_tags = transform(
        F.filter(tags, lambda tag: tag["ends"])["at"],
        lambda i, n: struct((i - 2 * n - 1).alias("depth"), i.alias("at")),
    )

    def pair_tags(sorted_tags: Column) -> Column:
        def build_span(tag: Column, position: Column) -> Column:
            next_tag = get(sorted_tags, position + 1)
            stop = when(next_tag["depth"] == tag["depth"], next_tag["at"]).otherwise(
                size(parts)
            )
            return struct(tag["at"].alias("start"), stop.alias("stop"))

        return transform(sorted_tags, build_span)

    return let(sort_array(concat(start_tags, end_tags)), pair_tags)


def _attribute_prefix_pattern(name: str, attribute: str) -> str:
    target_pattern = rf"(?i:{attribute})(?=[\s/>=])"
    return rf"<(?i:{name}){_NAME_END}(?:[\s/]*+(?!{target_pattern}){_ATTRIBUTE})*+[\s/]*+{target_pattern}"
