"""Resolve links against a base URL, following RFC 3986."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from sitewarden.functions.common import ColumnOrName, as_column, let

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = f"^{_SCHEME}(?://[^/?#]*+)?+"

# A host may have brackets only around an IPv6 address.
_MALFORMED_HOST = rf"^(?:{_SCHEME})?//[^/?#\[\]]*+(?!\[[0-9A-Fa-f:.]++\])[\[\]]"


def resolve_url(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve ``link`` to an absolute URL.

    The link is returned unchanged if its host is malformed or ``base`` is relative.
    """
    base, link = as_column(base), as_column(link)

    def extract_base_prefix(pattern: str) -> Column:
        return regexp_extract(base, pattern, 0)

    base_dir = concat(extract_base_prefix(f"{_ORIGIN}(?:[^?#]*(?=/))?"), lit("/"))
    prefix = (
        when(link.startswith("//"), extract_base_prefix(f"^{_SCHEME}"))
        .when(link.startswith("/"), extract_base_prefix(_ORIGIN))
        .when(link.startswith("?"), extract_base_prefix("^[^?#]*"))
        .when(link.startswith("#") | (link == ""), strip_fragment(base))
        .when(link.rlike(f"^{_SCHEME}"), "")
        .otherwise(base_dir)
    )
    resolved = let(concat(prefix, link), _remove_dot_segments)
    is_resolvable = base.rlike(f"^{_SCHEME}") & ~link.rlike(_MALFORMED_HOST)
    return when(is_resolvable, resolved).otherwise(link)


def strip_fragment(url: ColumnOrName) -> Column:
    """Remove the ``#`` fragment from a URL."""
    return substring_index(url, "#", 1)


def _remove_dot_segments(url: Column) -> Column:
    def accumulate_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1))))
            .otherwise(array_append(acc, segment))
        )

    url_pattern = f"(?s)({_ORIGIN})([^?#]*)(.*)"
    origin, path, suffix = (
        regexp_extract(url, url_pattern, group) for group in (1, 2, 3)
    )
    # A trailing "." or ".." refers to a directory, so the result ends with a slash.
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), accumulate_segment
    )
    normalized_url = concat(origin, array_join(resolved_segments, "/"), suffix)
    return when(url.contains("/."), normalized_url).otherwise(url)
