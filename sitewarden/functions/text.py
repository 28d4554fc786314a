"""Text helpers for line concatenation, tokenization and name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from sitewarden.functions.common import ColumnOrName

_WORD = r"[\p{L}\p{Nd}]+"
_NON_WORD = r"[^\p{L}\p{Nd}]+"


def concat_ordered_lines(
    line_number_col: str, text_col: str, separator: str = " "
) -> Column:
    """Aggregate a group's non-null lines into one string; null if there are none.

    Lines are sorted by line number (nulls last), then by text, so the result is independent of row
    order. Embedded line breaks become spaces; nothing is trimmed or truncated.
    """
    line = struct(
        col(line_number_col).isNull().alias("unnumbered"), line_number_col, text_col
    )
    sorted_lines = sort_array(collect_list(when(col(text_col).isNotNull(), line)))
    cleaned_lines = transform(
        sorted_lines, lambda x: regexp_replace(x[text_col], r"\r\n?|\n", " ")
    )
    return when(count(text_col) > 0, array_join(cleaned_lines, separator))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return transform(regexp_extract_all(text, lit(_WORD), 0), lower)


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name to an uppercase alphanumeric key; null if the result is empty."""
    return nullif(regexp_replace(upper(name), _NON_WORD, ""), lit(""))
