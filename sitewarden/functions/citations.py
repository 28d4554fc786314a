"""Normalize citation codes recorded by inspectors to the format used in the rule catalogs.

A state code such as ``OAR 437-001-0760(1)(a)`` is catalogued by its rule, ``437-001-0760``.
A federal code is packed as ``19100147 C04 II B 1`` and catalogued as ``1910.147(c)(4)(ii)(B)(1)``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from sitewarden.functions.common import ColumnOrName, as_column

STATE_PREFIX = "OAR "
GENERAL_DUTY_CODE = "5A0001"

_PACKED = r"^19[0-9]{6}(?: |\z)"
_WELL_FORMED = r"(?d)^19[0-9]{6}(?: [A-Z].*)?\z"

# Optional levels after the paragraph letter: number, Roman numeral, item and sub-item. The number
# group is non-greedy, so the match uses as many levels as the full code allows.
_PARAGRAPH_LEVELS = r"(?d)^(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: ([0-9]+))?)?)?\z"

_WITHOUT_LEADING_ZEROS = r"(?d)^(?=.) *+(?:0+(?=[0-9]))?(.*?) *\z"
_WITHOUT_OUTER_ZEROS = r"(?d)^(?=.)0*+ *+(.*?) *0*\z"


def normalize_state_citation(code: ColumnOrName, prefix: str = STATE_PREFIX) -> Column:
    """Extract the rule number from a state code. Codes without the prefix are unchanged."""
    code = as_column(code)
    rule = substring_index(substr(code, lit(len(prefix) + 1)), "(", 1)
    return when(code.startswith(prefix), trim(rule)).otherwise(code)


def normalize_federal_citation(
    code: ColumnOrName, legacy_zeros: bool = False
) -> Column:
    """Convert a packed federal code to its paragraph number.

    Malformed packed codes only have their spaces removed; other codes are unchanged.
    ``legacy_zeros`` strips both leading and trailing zeros, as older reports did. This turns
    section 1200 into 12, so use it only to audit those reports.
    """
    code = as_column(code)
    suffix = substr(code, lit(11))
    letter = concat(lit("("), lower(substring(code, 10, 1)), lit(")"))

    def format_level(group: int, value_pattern: str) -> Column:
        """Return a paragraph level in parentheses, or an empty string if it is absent."""
        return regexp_replace(
            regexp_extract(suffix, _PARAGRAPH_LEVELS, group), value_pattern, "($1)"
        )

    number_pattern = _WITHOUT_OUTER_ZEROS if legacy_zeros else _WITHOUT_LEADING_ZEROS
    space_count = length(suffix) - length(replace(suffix, lit(" ")))
    paragraph = concat_ws(
        "",
        _extract_section(code, legacy_zeros),
        when(length(code) > 9, letter),
        when(length(code) > 10, format_level(1, number_pattern)),
        when(space_count > 0, lower(format_level(2, "(.+)"))),
        when(space_count > 1, format_level(3, "(.+)")),
        when(space_count > 2, format_level(4, number_pattern)),
    )
    return when(code.rlike(_WELL_FORMED), paragraph).otherwise(
        _remove_spaces_if_packed(code)
    )


def normalize_citation(code: ColumnOrName, legacy_zeros: bool = False) -> Column:
    """Normalize any raw code to its catalog key. A state code may wrap a packed federal code."""
    return normalize_federal_citation(normalize_state_citation(code), legacy_zeros)


def cited_section(code: ColumnOrName) -> Column:
    """Return the normalized code up to its first ``(``, avoiding the cost of parsing the rest."""
    code = normalize_state_citation(code)
    return when(code.rlike(_WELL_FORMED), _extract_section(code)).otherwise(
        substring_index(_remove_spaces_if_packed(code), "(", 1)
    )


def classify_citation_format(code: ColumnOrName) -> Column:
    """Classify a code's format, which determines how it is normalized."""
    code, unprefixed = as_column(code), normalize_state_citation(code)
    is_state = code.startswith(STATE_PREFIX)
    is_federal = unprefixed.rlike(_WELL_FORMED)
    return (
        when(coalesce(code, lit("")) == "", "missing")
        .when(is_federal & is_state, "federal_adopted_by_state")
        .when(is_federal, "federal")
        .when(unprefixed.rlike(_PACKED), "malformed_federal")
        .when(is_state, "state")
        .when(code == GENERAL_DUTY_CODE, "general_duty")
        .otherwise("other")
    )


def enclosing_paragraphs(paragraph: ColumnOrName) -> Column:
    """Return a paragraph and its ancestors: ``1910.34(c)(4)``, ``1910.34(c)``, ``1910.34``."""
    paragraph = as_column(paragraph)
    level_count = length(paragraph) - length(replace(paragraph, lit("(")))
    return transform(
        sequence(level_count + 1, lit(1)),
        lambda depth: call_function("substring_index", paragraph, lit("("), depth),
    )


def _extract_section(code: Column, legacy_zeros: bool = False) -> Column:
    digits = substring(code, 5, 4)
    number = (
        btrim(digits, lit("0"))
        if legacy_zeros
        else digits.try_cast("int").cast("string")
    )
    return concat(substring(code, 1, 4), lit("."), number)


def _remove_spaces_if_packed(code: Column) -> Column:
    return when(code.rlike(_PACKED), replace(code, lit(" "))).otherwise(code)
