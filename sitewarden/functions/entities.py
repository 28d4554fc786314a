"""Decode HTML character references, for which Spark has no built-in function."""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from sitewarden.functions.common import let

# Spark map lookups are linear scans, so put low code points, by far the most common, first.
_NAMED_ENTITIES = dict(sorted(html5.items(), key=lambda entry: entry[1]))

# HTML interprets numeric references 128 to 159 as Windows-1252.
_REMAPPED_CODE_POINTS = {
    str(number): html.unescape(f"&#{number};") for number in range(128, 160)
}

_NAMES_WITHOUT_SEMICOLON = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
_NUMERIC_ENTITY = "#[0-9]++;?|#[xX][0-9a-fA-F]++;?"
_ENTITY_IN_TEXT = f"^&({_NUMERIC_ENTITY}|[A-Za-z0-9]++;|{_NAMES_WITHOUT_SEMICOLON})"
_ENTITY_IN_ATTRIBUTE = f"^&({_NUMERIC_ENTITY}|[A-Za-z0-9]++;|(?:{_NAMES_WITHOUT_SEMICOLON})(?![A-Za-z0-9=]))"

_REPLACEMENT_CHARACTER = "\ufffd"


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric character references in one pass, leaving unknown names unchanged.

    With ``in_attribute``, ``&copy=1`` is treated as part of a query string, not a copyright sign.
    """
    pattern = _ENTITY_IN_ATTRIBUTE if in_attribute else _ENTITY_IN_TEXT

    def decode_leading_entity(token: Column) -> Column:
        def replace_entity(name: Column) -> Column:
            suffix = substr(token, length(name) + 2)
            return when(name != "", concat(_decode_entity(name), suffix))

        return coalesce(let(regexp_extract(token, pattern, 1), replace_entity), token)

    def decode_all(raw_text: Column) -> Column:
        tokens = regexp_extract_all(raw_text, lit("&[^&]*+|[^&]++"), 0)
        decoded = array_join(transform(tokens, decode_leading_entity), "")
        return when(raw_text.contains("&"), decoded).otherwise(raw_text)

    return let(text, decode_all)


def _decode_entity(name: Column) -> Column:
    return when(
        name.startswith("#"), let(_parse_code_point(name), _from_code_point)
    ).otherwise(_look_up(_NAMED_ENTITIES, name))


def _parse_code_point(name: Column) -> Column:
    decimal = regexp_extract(name, "^#0*([0-9]{1,7});?$", 1)
    hexadecimal = regexp_extract(name, "^#[xX]0*([0-9a-fA-F]{1,6});?$", 1)
    return coalesce(conv(hexadecimal, 16, 10), decimal).try_cast("int")


def _from_code_point(number: Column) -> Column:
    is_valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    # The leading byte-order mark is consumed by the decoder.
    encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(number), 8, "0")))
    return coalesce(
        _look_up(_REMAPPED_CODE_POINTS, number.cast("string")),
        when(is_valid, decode(encoded, "UTF-32")),
        lit(_REPLACEMENT_CHARACTER),
    )


def _look_up(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string,string>"), key
    )
