"""Address formatting and join keys for address matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    contains,
    left,
    length,
    lit,
    lpad,
    regexp_replace,
    regexp_substr,
    substring_index,
    trim,
    upper,
    when,
)

from sitewarden.functions.common import ColumnOrName, as_column, null_if_empty


def clean_postal_code(code: ColumnOrName) -> Column:
    """Restore postal codes that spreadsheets made numeric: ``2063`` or ``2063.0`` to ``02063``."""
    code = as_column(code)
    code = when(code.endswith(".0"), left(code, length(code) - 2)).otherwise(code)
    return when(length(code).between(1, 4), lpad(code, 5, "0")).otherwise(code)


def assemble_address(
    street: ColumnOrName = "site_address",
    city: ColumnOrName = "site_city",
    state: ColumnOrName = "site_state",
    postal_code: ColumnOrName = "site_zip",
) -> Column:
    """Build ``street,city,state,zip``, skipping null or empty components; null if none remain."""
    components = array(street, city, state, clean_postal_code(postal_code))
    return null_if_empty(concat_ws(",", array_remove(components, "")))


def address_key(address: ColumnOrName) -> Column:
    """Normalize an address into a join key by uppercasing, collapsing whitespace and trimming."""
    return trim(regexp_replace(upper(address), r"\s{2,}|[^\S ]", " "))


def site_key() -> Column:
    """Return the address key of an inspection's work site, or null if the street is missing."""
    return when(col("site_address") != "", address_key(assemble_address()))


def house_number(key: ColumnOrName) -> Column:
    """Return the leading digits of an address, or null if there are none."""
    return regexp_substr(key, lit("^[0-9]+"))


def last_address_component(key: ColumnOrName) -> Column:
    """Return the text after the last comma (usually the postal code); null if there is no comma."""
    return when(contains(key, lit(",")), substring_index(key, ",", -1))
