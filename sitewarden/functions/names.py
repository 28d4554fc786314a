"""Business name parsing and normalization for entity matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    upper,
)

from sitewarden.functions.common import ColumnOrName
from sitewarden.functions.text import name_key

# Suffixes that indicate a company's legal form.
LEGAL_FORMS = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LIMITED",
    "LLC",
    "LLP",
    "LP",
    "LTD",
    "PLLC",
)

_TRADING_AS = r"\s(?:DBA|D/B/A|D\.B\.A\.?|AKA|A/K/A|T/A)[\s:]"
_PARTNER_SEPARATOR = r"\s/\s"

_LATIN_CAPITALS = [
    chr(code_point) for code_point in range(0xC0, 0x180) if chr(code_point).isupper()
]
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_CAPITALS
}
_UNACCENTED_LETTERS |= {"Ø": "O", "Đ": "D", "Ł": "L"}


def legal_name(name: ColumnOrName) -> Column:
    """Return the name in unaccented uppercase, without any trade name or joint-venture partners."""
    return regexp_replace(
        _to_unaccented_upper(name), f"(?s)(?:{_TRADING_AS}|{_PARTNER_SEPARATOR}).*", ""
    )


def trade_name(name: ColumnOrName) -> Column:
    """Extract the name after "dba" or a similar marker in unaccented uppercase; empty if absent."""
    return regexp_extract(_to_unaccented_upper(name), f"(?s){_TRADING_AS}(.*)", 1)


def core_name_key(upper_name: Column) -> Column:
    """Build a match key from an uppercase name, dropping a leading "THE" and legal suffixes."""
    without_periods = replace(upper_name, lit("."))
    suffix_pattern = "|".join(LEGAL_FORMS)
    return name_key(
        regexp_replace(
            without_periods, rf"^\W*THE\s|(?:[\s,&]+(?:{suffix_pattern}))+\W*\z", ""
        )
    )


def _to_unaccented_upper(name: ColumnOrName) -> Column:
    return translate(
        upper(name), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
