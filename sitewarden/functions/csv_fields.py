"""Split CSV records into fields and validate them against their declared types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from sitewarden.functions.common import ColumnOrName, as_column, null_if_empty

_QUOTED = '"((?:[^"]++|"")*+)"?'
_FIELD_AFTER_COMMA = f",((?:{_QUOTED})?[^,]*+)"

_INTEGER = "-?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The required format for each type. A cast alone would be too lenient: it
# accepts ' 7', '2020-3' and '1.005'.
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal(12,2)": rf"{_INTEGER}(?:\.[0-9]{{1,2}})?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
}


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into a variable-length array. Empty fields, quoted or not, become null.

    ``from_csv`` is unsuitable because it requires a fixed schema and hides field count mismatches.
    """
    record = as_column(record)

    def unquote(field: Column) -> Column:
        content = replace(regexp_extract(field, f"^{_QUOTED}", 1), lit('""'), lit('"'))
        after_quote = regexp_replace(field, f"^{_QUOTED}", "")
        return when(field.startswith('"'), concat(content, after_quote)).otherwise(
            field
        )

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    fields = when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
    return transform(fields, null_if_empty)


def is_malformed(value: Column, type_name: Column) -> Column:
    """Check whether a non-null field has an invalid format or is out of range for its type."""
    malformed_expr = when(value.isNull() | type_name.isNull(), False)
    for data_type, pattern in TYPE_PATTERNS.items():
        is_valid = value.rlike(rf"^{pattern}\z") & value.try_cast(data_type).isNotNull()
        malformed_expr = malformed_expr.when(type_name == data_type, ~is_valid)
    return malformed_expr.otherwise(False)
