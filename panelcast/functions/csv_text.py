"""Strict parsing of individual CSV lines, for files whose schema is not known in advance.

A field must either contain no double quotes or be fully quoted, with embedded quotes doubled. Spark's built-in
parser repairs lines that break this rule, which would hide the malformed records these functions need to report.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,{_FIELD_PATTERN})*+\z"
_INVALID_NAME_CHARS = "[^A-Za-z0-9_ ]"
NULL_MARKERS = ("", "NA")


def is_well_formed(record: Column) -> Column:
    """Return whether every field in a record either contains no quotes or is correctly quoted."""
    return record.rlike(_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed(line), raw_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape embedded quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def missing_to_null(text: Column) -> Column:
    """Replace the missing-value markers in `NULL_MARKERS` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def normalized_name(name: Column) -> Column:
    """Normalize a header to snake_case: 'Sale (Dollars)' becomes 'sale_dollars'."""
    return lower(
        regexp_replace(trim(regexp_replace(name, _INVALID_NAME_CHARS, "")), " +", "_")
    )


def normalize_name(name: str) -> str:
    """Normalize a DataFrame column name using the same rule as `normalized_name`."""
    return "_".join(re.sub(_INVALID_NAME_CHARS, "", name).split()).lower()
