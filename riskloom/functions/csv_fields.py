"""Strict parsing and serialisation of individual CSV lines.

A field either contains no commas or double quotes, or is fully quoted with embedded quotes
doubled. Spark's CSV reader silently repairs stray quotes and assumes all files share one header,
so it cannot identify malformed input lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a raw CSV field. Empty fields, quoted or not, become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def join_fields(values: Column) -> Column:
    """Serialise an array of strings as a CSV line, quoting fields only when needed."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        needs_quotes = value.contains(",") | value.contains('"')
        return when(value.isNull(), "").when(needs_quotes, quoted).otherwise(value)

    return array_join(transform(values, format_field), ",")
