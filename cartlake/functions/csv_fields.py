"""Strict CSV field parsing.

Spark's CSV reader tolerates unescaped quotes and cannot always distinguish an empty field from a
quoted empty string. Neither is acceptable for a database load, so records are parsed with column
expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def split_record(record: Column, field_count: int) -> Column:
    """Split a record into exactly `field_count` fields, keeping quotes; return null if malformed."""
    well_formed = record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(well_formed, fields)


def field_text(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null, or an empty string if quoted."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def try_cast_field(text: Column, sql_type: str) -> Column:
    """Cast `text` to a string, integer or decimal type; return null if invalid or out of range."""
    if sql_type == "string":
        return text
    pattern = _DECIMAL_PATTERN if sql_type.startswith("decimal") else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), F.trim(text).try_cast(sql_type))


def opens_quoted_field(line: Column) -> Column:
    """Check whether a line starts a record and ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field contains no unescaped quotes."""
    return line.rlike(rf"\A{_QUOTED_CONTENT_PATTERN}\z")


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field closes it and ends the record."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z')
