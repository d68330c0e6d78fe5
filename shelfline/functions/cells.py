"""Expressions for parsing CSV records and cells. Unparseable cells become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

# Strict numeric patterns. Spark's own casts are more lenient: they parse "5d" as 5.0.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NON_FINITE_PATTERN = r"NaN|[+-]?Inf(?:inity)?"

# Number formatting on product pages: currency sign, percent sign, thousands separators and spaces.
_FORMATTING_CHARS = "$%, "

# An RFC 4180 quoted field, in which quotes are escaped by doubling.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _is_full_match(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A(?:{pattern})\z")


def is_integer(cell: Column) -> Column:
    """Check whether the cell is a 64-bit integer with no decimal point."""
    return _is_full_match(cell, _INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull()


def is_decimal(cell: Column, non_finite: bool = False) -> Column:
    """Check whether the cell is a decimal number.

    With ``non_finite``, also accept NaN and infinity (case-insensitive).
    """
    return _is_full_match(
        cell,
        (
            f"{_DECIMAL_PATTERN}|(?i:{_NON_FINITE_PATTERN})"
            if non_finite
            else _DECIMAL_PATTERN
        ),
    )


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Strictly parse the cell as ``data_type``: ``$5`` is not a double, nor ``12.0`` an integer."""
    value = cell.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(_is_full_match(cell, _INTEGER_PATTERN), value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(
            _is_full_match(cell, f"{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}"), value
        )
    return value


def strip_formatting(cell: Column) -> Column:
    """Remove display formatting characters from the cell."""
    return F.translate(cell, _FORMATTING_CHARS, "")


def parse_displayed(cell: Column, data_type: DataType) -> Column:
    """Parse a display-formatted cell, such as ``$1,099.50``, ``64%``, or ``12.0`` for a count."""
    if isinstance(data_type, IntegralType):
        pattern = r"\A(-?[0-9]+)(?:\.0+)?\z"
    elif isinstance(data_type, (DoubleType, FloatType)):
        pattern = r"\A(-?[0-9]+(?:\.[0-9]+)?)\z"
    else:
        return parse_cell(cell, data_type)
    return F.regexp_extract(strip_formatting(cell), pattern, 1).try_cast(data_type)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return _is_full_match(
        line,
        f'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN[:-1]}',
    )


def split_csv_record(record: Column | str) -> Column:
    """Split a CSV record into fields, preserving their quotes.

    Unlike ``from_csv``, this needs no schema and distinguishes missing fields from empty ones.
    """
    field_pattern = F.lit(f"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),")
    raw_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), field_pattern, 1)
    return F.when(F.contains(record, F.lit('"')), raw_fields).otherwise(
        F.split(record, ",")
    )


def field_text(field: Column) -> Column:
    """Unquote a field from :func:`split_csv_record`; null if empty. Stray quotes are preserved."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & _is_full_match(field, _QUOTED_FIELD_PATTERN)
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
