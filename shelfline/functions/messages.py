"""The feed's wire format: one flat UTF-8 JSON object per row, ending with its send timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from shelfline.functions.numbers import is_finite
from shelfline.functions.text import quoted_col, empty_as_null

TIME_FIELD = "timestamp"

# Timestamps are ISO 8601 in UTC, without an offset. Producers may omit zero fractional seconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?\z"

# Unquoted infinity aliases that Spark accepts but the feed format does not.
_INFINITY_ALIAS_PATTERN = r'\A(?>"(?:[^"\\]++|\\.)*+"|(?!INF|\+I)[^"])*+(?:INF|\+I)'


def _to_json_value(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(is_finite(value), value)
    return value


def encode_row(schema: StructType, keep_empty_text: bool = False) -> Column:
    """Serialize a row of ``schema`` as a JSON message.

    Missing values are written as explicit nulls, as are NaN and infinity, which JSON cannot
    represent. By default empty strings also become null, since they denote missing values in CSV.
    """
    values = []
    for field in schema:
        value = _to_json_value(field)
        if isinstance(field.dataType, StringType) and not keep_empty_text:
            value = empty_as_null(value)
        values.append(value.alias(field.name))
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": _TIME_FORMAT,
    }
    return F.to_json(F.struct(*values), options).cast("binary")


def parse_json_object(payload: Column, field_names: tuple[str, ...]) -> Column:
    """Parse the given message fields into a struct of variants, preserving their JSON types.

    The struct is null unless the payload is valid UTF-8 and contains exactly one JSON object.
    Unquoted ``NaN`` and ``Infinity`` are accepted.
    """
    text = F.try_validate_utf8(payload.cast("string"))
    # from_json stops after the first value. Wrapping the payload in an array makes trailing content
    # either break the syntax or displace the sentinel, which a payload cannot forge.
    sentinel = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_end":'), sentinel.cast("string"), F.lit("}]")
    )
    fields_ddl = ", ".join(f"`{name}` variant" for name in (*field_names, "_end"))
    items = F.from_json(
        wrapped, f"array<struct<{fields_ddl}>>", {"allowSingleQuotes": "false"}
    )
    is_single_object = F.get(items, 1)["_end"].try_cast("bigint") == sentinel
    has_infinity_alias = (text.contains("INF") | text.contains("+I")) & text.rlike(
        _INFINITY_ALIAS_PATTERN
    )
    return F.get(items, F.when(is_single_object & ~has_infinity_alias, 0))


def _is_number(value: Column) -> Column:
    variant_type = F.schema_of_variant(value)
    return variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith("DECIMAL")


def json_text(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_double(value: Column) -> Column:
    """Return a finite JSON number as a double; null otherwise, including for quoted numbers."""
    number = value.try_cast("double")
    return F.when(_is_number(value) & is_finite(number), number)


def parse_json_integer(value: Column) -> Column:
    """Parse an integral JSON number that fits 64 bits, such as ``12`` or ``12.0``; else null."""
    decimal_value = value.try_cast("decimal(38,19)")
    integer_value = decimal_value.try_cast("bigint")
    is_integral = (decimal_value == integer_value.cast("decimal(19,0)")) & (
        value.try_cast("double") % 1 == 0
    )
    return F.when(_is_number(value) & is_integral, integer_value)


def parse_send_time(text: Column) -> Column:
    """Parse a message's time field as a UTC timestamp, or return null if it is invalid."""
    return F.when(
        text.rlike(_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
