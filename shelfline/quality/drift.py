"""Schema drift detection: a daily profile of the fields and JSON types in the topic's messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.messages import parse_json_object
from shelfline.functions.times import utc_date
from shelfline.workspace import checkpoint_dataframe

# Matches JSON tokens other than commas and colons: strings, brackets, literals and numbers.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]]|[^\s,:"{}\[\]]++'
# Maps the first character of a value to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    '"': "string",
    "{": "object",
    "[": "array",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Return message counts and shares per UTC arrival date, top-level field and ``value_kind``.

    Malformed messages are excluded and redeliveries are deduplicated. A field seen in any message
    is reported as ``absent`` for messages that lack it, so its shares sum to 1 each day.
    ``first_seen`` is the earliest date with that field and type, which marks the start of a
    producer's schema change.
    """
    received_date = utc_date("received_at").alias("received_date")
    tokens = F.regexp_extract_all(
        F.col("payload").cast("string"), F.lit(_JSON_TOKEN_PATTERN), 0
    )
    signature_counts = checkpoint_dataframe(
        messages.filter(parse_json_object(F.col("payload"), ()).isNotNull())
        .withColumn("tokens", tokens)
        .select(
            "partition_id",
            "msg_offset",
            received_date,
            _object_signature(F.col("tokens")).alias("shape"),
        )
        .distinct()
        .groupBy("received_date", "shape")
        .count()
    )
    # Safe to collect: there is only one row per day.
    totals = (
        signature_counts.groupBy(F.unix_date("received_date"))
        .agg(F.sum("count"))
        .collect()
    )
    daily_totals = F.lit([list(row) for row in totals]).cast("array<array<bigint>>")

    type_counts = (
        signature_counts.withColumn("fields", _parse_signature(F.col("shape")))
        .select(
            "received_date", F.inline(_deduplicate_fields(F.col("fields"))), "count"
        )
        .groupBy("received_date", "field_name", "value_kind")
        .agg(F.sum("count").alias("message_count"))
    )
    type_entry = F.struct("value_kind", "message_count")
    types_by_field = type_counts.groupBy("received_date", "field_name").agg(
        F.collect_list(type_entry).alias("kinds"),
        F.sum("message_count").alias("present"),
    )
    date_spine = (
        type_counts.select("field_name")
        .distinct()
        .withColumn("day", F.explode(daily_totals))
        .withColumn("received_date", F.date_from_unix_date(F.col("day")[0].cast("int")))
    )
    total_messages = F.col("day")[1]
    absent_entry = F.struct(
        F.lit("absent").alias("value_kind"),
        (total_messages - F.zeroifnull("present")).alias("message_count"),
    )
    first_seen = F.min("received_date").over(
        Window.partitionBy("field_name", "value_kind")
    )
    return (
        date_spine.join(types_by_field, ["received_date", "field_name"], "left")
        .select(
            "*", F.inline(F.array_append(F.coalesce("kinds", F.array()), absent_entry))
        )
        .filter("message_count > 0")
        .select(
            *type_counts.columns,
            (F.col("message_count") / total_messages).alias("message_share"),
            first_seen.alias("first_seen"),
        )
    )


def _object_signature(tokens: Column) -> Column:
    """Return an object's top-level field names, still quoted, each followed by its JSON type."""

    def collect_top_level(acc: Column, token: Column) -> Column:
        depth, collected = acc["depth"], acc["kept"]
        delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        updated = F.when(
            (depth == 1) & (delta >= 0), F.array_append(collected, token)
        ).otherwise(collected)
        return F.struct((depth + delta).alias("depth"), updated.alias("kept"))

    initial = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept")
    )
    top_level = F.aggregate(tokens, initial, collect_top_level)["kept"]
    return F.transform(
        top_level, lambda token, i: F.when(i % 2 == 0, token).otherwise(_kind(token))
    )


def _kind(token: Column) -> Column:
    json_type = F.when(token.isin("NaN", "Infinity", "-Infinity"), "non_finite")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(token.startswith(prefix), type_name)
    return json_type.when(token.rlike("[.eE]"), "decimal").otherwise("integer")


def _parse_signature(signature: Column) -> Column:
    names, types = (
        F.filter(signature, lambda _, i: i % 2 == parity) for parity in (0, 1)
    )
    names_json = F.concat(F.lit("["), F.array_join(names, ","), F.lit("]"))
    return F.arrays_zip(
        F.from_json(names_json, "array<string>").alias("field_name"),
        types.alias("value_kind"),
    )


def _deduplicate_fields(fields: Column) -> Column:
    reversed_fields = F.reverse(fields)
    return F.filter(
        reversed_fields,
        lambda field, i: F.array_position(
            reversed_fields["field_name"], field["field_name"]
        )
        == i + 1,
    )
