"""Serialise and deserialise timestamped messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.messages import TIME_FIELD, encode_row


def add_send_timestamp(df: DataFrame, send_time: Column | None = None) -> DataFrame:
    """Append the send time as the last column, ``timestamp``, replacing any existing one.

    ``send_time`` defaults to the start time of the query or micro-batch.
    """
    timestamp = F.current_timestamp() if send_time is None else send_time
    return (
        df.withColumn("_now", timestamp)
        .drop(TIME_FIELD)
        .withColumnRenamed("_now", TIME_FIELD)
    )


def encode(df: DataFrame) -> DataFrame:
    """Serialise each row as an unkeyed message in the binary column ``value``."""
    return df.select(encode_row(df.schema).alias("value"))


def decode(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialise messages written by :func:`encode` into columns, failing on malformed input."""
    parsed = F.from_json(F.col("value").cast("string"), schema, {"mode": "FAILFAST"})
    return messages.select(*messages.drop("value"), F.inline(F.array(parsed)))
