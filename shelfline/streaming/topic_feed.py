"""Consumers of the raw feed topic. Input follows the ``feed_messages`` table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.functions.messages import (
    TIME_FIELD,
    json_double,
    json_text,
    parse_json_integer,
    parse_json_object,
    parse_send_time,
)
from shelfline.operators.cleaning import clean
from shelfline.operators.evaluation import evaluated_once
from shelfline.reports.categories import (
    REPORT_SCHEMA,
    REPORT_STATE_SCHEMA,
    merge_partial_aggregates,
    to_partial_aggregates,
)
from shelfline.schema import (
    DOUBLE_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_SCHEMA,
    TEXT_COLUMNS,
    to_struct_type,
)
from shelfline.sources.versioned import VersionedTable
from shelfline.streaming.job import StreamJob
from shelfline.workspace import checkpoint_dataframe

_MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")
_ENVELOPE_SCHEMA = "partition_id bigint, msg_offset bigint, received_at timestamp"


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the product columns, ``sent_at`` and ``status`` to raw messages. Bad data never raises.

    ``status`` is ``bad_payload`` if the payload is not a JSON object, ``bad_time`` if it has no
    valid send time, and ``ok`` otherwise. A field of the wrong JSON type nulls only its own column.
    """
    message = F.col("_message")
    columns = {
        **{name: json_text(message[name]) for name in TEXT_COLUMNS},
        **{name: json_double(message[name]) for name in DOUBLE_COLUMNS},
        "rating_count": parse_json_integer(message["rating_count"]),
        "sent_at": parse_send_time(json_text(message[TIME_FIELD])),
    }
    status = F.when(message.isNull(), "bad_payload").when(
        F.isnull("sent_at"), "bad_time"
    )
    parsed = parse_json_object(F.col("payload"), (*PRODUCT_COLUMNS, TIME_FIELD))
    return evaluated_once(
        messages_df.withColumn("_message", parsed)
        .withColumns(columns)
        .withColumn("status", status.otherwise("ok"))
        .drop("_message")
    )


class FeedDecoder(StreamJob):
    """Writes each message exactly once: parsed to ``decoded``, or raw to ``dead_letters``."""

    def decoded(self) -> DataFrame:
        """Return the valid messages as uncleaned product rows."""
        return self._appended(
            "decoded", f"{_ENVELOPE_SCHEMA}, {PRODUCT_SCHEMA}, sent_at timestamp"
        )

    def dead_letters(self) -> DataFrame:
        """Return the rejected messages with their raw payload and rejection reason."""
        return self._appended(
            "dead_letters", f"{_ENVELOPE_SCHEMA}, payload binary, reason string"
        )

    def read(self) -> DataFrame:
        """Return all messages with their ``status``; decoded columns are null unless ``ok``."""
        valid_df = self.decoded().select(
            *_MESSAGE_ID_COLUMNS,
            F.lit("ok").alias("status"),
            *PRODUCT_COLUMNS,
            "sent_at",
        )
        invalid_df = self.dead_letters().select(
            *_MESSAGE_ID_COLUMNS, F.col("reason").alias("status")
        )
        return valid_df.unionByName(invalid_df, allowMissingColumns=True)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._each_once(stream_df, _MESSAGE_ID_COLUMNS, self._route)

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        is_ok = F.col("status") == "ok"
        df = decode_messages(batch_df).withColumn(
            "payload", F.when(~is_ok, F.col("payload"))
        )
        df.persist()
        try:
            self._append(
                "decoded", df.filter(is_ok).drop("payload", "status"), batch_id
            )
            invalid_df = df.filter(~is_ok).select(
                *batch_df.columns, F.col("status").alias("reason")
            )
            self._append("dead_letters", invalid_df, batch_id)
        finally:
            df.unpersist()


class FeedCategoryReport(StreamJob):
    """Maintains the category report over all clean messages, even those without a send time."""

    @property
    def _report(self) -> VersionedTable:
        return self._table("report", REPORT_STATE_SCHEMA, ["category"])

    def read(self) -> DataFrame:
        """Return the report, with one row per category."""
        return self._report.read().select(*to_struct_type(REPORT_SCHEMA).names)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._each_once(stream_df, _MESSAGE_ID_COLUMNS, self._refresh)

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["category"]
        updates_df = checkpoint_dataframe(
            merge_partial_aggregates(
                to_partial_aggregates(clean(decode_messages(batch_df)), keys), keys
            )
        )
        existing_df = self._report.read(before=batch_id, matching=updates_df)
        self._report.upsert(
            merge_partial_aggregates(updates_df.unionByName(existing_df), keys),
            batch_id,
        )
