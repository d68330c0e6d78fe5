"""Streaming jobs that archive clean events and route late events."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.functions.times import to_micros, micros_between, utc_date
from shelfline.operators.cleaning import clean
from shelfline.operators.running import before, with_running
from shelfline.schema import PRODUCT_COLUMNS, PRODUCT_SCHEMA, TABLE_SCHEMAS
from shelfline.sources.daily import DailyTable, collect_sent_dates
from shelfline.streaming.job import StreamJob
from shelfline.workspace import checkpoint_dataframe


class CleanArchive(StreamJob):
    """Archives clean rows by UTC send date, deduplicated on the product columns and ``sent_at``.

    A retry has a new event id and may arrive at any time, but it keeps its ``sent_at``. Each batch
    is therefore checked against archived rows with the same ``sent_at``, so no state is needed.
    """

    @property
    def _archive(self) -> DailyTable:
        schema = f"{PRODUCT_SCHEMA}, sent_at timestamp"
        return DailyTable(self.spark, f"{self.folder}/archive", schema)

    def read(self) -> DataFrame:
        """Return the archived rows with the product columns, ``sent_at`` and ``sent_date``."""
        return self._archive.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        sent_date = utc_date("sent_at").alias("sent_date")
        events = clean(stream).select(*PRODUCT_COLUMNS, "sent_at", sent_date)
        return events.writeStream.foreachBatch(self._add_new)

    def _add_new(self, batch: DataFrame, batch_id: int) -> None:
        deduped = checkpoint_dataframe(batch.distinct())
        archived = self._archive.look_up(
            deduped.select("sent_at"), collect_sent_dates(deduped), before=batch_id
        )
        self._archive.append(
            deduped.join(archived, deduped.columns, "left_anti"), batch_id
        )


@dataclass(frozen=True)
class LateEventRouter(StreamJob):
    """Appends each event once to ``on_time`` or, for reprocessing, to ``late``.

    An event is late if its ``sent_at`` is more than ``tolerance`` behind the maximum received
    before it. Unlike a watermark, which advances only between batches, this is independent of
    batch boundaries. Batches must arrive ordered by ``received_at``, then ``event_id``.
    """

    tolerance: timedelta = timedelta(minutes=10)

    def on_time(self) -> DataFrame:
        """Return the events that arrived on time."""
        return self._appended("on_time", TABLE_SCHEMAS["product_events"])

    def read(self) -> DataFrame:
        """Return late events, each with the preceding ``newest_sent_at`` and its lag behind it."""
        extra_fields = "newest_sent_at timestamp, behind_micros bigint"
        return self._appended(
            "late", f"{TABLE_SCHEMAS['product_events']}, {extra_fields}"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._each_once(stream, ["event_id"], self._route)

    def _route(self, batch: DataFrame, batch_id: int) -> None:
        previous_max, _ = self._advance_clock(batch, batch_id)
        with_running_max = with_running(
            batch,
            [],
            ["received_at", "event_id"],
            newest_sent_at=before(F.max, "sent_at"),
        )
        max_sent_at = F.greatest(
            "newest_sent_at", F.timestamp_micros(F.lit(previous_max).cast("bigint"))
        )
        with_lag = with_running_max.withColumns(
            {
                "newest_sent_at": max_sent_at,
                "behind_micros": micros_between("sent_at", max_sent_at),
            }
        )
        is_late = F.zeroifnull("behind_micros") > to_micros(self.tolerance)
        self._append(
            "on_time", with_lag.filter(~is_late).select(*batch.columns), batch_id
        )
        self._append("late", with_lag.filter(is_late), batch_id)
