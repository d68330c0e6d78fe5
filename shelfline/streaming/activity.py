"""Product sessionization and inactivity tracking.

Both jobs store each product's sessions: event-time intervals with no long gap. Spark's session
windows would need a watermark, which drops late events, and would send all events of a product
to one task. Instead, each batch is pre-aggregated to one row per product and time bucket. A bucket
is as long as the gap, so it never spans two sessions. The row count of even a hot key is then
bounded by the time range.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.functions.times import to_micros, micros_between, period_index
from shelfline.operators.cleaning import filter_priced_events
from shelfline.operators.unique import get_first_per_key
from shelfline.sources.versioned import TOMBSTONE_COLUMN, VersionedTable, earliest
from shelfline.streaming.job import StreamJob
from shelfline.workspace import checkpoint_dataframe

_SESSION_KEY = ("product_id", "first_sent_at")
_SESSION_SCHEMA = "product_id string, first_sent_at timestamp, last_sent_at timestamp"


def _time_bounds_aggregates() -> list[Column]:
    return [
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    ]


def build_partial_sessions(
    events: DataFrame, gap: timedelta, aggregates: list[Column]
) -> DataFrame:
    """Aggregate events into one partial session per product and time bucket."""
    return (
        events.withColumns(
            {"first_sent_at": F.col("sent_at"), "last_sent_at": F.col("sent_at")}
        )
        .groupBy("product_id", period_index("sent_at", gap).alias("slot"))
        .agg(*_time_bounds_aggregates(), *aggregates)
        .drop("slot")
    )


def merge_sessions(
    existing: DataFrame, incoming: DataFrame, gap: timedelta, aggregates: list[Column]
) -> DataFrame:
    """Merge sessions at most ``gap`` apart. ``aggregates`` must support re-aggregation.

    Returns the merged sessions, flagged as ``changed`` if they include incoming rows, plus a
    tombstone for each existing session that was merged into one with an earlier start.
    """
    window = Window.partitionBy("product_id").orderBy(
        "first_sent_at", "last_sent_at", "changed"
    )
    start = F.col("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        micros_between(previous_end, start) > to_micros(gap)
    )
    sessionized = (
        existing.withColumn("changed", F.lit(False))
        .unionByName(incoming.withColumn("changed", F.lit(True)))
        .withColumn("opening", F.when(is_new_session, start))
        .withColumn("opening", F.max("opening").over(window))
    )
    is_superseded = ~F.col("changed") & (start != F.col("opening"))
    tombstone_flags = F.when(is_superseded, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        sessionized.withColumn(TOMBSTONE_COLUMN, F.explode(tombstone_flags))
        .withColumn(
            "opening",
            F.when(F.col(TOMBSTONE_COLUMN), start).otherwise(F.col("opening")),
        )
        .groupBy("product_id", "opening", TOMBSTONE_COLUMN)
        .agg(
            *_time_bounds_aggregates(),
            *aggregates,
            F.bool_or("changed").alias("changed"),
        )
        .drop("opening")
    )


@dataclass(frozen=True)
class UpdateSessions(StreamJob):
    """Groups each product's priced events into sessions, split by pauses longer than ``gap``."""

    gap: timedelta = timedelta(minutes=30)

    @property
    def _sessions(self) -> VersionedTable:
        metrics = "event_count bigint, low_price double, high_price double"
        return self._table(
            "sessions", f"{_SESSION_SCHEMA}, {metrics}", _SESSION_KEY, "last_sent_at"
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self._sessions.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = filter_priced_events(stream).select(
            "event_id", "received_at", "product_id", "sent_at", "discounted_price"
        )
        return self._each_once(events, ["event_id"], self._merge)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        price = F.col("discounted_price")
        events = batch.withColumns(
            {"event_count": F.lit(1), "low_price": price, "high_price": price}
        )
        aggregates = [
            F.sum("event_count").alias("event_count"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        ]
        incoming = checkpoint_dataframe(
            build_partial_sessions(events, self.gap, aggregates)
        )
        since = earliest(incoming, "first_sent_at") - to_micros(self.gap)
        existing = self._sessions.read(before=batch_id, matching=incoming, since=since)
        sessions = merge_sessions(existing, incoming, self.gap, aggregates)
        self._sessions.upsert(
            sessions.filter(F.col("changed") | F.col(TOMBSTONE_COLUMN)), batch_id
        )


@dataclass(frozen=True)
class SilentProducts(StreamJob):
    """Tracks periods longer than ``gap`` in which a product sent no events.

    The current time is the feed's maximum event time, never the wall clock. A late event shortens,
    splits or deletes the inactivity period that it falls into.
    """

    gap: timedelta = timedelta(days=7)

    def _burst_table(self, name: str, dated_by: str | None = None) -> VersionedTable:
        return self._table(
            name, f"{_SESSION_SCHEMA}, resumed_at timestamp", _SESSION_KEY, dated_by
        )

    def read(self) -> DataFrame:
        """Return one row per inactivity period; ``resumed_at`` is null while it is ongoing."""
        silent_from = F.col("last_sent_at").alias("silent_from")
        return (
            self._burst_table("silences")
            .read()
            .select("product_id", silent_from, "resumed_at")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("product_id", "sent_at").writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        def is_inactive_at(as_of: int | None) -> Column:
            until = F.coalesce(F.unix_micros("resumed_at"), F.lit(as_of))
            return until - F.unix_micros("last_sent_at") > to_micros(self.gap)

        previous_time, current_time = self._advance_clock(batch, batch_id)
        if current_time is None:
            return
        sessions = self._burst_table("bursts", "last_sent_at")
        gap = to_micros(self.gap)
        previous_cutoff = (
            current_time if previous_time is None else previous_time
        ) - gap
        incoming = checkpoint_dataframe(
            build_partial_sessions(batch.dropna(subset="product_id"), self.gap, [])
        )
        # An older session is affected only via the inactivity after it, so read it from "silences".
        since = min(earliest(incoming, "first_sent_at") - gap, previous_cutoff)
        inactive_periods = self._burst_table("silences").read(
            before=batch_id, matching=incoming
        )
        existing = (
            sessions.read(before=batch_id, matching=incoming, since=since)
            .union(inactive_periods.filter(F.unix_micros("last_sent_at") < since))
            .drop("resumed_at")
        )
        window = Window.partitionBy("product_id", TOMBSTONE_COLUMN).orderBy(
            "first_sent_at"
        )
        session_updates = checkpoint_dataframe(
            merge_sessions(existing, incoming, self.gap, [])
            .withColumn("resumed_at", F.lead("first_sent_at").over(window))
            .drop("changed")
        )
        sessions.upsert(session_updates, batch_id)

        # Products with no events in this batch can still time out as event time advances.
        expiring = sessions.read(
            before=batch_id, since=previous_cutoff, until=current_time - gap
        )
        timed_out = expiring.filter(
            is_inactive_at(current_time) & ~is_inactive_at(previous_time)
        )
        candidates = session_updates.withColumn("outdated", F.lit(False)).unionByName(
            timed_out.withColumns(
                {TOMBSTONE_COLUMN: F.lit(False), "outdated": F.lit(True)}
            )
        )
        inactivity_updates = get_first_per_key(
            candidates, _SESSION_KEY, ["outdated"]
        ).withColumn(
            TOMBSTONE_COLUMN, F.col(TOMBSTONE_COLUMN) | ~is_inactive_at(current_time)
        )
        self._burst_table("silences").upsert(inactivity_updates, batch_id)
