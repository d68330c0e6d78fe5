"""Feed monitoring: health metrics, windowed activity metrics and heavy-hitter products."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.functions.text import department
from shelfline.functions.times import to_micros, micros_between, period_start, utc_date
from shelfline.operators.cleaning import is_clean, filter_clean_finite_rows
from shelfline.operators.ranking import get_top_n
from shelfline.sources.daily import DailyTable, collect_sent_dates
from shelfline.sources.versioned import VersionedTable
from shelfline.streaming.job import StreamJob
from shelfline.workspace import checkpoint_dataframe

_WINDOW_KEY = ("window_start", "department")


class FeedHealth(StreamJob):
    """Tracks volume, redeliveries, invalid events and lag per UTC hour of arrival."""

    @property
    def _hours(self) -> VersionedTable:
        schema = (
            "hour_start timestamp, deliveries bigint, event_count bigint, unclean_events bigint, "
            "total_lag double, max_lag double"
        )
        return self._table("hours", schema, ["hour_start"])

    def read(self) -> DataFrame:
        """Return one row per hour. Only ``deliveries`` counts redeliveries; lags are in seconds."""
        hourly = self._hours.read().withColumnRenamed("total_lag", "mean_lag")
        return hourly.withColumn("mean_lag", F.col("mean_lag") / F.col("event_count"))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        lag = F.greatest(micros_between("sent_at", "received_at"), F.lit(0)) / 1e6
        events = stream.select(
            "event_id", "received_at", lag.alias("lag"), is_clean().alias("clean")
        )
        return events.writeStream.foreachBatch(self._refresh)

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        hour = period_start("received_at", timedelta(hours=1)).alias("hour_start")
        deliveries = batch.select(hour, F.lit(1).alias("deliveries"))
        events = self._unseen(batch, batch_id, ["event_id"]).select(
            hour,
            F.lit(1).alias("event_count"),
            (~F.col("clean")).cast("int").alias("unclean_events"),
            *(F.col("lag").alias(name) for name in ("total_lag", "max_lag")),
        )

        def merge_hourly_metrics(left: DataFrame, right: DataFrame) -> DataFrame:
            sum_cols = ("deliveries", "event_count", "unclean_events", "total_lag")
            sums = (F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols)
            by_hour = left.unionByName(right, allowMissingColumns=True).groupBy(
                "hour_start"
            )
            return by_hour.agg(*sums, F.max("max_lag").alias("max_lag"))

        increments = checkpoint_dataframe(merge_hourly_metrics(deliveries, events))
        existing = self._hours.read(before=batch_id, matching=increments)
        self._hours.upsert(merge_hourly_metrics(increments, existing), batch_id)


def _price_aggregates() -> list[Column]:
    """Return count and price aggregates that support re-aggregation."""
    return [
        F.sum("event_count").alias("event_count"),
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


@dataclass(frozen=True)
class WindowMetrics(StreamJob):
    """Computes event, product and price metrics per department over sliding event-time windows.

    Windows are never closed, so arbitrarily late events still update them. To count distinct
    products per window, the job stores the slide intervals in which each product appeared. A batch
    looks up only its own products, in the date partitions around its events.
    """

    slide: timedelta = timedelta(minutes=15)
    slides_per_window: int = 4

    @property
    def _windows(self) -> VersionedTable:
        schema = (
            "window_start timestamp, department string, event_count bigint, "
            "distinct_products bigint, avg_price double, min_price double, max_price double, "
            "price_sum double"
        )
        return self._table("windows", schema, _WINDOW_KEY)

    def read(self) -> DataFrame:
        """Return one row per window and department with events."""
        return self._windows.read().drop("price_sum")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = filter_clean_finite_rows(stream).select(
            "event_id",
            "received_at",
            "product_id",
            "discounted_price",
            department().alias("department"),
            period_start("sent_at", self.slide).alias("slide_start"),
        )
        return self._each_once(events, ["event_id"], self._update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        prices = dict.fromkeys(
            ["price_sum", "min_price", "max_price"], F.col("discounted_price")
        )
        incoming = checkpoint_dataframe(
            batch.withColumns({"event_count": F.lit(1), **prices})
            .groupBy("slide_start", "department", "product_id")
            .agg(*_price_aggregates())
            .withColumn("sent_date", utc_date("slide_start"))
        )
        schema = "slide_start timestamp, department string, product_id string"
        product_slides = DailyTable(self.spark, f"{self.folder}/sightings", schema)
        days = self._days_in_reach(incoming)
        seen = product_slides.look_up(
            incoming.select("product_id"), days, before=batch_id
        )

        increments = checkpoint_dataframe(self._increments(incoming, seen))
        existing = self._windows.read(before=batch_id, matching=increments).drop(
            "avg_price"
        )
        windows = (
            existing.unionByName(increments)
            .groupBy(*_WINDOW_KEY)
            .agg(
                *_price_aggregates(),
                F.sum("distinct_products").alias("distinct_products"),
            )
            .withColumn("avg_price", F.col("price_sum") / F.col("event_count"))
        )
        self._windows.upsert(windows, batch_id)
        product_slides.append(incoming, batch_id)

    def _days_in_reach(self, incoming: DataFrame) -> set[date]:
        """Return the dates of all slide intervals that share a window with one in the batch."""
        offset = (self.slides_per_window - 1) * to_micros(self.slide)
        start = F.unix_micros("slide_start")
        slide_starts = F.explode(
            F.sequence(start - offset, start + offset, F.lit(to_micros(self.slide)))
        )
        slides = (
            incoming.select("slide_start")
            .distinct()
            .select(slide_starts.alias("start"))
        )
        return collect_sent_dates(
            slides.withColumn("sent_date", utc_date(F.timestamp_micros("start")))
        )

    def _increments(self, incoming: DataFrame, seen: DataFrame) -> DataFrame:
        """Compute per-window increments, without recounting products already ``seen`` in each."""
        durations = self.slide * self.slides_per_window, self.slide
        length, slide = (
            f"{to_micros(duration)} microseconds" for duration in durations
        )
        return (
            incoming.unionByName(seen, allowMissingColumns=True)
            .withColumn("window_start", F.window("slide_start", length, slide)["start"])
            .groupBy(*_WINDOW_KEY, "product_id")
            .agg(
                *_price_aggregates(),
                F.every(F.isnotnull("event_count")).alias("is_new"),
            )
            .filter(F.isnotnull("event_count"))
            .groupBy(*_WINDOW_KEY)
            .agg(*_price_aggregates(), F.count_if("is_new").alias("distinct_products"))
        )


@dataclass(frozen=True)
class BusiestProducts(StreamJob):
    """Finds products with at least ``min_share`` of all rows, using ``2 / min_share`` counters.

    Each batch is counted in parallel and merged into a Misra-Gries summary (Agarwal et al. 2012).
    Counters never overestimate, and underestimate by less than ``min_share / 2`` of all rows.
    """

    min_share: float = 0.001

    @property
    def _summary(self) -> VersionedTable:
        """The table of counters, with the total row count stored under a null ``product_id``."""
        return self._table("summary", "product_id string, counter bigint")

    def read(self) -> DataFrame:
        """Return all products with at least ``min_share`` of the rows, and none below half that."""
        total = F.max("counter").over(Window.partitionBy())
        return (
            self._summary.read()
            .select(
                "product_id",
                F.col("counter").alias("approx_rows"),
                total.alias("total_rows"),
            )
            .filter(F.col("product_id").isNotNull())
            .filter(F.col("approx_rows") >= F.col("total_rows") * self.min_share / 2)
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = stream.select("product_id").dropna().withColumn("counter", F.lit(1))
        return events.writeStream.foreachBatch(self._merge)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        merged = (
            batch.unionByName(self._summary.read(before=batch_id))
            .unionByName(batch.withColumn("product_id", F.lit(None).cast("string")))
            .groupBy("product_id")
            .agg(F.sum("counter").alias("counter"))
        )
        # The largest counter over capacity ranks just after the total and the retained counters.
        # Subtracting it from every product counter evicts it and all smaller counters.
        overflow_rank = math.ceil(2 / self.min_share) + 2
        overflow = F.max(
            F.when(F.col("place") == overflow_rank, F.col("counter")).otherwise(0)
        )
        decrement = F.when(F.isnull("product_id"), 0).otherwise(
            overflow.over(Window.partitionBy())
        )
        summary = (
            get_top_n(merged, [F.desc("counter"), "product_id"], overflow_rank)
            .withColumn("counter", F.col("counter") - decrement)
            .filter(F.col("counter") > 0)
        )
        self._summary.replace(summary, batch_id)
