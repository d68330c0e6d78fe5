"""Price analytics over the event feed, based on event time (``sent_at``), never arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.numbers import floor_div, is_finite
from shelfline.functions.times import (
    DAY,
    to_micros,
    micros_between,
    utc_date,
    utc_midnight,
)
from shelfline.history.downloads import deduplicate_snapshots
from shelfline.operators.cleaning import filter_priced_events
from shelfline.operators.running import after, with_running
from shelfline.operators.trailing import with_trailing_minimum


def _deduplicate_priced_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return priced events without redeliveries, which are exact duplicates of an event."""
    columns = ["event_id", "product_id", "sent_at", "discounted_price", *extra_columns]
    return filter_priced_events(events).select(*columns).distinct()


def compute_daily_ohlc(events: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and time-weighted price per product and UTC day.

    A price applies until the product's next event, so the time before a day's first event is
    weighted with the previous close. A product's first day starts at its first event.
    """
    sequenced_events = with_running(
        _deduplicate_priced_events(events).withColumn("sent_date", utc_date("sent_at")),
        ["product_id", "sent_date"],
        ["sent_at", "event_id"],
        next_sent_at=after(F.min, "sent_at"),
    )
    price = F.col("discounted_price")
    midnight = utc_midnight("sent_date")
    next_midnight = utc_midnight(F.date_add("sent_date", 1))
    day_fraction = micros_between(
        "sent_at", F.coalesce("next_sent_at", next_midnight)
    ) / to_micros(DAY)
    event_order = F.struct("sent_at", "event_id")
    daily_bars = sequenced_events.groupBy("product_id", "sent_date").agg(
        F.count("*").alias("event_count"),
        F.min_by(price, event_order).alias("open_price"),
        F.max_by(price, event_order).alias("close_price"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        F.sum(price * day_fraction).alias("_weighted"),
        F.min("sent_at").alias("_opened_at"),
    )
    # A product has one bar per day, so window partitions stay small even for hot keys.
    previous_close = F.lag("close_price").over(
        Window.partitionBy("product_id").orderBy("sent_date")
    )
    fraction_before_open = micros_between(midnight, "_opened_at") / to_micros(DAY)
    fraction_after_open = micros_between("_opened_at", next_midnight) / to_micros(DAY)
    weighted_sum = F.col("_weighted")
    return daily_bars.withColumn(
        "weighted_price",
        F.coalesce(
            weighted_sum + previous_close * fraction_before_open,
            weighted_sum / fraction_after_open,
        ),
    ).drop("_weighted", "_opened_at")


def compute_effective_discounts(
    events: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compare each advertised discount with the discount from the product's recent lowest price.

    ``prior_low`` is the lowest price sent strictly before the event and within ``lookback`` of it.
    A negative ``real_discount`` means that the product was cheaper during that window.
    """
    discount = F.col("discount_percentage")
    sent_micros = F.unix_micros("sent_at")
    discount_events = with_trailing_minimum(
        _deduplicate_priced_events(events, "discount_percentage"),
        "prior_low",
        keys=["product_id"],
        row_id="event_id",
        value=F.col("discounted_price"),
        position=sent_micros,
        reach=sent_micros + to_micros(lookback),
        block_of=lambda micros: floor_div(micros, to_micros(lookback)),
        wanted=(discount > 0) & is_finite(discount),
    )
    effective_discount = 100 * (1 - F.col("discounted_price") / F.col("prior_low"))
    return discount_events.drop("sent_at").withColumn(
        "real_discount", effective_discount
    )


def reconcile_snapshots(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each snapshot price with the latest feed price as of 00:00 UTC on the snapshot date.

    Only the last event at or before each midnight can match, so events are first reduced to one per
    product and day. The as-of join is then a window whose size is bounded by the number of days.
    """
    next_midnight = F.date_add(
        utc_date(F.timestamp_micros(F.unix_micros("sent_at") - 1)), 1
    )
    latest_daily_events = (
        filter_priced_events(events)
        .groupBy("product_id", next_midnight.alias("snapshot_date"))
        .agg(F.max(F.struct("sent_at", "event_id", "discounted_price")).alias("event"))
    )
    snapshot_prices = deduplicate_snapshots(snapshots).select(
        "snapshot_date", "product_id", F.col("discounted_price").alias("snapshot_price")
    )
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    feed_price = F.col("match.discounted_price")
    status = (
        F.when(feed_price.isNull(), "no_event")
        .when(feed_price == F.col("snapshot_price"), "same")
        .otherwise("differs")
    )
    return (
        snapshot_prices.unionByName(latest_daily_events, allowMissingColumns=True)
        .withColumn("match", F.max("event").over(product_window))
        .filter(F.col("snapshot_price").isNotNull())
        .select(
            *snapshot_prices.columns,
            feed_price.alias("feed_price"),
            F.col("match.sent_at").alias("feed_sent_at"),
            status.alias("status"),
        )
    )
