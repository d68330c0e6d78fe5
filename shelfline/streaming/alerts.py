"""Streaming price alerts that compare events with the catalogue or the product's last price."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.functions.numbers import descending_sort_key, multiply_as_decimal
from shelfline.operators.cleaning import filter_priced_events
from shelfline.operators.joins import attach
from shelfline.operators.running import before, with_running
from shelfline.operators.unique import catalogue
from shelfline.sources.versioned import VersionedTable
from shelfline.streaming.job import StreamJob
from shelfline.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class CataloguePriceCheck(StreamJob):
    """Flags priced events as ``unknown``, ``cheaper`` or ``dearer`` relative to the catalogue.

    Prices within ``tolerance_percent`` of the catalogue price in either direction are not flagged.
    """

    tolerance_percent: int = 20

    @property
    def _catalogue(self) -> VersionedTable:
        return self._table(
            "catalogue", "product_id string, catalog_price double", ["product_id"]
        )

    def load_catalogue(self, products: DataFrame) -> None:
        """Store the reference prices. They persist across restarts until the next load."""
        prices = catalogue(products).withColumnRenamed(
            "discounted_price", "catalog_price"
        )
        self._catalogue.replace(prices, self._catalogue.next_version())

    def read(self) -> DataFrame:
        """Return one row per flagged event."""
        return self._appended(
            "findings",
            "event_id bigint, product_id string, discounted_price double, catalog_price double, "
            "finding string",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if self._catalogue.next_version() == 0:
            raise ValueError(f"no catalogue has been loaded into {self.folder}")
        events = filter_priced_events(stream).select(
            "event_id", "product_id", "discounted_price", "received_at"
        )
        return self._each_once(events, ["event_id"], self._check)

    def _check(self, batch: DataFrame, batch_id: int) -> None:
        price = F.col("discounted_price")
        catalog_price = F.col("catalog_price")
        tolerance = Fraction(self.tolerance_percent, 100)
        finding = (
            F.when(catalog_price.isNull(), "unknown")
            .when(price < multiply_as_decimal(catalog_price, 1 - tolerance), "cheaper")
            .when(price > multiply_as_decimal(catalog_price, 1 + tolerance), "dearer")
        )
        findings = (
            attach(batch, self._catalogue.read(matching=batch), ["product_id"], "left")
            .select(
                "event_id", "product_id", price, catalog_price, finding.alias("finding")
            )
            .filter(F.col("finding").isNotNull())
        )
        self._append("findings", findings, batch_id)


@dataclass(frozen=True)
class PriceDropAlerts(StreamJob):
    """Raises an alert when a product's price falls by ``drop_percent`` or more.

    An event is considered only if its ``sent_at`` is later than that of every event previously
    received for the product. This skips stale events, retries and redeliveries with one state row
    per product. Batches must arrive ordered by ``received_at``, then ``event_id``.
    """

    drop_percent: int = 10

    @property
    def _last_prices(self) -> VersionedTable:
        schema = "product_id string, sent_at timestamp, price double"
        return self._table("last_prices", schema, ["product_id"])

    def read(self) -> DataFrame:
        """Return one row per alert."""
        return self._appended(
            "alerts",
            "event_id bigint, product_id string, sent_at timestamp, old_price double, "
            "new_price double, drop_percentage double",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        price = F.col("discounted_price").alias("price")
        events = filter_priced_events(stream).select(
            "event_id", "product_id", "sent_at", "received_at", price
        )
        return events.writeStream.foreachBatch(self._compare)

    def _compare(self, batch: DataFrame, batch_id: int) -> None:
        # Deduplicate first: duplicates tie on every sort key, so they can't be split across tasks.
        batch = checkpoint_dataframe(batch.distinct())
        # Existing rows have a null received_at, so they sort before the batch's rows.
        existing = self._last_prices.read(before=batch_id, matching=batch)
        events = batch.unionByName(existing, allowMissingColumns=True)
        # The latest sent_at takes precedence, with ties broken by earliest arrival.
        precedence = F.struct(
            "sent_at",
            F.isnull("event_id").alias("stored"),
            descending_sort_key(F.unix_micros("received_at")).alias("earliness"),
            descending_sort_key("event_id").alias("id_earliness"),
            "price",
        )
        with_previous = with_running(
            events,
            ["product_id"],
            ["received_at", "event_id"],
            last=before(F.max, precedence),
        )
        old_price = F.col("last.price")
        new_price = F.col("price")
        alerts = with_previous.filter(
            (F.col("sent_at") > F.col("last.sent_at"))
            & (
                new_price
                <= multiply_as_decimal(
                    old_price, Fraction(100 - self.drop_percent, 100)
                )
            )
        ).select(
            "event_id",
            "product_id",
            "sent_at",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            (100 * (1 - new_price / old_price)).alias("drop_percentage"),
        )
        self._append("alerts", alerts, batch_id)
        latest_prices = events.groupBy("product_id").agg(
            F.max(precedence).alias("last")
        )
        updates = latest_prices.filter(~F.col("last.stored")).select(
            "product_id", "last.*"
        )
        self._last_prices.upsert(updates, batch_id)
