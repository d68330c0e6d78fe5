"""Current-state catalogue table with one row per product, upserted from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.cleaning import clean
from shelfline.operators.unique import get_latest_events, deduplicate_products
from shelfline.schema import PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shelfline.sources.versioned import VersionedTable
from shelfline.workspace import checkpoint_dataframe


class CurrentCatalogue:
    """One row per product, with the ``sent_at`` and ``event_id`` of its source event.

    Rows are never deleted. Batches may arrive out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{PRODUCT_SCHEMA}, sent_at timestamp, event_id bigint"
        self._table = VersionedTable(spark, path, schema, ["product_id"])

    def read(self) -> DataFrame:
        """Read the latest committed version of the catalogue."""
        return self._table.read()

    def load(self, products: DataFrame) -> int:
        """Overwrite the table with each product's most-rated clean row; return the new version."""
        version = self._table.next_version()
        null_event_columns = {"sent_at": F.lit(None), "event_id": F.lit(None)}
        self._table.replace(
            deduplicate_products(clean(products)).withColumns(null_event_columns),
            version,
        )
        return version

    def merge(self, events: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert each product's latest clean event if it is newer than the stored row.

        Returns the upserted rows, each with the previous row in ``replaced``, if any. Streaming
        jobs pass their batch id as ``version`` to make replays idempotent.
        """
        if version is None:
            version = self._table.next_version()
        latest_df = checkpoint_dataframe(get_latest_events(events))
        existing_df = self._table.read(before=version, matching=latest_df)
        # Nulls sort first, so any event is newer than a missing row or one with no source event.
        is_newer = F.struct("sent_at", "event_id") > F.struct(
            "replaced.sent_at", "replaced.event_id"
        )
        replaced_df = existing_df.select("product_id", F.struct("*").alias("replaced"))
        upserts_df = checkpoint_dataframe(
            latest_df.join(replaced_df, "product_id", "left").filter(is_newer)
        )
        self._table.upsert(upserts_df, version)
        return upserts_df

    def compared_with(self, version: int) -> DataFrame:
        """Return the catalogue with each row's ``outcome`` relative to ``version``.

        The outcome is ``inserted``, ``updated``, ``confirmed`` (new event, same values) or
        ``untouched`` (no new event).
        """
        values = F.struct(*PRODUCT_COLUMNS)
        baseline_df = self._table.read(before=version + 1).select(
            "product_id",
            values.alias("old_values"),
            F.col("event_id").alias("old_event_id"),
        )
        outcome = (
            F.when(F.isnull("old_values"), "inserted")
            .when(F.col("event_id").eqNullSafe(F.col("old_event_id")), "untouched")
            .when(values == F.col("old_values"), "confirmed")
            .otherwise("updated")
        )
        updated_at = F.col("sent_at").alias("updated_at")
        joined_df = self.read().join(baseline_df, "product_id", "left")
        return joined_df.select(*PRODUCT_COLUMNS, updated_at, outcome.alias("outcome"))
