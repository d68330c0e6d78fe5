"""Streaming category and top-rated reports, based on each product's latest clean event."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.history.current import CurrentCatalogue
from shelfline.operators.unique import get_latest_events
from shelfline.reports.categories import (
    REPORT_SCHEMA,
    REPORT_STATE_SCHEMA,
    merge_partial_aggregates,
    to_partial_aggregates,
)
from shelfline.reports.leaders import (
    DEFAULT_TOP_RATED_RULE,
    TopRatedRule,
    get_most_rated,
)
from shelfline.schema import PRODUCT_SCHEMA, to_struct_type
from shelfline.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from shelfline.streaming.job import StreamJob


class LiveCategoryReport(StreamJob):
    """Incrementally maintains the category report over each product's current row.

    Each batch adds its newer rows to the stored aggregates and retracts the rows they replace, so
    the report never needs a full recompute.
    """

    @property
    def _report(self) -> VersionedTable:
        return self._table("report", REPORT_STATE_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per category that currently has products."""
        return self._report.read().select(*to_struct_type(REPORT_SCHEMA).names)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._refresh)

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        upserted = CurrentCatalogue(self.spark, f"{self.folder}/products").merge(
            batch, batch_id
        )
        replaced = upserted.filter(F.col("replaced").isNotNull()).select("replaced.*")
        additions = to_partial_aggregates(upserted, ["category"])
        retractions = to_partial_aggregates(replaced, ["category"], sign=-1)
        existing = self._report.read(before=batch_id).select(*additions.columns)
        report = merge_partial_aggregates(
            existing.union(additions).union(retractions), ["category"]
        )
        self._report.replace(report.filter(F.col("total_products") > 0), batch_id)


@dataclass(frozen=True)
class LiveTopRated(StreamJob):
    """Maintains the top-rated list over each product's current row.

    Spark's state store holds each product's latest row. All qualifying rows are also kept in a
    candidates table, which supplies a replacement when a product drops out of the list.
    """

    rule: TopRatedRule = DEFAULT_TOP_RATED_RULE

    @property
    def _list(self) -> VersionedTable:
        return self._table("list", f"place bigint, {PRODUCT_SCHEMA}, sent_at timestamp")

    def read(self) -> DataFrame:
        """Return the top-rated products with their rank (``place``) and ``sent_at``."""
        return self._list.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        latest = get_latest_events(
            stream, ever_qualified=F.bool_or(self.rule.qualifies())
        )
        changes = latest.filter("ever_qualified").withColumn(
            TOMBSTONE_COLUMN, ~self.rule.qualifies()
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._refresh)

    def _refresh(self, changes: DataFrame, batch_id: int) -> None:
        schema = f"{PRODUCT_SCHEMA}, sent_at timestamp"
        candidates = self._table("candidates", schema, ["product_id"])
        candidates.upsert(changes, batch_id)
        self._list.replace(get_most_rated(candidates.read(), self.rule.size), batch_id)
