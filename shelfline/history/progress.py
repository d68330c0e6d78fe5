"""Track which snapshot dates a scheduled job has finished processing."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfline.history.downloads import date_array, get_snapshot_dates
from shelfline.sources.versioned import VersionedTable


class DateCheckpoint:
    """A persisted set of finished dates. Each update is atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "snapshot_date date, finished boolean"
        self._table = VersionedTable(spark, path, schema, ["snapshot_date"])

    def finished(self) -> set[date]:
        """Return the dates currently marked as finished."""
        return set(get_snapshot_dates(self._table.read().filter("finished")))

    def mark(self, dates: list[date], finished: bool) -> None:
        """Mark the dates as finished, or as needing reprocessing."""
        updates = self._table.spark.range(1, numPartitions=1).select(
            F.explode(date_array(dates)).alias("snapshot_date"),
            F.lit(finished).alias("finished"),
        )
        self._table.upsert(updates, self._table.next_version())
