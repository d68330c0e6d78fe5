"""An append-only, date-partitioned Parquet table for long-term streaming state."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import attach, broadcast_if_small
from shelfline.schema import to_struct_type
from shelfline.settings import (
    get_file_listing_settings,
    preferring,
    get_shuffle_partitions,
)
from shelfline.sources.folders import list_child_names
from shelfline.sources.tables import empty_table

_PARTITION_PATH_PATTERN = r"/sent_date=([^/]+)/(?:batch=(\d+)/)?[^/]+$"


@dataclass(frozen=True)
class DailyTable:
    """A table of ``schema`` plus ``sent_date``, partitioned as ``sent_date=<date>/batch=<id>``.

    A state store without eviction grows with the feed. A lookup in this table instead scans only
    the date partitions that a batch touches, regardless of table size or how late a row arrives.

    Compacted files sit directly in the date directory. Their rows count as older than every batch.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch of distinct rows. A retried batch overwrites its own files."""
        columns = to_struct_type(self.schema).names
        # Range partitioning gives each date write tasks in proportion to its share of the batch.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        (
            df.select(*columns, "sent_date")
            .repartitionByRange(num_partitions, "sent_date", F.xxhash64(*columns))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sent_date", "batch")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self._day_folders()).drop("batch")

    def look_up(
        self, keys_df: DataFrame, dates: Collection[date], before: int
    ) -> DataFrame:
        """Return rows on ``dates`` that match ``keys_df`` and have a batch ID below ``before``."""
        partition_dirs = self._day_folders() & {
            f"sent_date={sent_date}" for sent_date in dates
        }
        history_df = (
            self._scan(partition_dirs).filter(F.col("batch") < before).drop("batch")
        )
        if not partition_dirs:
            return history_df
        return attach(
            history_df,
            broadcast_if_small(keys_df.distinct()),
            keys_df.columns,
            "left_semi",
        )

    def _day_folders(self) -> set[str]:
        return {
            name
            for name in list_child_names(self.spark, self.path)
            if "sent_date=" in name
        }

    def _scan(self, partition_dirs: set[str]) -> DataFrame:
        if not partition_dirs:
            return empty_table(
                self.spark, f"{self.schema}, sent_date date, batch bigint"
            )
        # Partition discovery rejects files at different depths, so parse the values from the path.
        sent_date, batch_id = (
            F.regexp_extract("_metadata.file_path", _PARTITION_PATH_PATTERN, group)
            for group in (1, 2)
        )
        partition_columns = {
            "sent_date": sent_date.try_cast("date"),
            "batch": F.coalesce(batch_id.try_cast("bigint"), F.lit(-1)),
        }
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        with preferring(self.spark, get_file_listing_settings(self.spark)):
            df = reader.parquet(
                *(f"{self.path}/{name}" for name in sorted(partition_dirs))
            )
        return df.withColumns(partition_columns)


def collect_sent_dates(df: DataFrame) -> set[date]:
    """Collect the distinct ``sent_date`` values. The result is bounded at one value per day."""
    return {sent_date for (sent_date,) in df.select("sent_date").distinct().collect()}
