"""Shared streaming job logic: startup, checkpointing, deduplication and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfline.settings import is_local, get_file_listing_settings, preferring
from shelfline.sources.folders import exists
from shelfline.sources.parquet import read_parquet, write_parquet
from shelfline.sources.tables import empty_table
from shelfline.sources.versioned import VersionedTable
from shelfline.streaming.duplicates import deduplicate_messages

_STREAM_SETTINGS = {
    # Keep state on executor disks instead of the heap, and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = _STREAM_SETTINGS | get_file_listing_settings(spark)
    if is_local(spark):
        # State partitions are never coalesced, and each one commits files in every batch.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with preferring(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for resumable jobs that store their checkpoint and tables in ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it the job processes all
    available input and stops.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result as of its last completed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's writer for ``stream``, without a trigger or checkpoint location."""

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start or resume the job on a streaming DataFrame."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        return start_stream(
            self.spark, self._writer(stream), checkpoint_dir, self.every
        )

    def catch_up(self, streams: Iterable[DataFrame]) -> DataFrame:
        """Run the job to completion for each step of a replay, and return its result."""
        for stream in streams:
            self.start(stream).awaitTermination()
        return self.read()

    def _each_once(
        self,
        stream: DataFrame,
        id_cols: Sequence[str],
        handler: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a writer that deduplicates each batch before passing it to ``handler``."""
        return stream.writeStream.foreachBatch(
            lambda batch, batch_id: handler(
                self._unseen(batch, batch_id, id_cols), batch_id
            )
        )

    def _unseen(
        self, batch: DataFrame, batch_id: int, id_cols: Sequence[str]
    ) -> DataFrame:
        return deduplicate_messages(batch, batch_id, id_cols, f"{self.folder}/seen")

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        dated_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, dated_by
        )

    def _append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a Parquet table. A retried batch overwrites its own partition."""
        write_parquet(df, f"{self.folder}/{name}/batch={batch_id}")

    def _appended(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return empty_table(self.spark, schema)
        return read_parquet(self.spark, path, schema)

    def _advance_clock(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Update the maximum event time and return its old and new values in epoch microseconds."""
        table = self._table("clock", "newest bigint")
        existing = table.read(before=batch_id).withColumn("earlier", F.col("newest"))
        incoming = batch.select(F.unix_micros("sent_at").alias("newest"))
        previous_max, current_max = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .agg(F.max("earlier"), F.max("newest"))
            .first()
        )
        clock_state = self.spark.range(1, numPartitions=1).select(
            F.lit(current_max).alias("newest")
        )
        table.replace(clock_state, batch_id)
        return previous_max, current_max
