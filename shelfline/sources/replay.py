"""Replay archived tables as the files and streams in which they originally arrived.

This lets file and streaming jobs reprocess historical data, for a backfill or after a change.
Rows are neither added nor modified.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.text import empty_as_null
from shelfline.functions.times import utc_date
from shelfline.operators.joins import attach, broadcast_if_small
from shelfline.settings import preferring, get_shuffle_partitions
from shelfline.sources.folders import list_child_names, move
from shelfline.workspace import checkpoint_dataframe, new_folder

_ROWS_PER_STEP = 2_000_000_000
_MIN_PART_RECORDS = 5_000
_MAX_PART_RECORDS = 1_000_000
_DELIVERY_PARTITION_COLUMNS = ("file_id", "delivered_micros", "part")


def _compute_step_boundaries(
    df: DataFrame, arrival_column: str, min_steps: int
) -> list[int]:
    """Return ascending timestamps in microseconds that split ``df`` into steps of similar size."""
    num_steps = max(min_steps, math.ceil(df.count() / _ROWS_PER_STEP))
    quantiles = [step / num_steps for step in range(1, num_steps + 1)]
    *boundaries, _ = df.agg(
        F.percentile_approx(F.unix_micros(arrival_column), quantiles)
    ).first()[0] or [None]
    return sorted(set(boundaries))


def _step_no(arrival_micros: Column, boundaries: list[int]) -> Column:
    return F.size(
        F.filter(
            F.lit(boundaries).cast("array<bigint>"),
            lambda boundary: boundary < arrival_micros,
        )
    )


def _move_steps_to_inbox(spark: SparkSession, staging_dir: str) -> Iterator[str]:
    """Move the ``step=<n>`` directories into a new inbox in order, yielding the inbox after each.

    Running a job between moves preserves arrival order on any storage, whereas a stream over
    pre-existing files processes them by modification time.
    """
    inbox_dir = new_folder(spark, "inbox")
    step_dirs = [
        name
        for name in list_child_names(spark, staging_dir)
        if name.startswith("step=")
    ]
    for name in sorted(
        step_dirs, key=lambda step_dir: int(step_dir.removeprefix("step="))
    ):
        move(spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        yield inbox_dir


def iter_arrival_batches(feed: DataFrame, min_steps: int = 2) -> Iterator[DataFrame]:
    """Yield an archived feed as consecutive batches in ``received_at`` order."""
    remaining_df = feed
    for boundary in _compute_step_boundaries(feed, "received_at", min_steps):
        has_arrived = F.col("received_at") <= F.timestamp_micros(F.lit(boundary))
        yield remaining_df.filter(has_arrived)
        remaining_df = feed.filter(~has_arrived)
    yield remaining_df


def replay_feed(feed: DataFrame, min_steps: int = 2) -> Iterator[DataFrame]:
    """Yield a file stream of ``feed`` once per step, after adding the next batch of arrivals."""
    spark = feed.sparkSession
    staging_dir = new_folder(spark, "replay")
    step = _step_no(
        F.unix_micros("received_at"),
        _compute_step_boundaries(feed, "received_at", min_steps),
    )
    # Concurrent output writers let a task skip sorting its rows by step.
    with preferring(spark, {"spark.sql.maxConcurrentOutputFileWriters": 4}):
        feed.withColumn("step", step).write.partitionBy("step").parquet(staging_dir)
    for inbox_dir in _move_steps_to_inbox(spark, staging_dir):
        yield spark.readStream.schema(feed.schema).parquet(
            inbox_dir, recursiveFileLookup=True
        )


def restore_archive(events: DataFrame) -> str:
    """Write events to a new directory, partitioned like feed output by sent and received date."""
    path = new_folder(events.sparkSession, "archive")
    partition_columns = {
        "sent_date": utc_date("sent_at"),
        "received_date": utc_date("received_at"),
    }
    rebalanced_df = events.withColumns(partition_columns).hint(
        "rebalance", *partition_columns
    )
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with preferring(events.sparkSession, no_coalesce_settings):
        rebalanced_df.write.parquet(path, partitionBy=list(partition_columns))
    return path


def restore_deliveries(records: DataFrame, records_per_part: int | None = None) -> str:
    """Write archived CSV records as files in a new directory and return its path.

    Files are partitioned as ``file_id=<id>/delivered_micros=<micros>/part=<n>``. A large delivery
    is split into parts that each start with its header, so no single task writes or reads it all.
    """
    return _write_lines(
        _build_delivery_lines(records, records_per_part), _DELIVERY_PARTITION_COLUMNS
    )


def replay_deliveries(records: DataFrame, min_steps: int = 2) -> Iterator[str]:
    """Yield a directory of restored deliveries once per step, after adding the next deliveries."""
    step = _step_no(
        F.col("delivered_micros"),
        _compute_step_boundaries(records, "delivered_at", min_steps),
    )
    lines = _build_delivery_lines(records).withColumn("step", step)
    return _move_steps_to_inbox(
        records.sparkSession,
        _write_lines(lines, ("step", *_DELIVERY_PARTITION_COLUMNS)),
    )


def _build_delivery_lines(
    records: DataFrame, records_per_part: int | None = None
) -> DataFrame:
    records = records.withColumn("delivered_micros", F.unix_micros("delivered_at"))
    delivery_keys = list(_DELIVERY_PARTITION_COLUMNS[:2])
    first_record = F.min(F.min(F.struct("record_no", "csv_text"))).over(
        Window.partitionBy("file_id")
    )
    file_stats_df = checkpoint_dataframe(
        records.groupBy(*delivery_keys).agg(
            first_record.alias("header"), F.count("*").alias("size")
        )
    )
    if records_per_part is None:
        total_records = file_stats_df.agg(F.zeroifnull(F.sum("size"))).first()[0]
        records_per_task = total_records // (
            2 * get_shuffle_partitions(records.sparkSession)
        )
        records_per_part = min(
            max(records_per_task, _MIN_PART_RECORDS), _MAX_PART_RECORDS
        )
    num_parts = F.ceil(F.col("size") / records_per_part)
    header_no = F.col("header.record_no")

    layout_df = file_stats_df.select(
        *delivery_keys, num_parts.alias("parts"), header_no.alias("header_no")
    )
    data_df = (
        attach(records, broadcast_if_small(layout_df), delivery_keys)
        .filter(F.col("record_no") != F.col("header_no"))
        .withColumn("part", F.pmod(F.xxhash64("record_no"), F.col("parts")))
    )
    # Readers skip blank lines, so write a blank header as a single empty quoted field.
    header_text = F.coalesce(empty_as_null(F.col("header.csv_text")), F.lit('""'))
    part_no = F.explode(F.sequence(F.lit(0), num_parts - 1))
    return data_df.select(*_DELIVERY_PARTITION_COLUMNS, "record_no", "csv_text").union(
        file_stats_df.select(*delivery_keys, part_no, header_no, header_text)
    )


def _write_lines(lines: DataFrame, partition_columns: tuple[str, ...]) -> str:
    path = new_folder(lines.sparkSession, "deliveries")
    (
        lines.repartition(
            get_shuffle_partitions(lines.sparkSession), *partition_columns
        )
        .sortWithinPartitions(*partition_columns, "record_no")
        .drop("record_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_columns)
        .text(path)
    )
    return path
