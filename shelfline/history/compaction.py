"""Small-file compaction for a date-partitioned Parquet archive, with output sorted by product.

New files are staged and validated under the archive's ``_compaction`` directory, which readers
skip. A rename manifest is then written and applied; if interrupted, the next run completes it
first. Nothing is deleted: the old files are moved to ``_compaction/<run>/replaced``.
"""

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.running import with_row_number
from shelfline.settings import get_file_listing_settings, preferring
from shelfline.sources.folders import (
    list_child_names,
    exists,
    move_all,
    read_text,
    write_text,
)

log = logging.getLogger(__name__)

_DAY = "sent_date="


@dataclass(frozen=True)
class CompactionCounts:
    """File and row counts for the partitions compacted in a run."""

    files_before: int = 0
    files_after: int = 0
    rows_before: int = 0
    rows_after: int = 0


def compact_archive(
    spark: SparkSession,
    archive: str,
    rows_per_file: int,
    first: date = date.min,
    last: date = date.max,
) -> CompactionCounts:
    """Rewrite the ``sent_date`` partitions from ``first`` to ``last`` into the fewest files.

    Each file covers its own ``product_id`` range, and rows are unchanged. Compacted partitions
    with no new files are skipped. Files that arrive during a run are left for the next one.
    """
    for run in list_child_names(spark, f"{archive}/_compaction"):
        _apply_pending_renames(spark, archive, f"_compaction/{run}")
    prefix, run = f"compacted-{rows_per_file}-", f"_compaction/{uuid.uuid4().hex}"
    files = _list_data_files(spark, archive, _day_folders(spark, archive, first, last))
    dirty_partitions = {
        _get_partition_dir(name) for name in files if f"/{prefix}" not in name
    }
    if not (
        old_files := [
            name for name in files if _get_partition_dir(name) in dirty_partitions
        ]
    ):
        return CompactionCounts()

    with preferring(spark, get_file_listing_settings(spark)):
        # Nested directories are not partition columns, so only the date is parsed from the path.
        paths = (f"{archive}/{name}" for name in old_files)
        sent_date = F.regexp_extract(
            "_metadata.file_path", f".*/{_DAY}([^/]+)/", 1
        ).cast("date")
        rows = spark.read.parquet(*paths, recursiveFileLookup=True, mergeSchema=True)
        rows = rows.withColumn("sent_date", sent_date)
        _write_sorted_files(rows, f"{archive}/{run}/new", rows_per_file)
        old_checksums = _compute_partition_checksums(rows)
        new_checksums = _compute_partition_checksums(
            spark.read.schema(rows.schema)
            .parquet(f"{archive}/{run}/new")
            .select(*rows.columns)
        )
    if old_checksums != new_checksums:
        raise RuntimeError(f"the new files in {archive}/{run} differ from the old ones")

    new_files = _list_data_files(
        spark, f"{archive}/{run}/new", _day_folders(spark, f"{archive}/{run}/new")
    )
    renames = [(name, f"{run}/replaced/{name}") for name in old_files] + [
        (
            f"{run}/new/{name}",
            f"{_get_partition_dir(name)}/{prefix}{run[-8:]}-{index}.parquet",
        )
        for index, name in enumerate(new_files)
    ]
    write_text(spark, f"{archive}/{run}/renames", json.dumps(renames))
    _apply_pending_renames(spark, archive, run)
    row_counts = (
        sum(row.rows for row in totals) for totals in (old_checksums, new_checksums)
    )
    counts = CompactionCounts(len(old_files), len(new_files), *row_counts)
    log.info("compacted %s: %s", archive, counts)
    return counts


def _get_partition_dir(name: str) -> str:
    return name.partition("/")[0]


def _day_folders(
    spark: SparkSession, root: str, first: date = date.min, last: date = date.max
) -> list[str]:
    lower_bound = f"{_DAY}{first}"
    upper_bound = f"{_DAY}{last}"
    return [
        name
        for name in list_child_names(spark, root)
        if lower_bound <= name <= upper_bound
    ]


def _list_data_files(spark: SparkSession, root: str, days: list[str]) -> list[str]:
    """List the data files in the given date partitions, as paths relative to ``root``."""
    with preferring(spark, get_file_listing_settings(spark)):
        listing_df = spark.read.text(
            [f"{root}/{day}" for day in days], recursiveFileLookup=True
        )
    return sorted(
        _DAY + unquote(uri).rpartition(_DAY)[2] for uri in listing_df.inputFiles()
    )


def _write_sorted_files(rows: DataFrame, output_dir: str, rows_per_file: int) -> None:
    # A unique id breaks ties between identical rows, so a skewed product can span multiple tasks.
    indexed_df = rows.withColumn("_serial", F.monotonically_increasing_id())
    file_no = F.expr(f"(_place - 1) div {rows_per_file}")
    (
        with_row_number(indexed_df, ["sent_date"], ["product_id", "_serial"], "_place")
        .withColumn("file_no", file_no)
        .repartition("sent_date", "file_no")
        .sortWithinPartitions("sent_date", "file_no", "_place")
        .drop("_serial", "_place")
        .write.option("maxRecordsPerFile", 0)
        .parquet(output_dir, partitionBy=["sent_date", "file_no"])
    )


def _compute_partition_checksums(rows: DataFrame) -> list:
    """Return the row count and an order-independent checksum for each date partition."""
    row_hash = F.xxhash64(*rows, *map(F.isnull, rows)).cast("decimal(20,0)")
    totals = rows.groupBy("sent_date").agg(F.count("*").alias("rows"), F.sum(row_hash))
    return sorted(totals.collect())


def _apply_pending_renames(spark: SparkSession, archive: str, run: str) -> None:
    """Apply a run's remaining renames, if its rename manifest was written."""
    if exists(spark, f"{archive}/{run}/renames") and not exists(
        spark, f"{archive}/{run}/done"
    ):
        move_all(
            spark, archive, json.loads(read_text(spark, f"{archive}/{run}/renames"))
        )
        write_text(spark, f"{archive}/{run}/done", "")
