"""Backfill each snapshot's category report into a history table partitioned by date."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.history.downloads import get_snapshot_dates, snapshot_date_in
from shelfline.history.progress import DateCheckpoint
from shelfline.operators.cleaning import clean
from shelfline.reports.categories import (
    REPORT_SCHEMA,
    build_category_report,
    rank_categories,
)
from shelfline.schema import to_struct_type
from shelfline.sources.folders import exists
from shelfline.sources.tables import empty_table

log = logging.getLogger(__name__)


def backfill_reports(
    snapshots: DataFrame,
    target: str,
    first: date = date.min,
    last: date = date.max,
    resume: bool = False,
    dates_per_step: int = 16,
) -> list[date]:
    """Write the report for each snapshot from ``first`` to ``last`` and return the dates written.

    Other partitions in ``target`` are unchanged. With ``resume``, dates completed by an earlier
    run are skipped, which continues an interrupted run and picks up new snapshots.
    """
    checkpoint = DateCheckpoint(snapshots.sparkSession, f"{target}/_progress")
    completed_dates = checkpoint.finished()
    dates = [day for day in get_snapshot_dates(snapshots) if first <= day <= last]
    if resume:
        dates = [day for day in dates if day not in completed_dates]
    elif completed_dates.intersection(dates):
        checkpoint.mark(dates, finished=False)

    for start in range(0, len(dates), dates_per_step):
        batch_dates = dates[start : start + dates_per_step]
        _write_date_partitions(snapshots, target, batch_dates)
        checkpoint.mark(batch_dates, finished=True)
        log.info(
            "wrote the category reports from %s to %s", batch_dates[0], batch_dates[-1]
        )
    return dates


def _write_date_partitions(
    snapshots: DataFrame, target: str, dates: list[date]
) -> None:
    clean_df = clean(snapshots.filter(snapshot_date_in(dates)))
    report_df = rank_categories(
        build_category_report(clean_df, ["snapshot_date"]), ["snapshot_date"]
    )
    writer = report_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("snapshot_date").parquet(target)
    # Dynamic overwrite skips dates with no clean rows, so clear their stale partitions explicitly.
    for day in set(dates).difference(get_snapshot_dates(report_df)):
        empty_df = report_df.drop("snapshot_date").limit(0)
        empty_df.write.mode("overwrite").parquet(f"{target}/snapshot_date={day}")


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """Read the stored reports for all dates."""
    schema = f"snapshot_date date, place bigint, {REPORT_SCHEMA}"
    if not exists(spark, target):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(target).select(*to_struct_type(schema).names)
    )
