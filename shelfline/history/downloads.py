"""Helpers for comparing weekly catalogue snapshots."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.times import date_literal
from shelfline.operators.cleaning import filter_clean_finite_rows
from shelfline.operators.unique import deduplicate_products


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one clean row with finite values per snapshot date and product.

    Windowing the result by product is safe from skew: each product has at most one row per date.
    """
    return deduplicate_products(
        filter_clean_finite_rows(snapshots), within=["snapshot_date"]
    )


def get_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``snapshot_date`` values, which are few enough to collect."""
    return sorted(day for (day,) in df.select("snapshot_date").distinct().collect())


def date_array(dates: list[date]) -> Column:
    """Build an array literal from ``dates``."""
    return F.array(*map(date_literal, dates)).cast("array<date>")


def snapshot_date_in(dates: Iterable[date]) -> Column:
    """Check whether a row's ``snapshot_date`` is in ``dates``."""
    return F.col("snapshot_date").isin([date_literal(day) for day in dates])


def join_previous_snapshot(
    df: DataFrame, date_pairs: list[tuple[date, date]], how: str = "full"
) -> DataFrame:
    """Join each product's row (``now``) to its row in the previous snapshot (``then``).

    ``df`` must be unique on ``snapshot_date`` and ``product_id``, and ``date_pairs`` holds
    ``(previous, next)`` dates. A struct is null if the product is missing from that snapshot.
    """
    value_columns = [
        name for name in df.columns if name not in ("snapshot_date", "product_id")
    ]
    pairs_array = F.arrays_zip(
        *(date_array([pair[index] for pair in date_pairs]) for index in (0, 1))
    )
    date_lookup_df = (
        df.sparkSession.range(1)
        .select(F.inline(pairs_array))
        .toDF("snapshot_date", "next_date")
    )
    current_df = df.select(
        "snapshot_date", "product_id", F.struct(*value_columns).alias("now")
    )
    previous_df = current_df.join(F.broadcast(date_lookup_df), "snapshot_date").select(
        F.col("next_date").alias("snapshot_date"),
        "product_id",
        F.col("now").alias("then"),
    )
    return current_df.join(previous_df, ["snapshot_date", "product_id"], how)
