"""Per-product rating count forecasts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.history.downloads import deduplicate_snapshots
from shelfline.models.training import EvaluationResult
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)


def forecast_counts(
    snapshots: DataFrame, target_date: date, min_observations: int = 3
) -> DataFrame:
    """Forecast the rating count on ``target_date`` for products with enough earlier snapshots.

    The last count is extrapolated at the product's median daily growth rate, so a single bad or
    reset count does not distort the trend. Gaps between snapshots are accounted for.
    """
    count = F.col("rating_count").cast("double")
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    elapsed_days = F.datediff(
        "snapshot_date", F.lag("snapshot_date").over(product_window)
    )
    last_count = F.max_by("rating_count", "snapshot_date")
    growth = F.median("daily_growth") * F.datediff(
        F.lit(target_date), F.max("snapshot_date")
    )
    return (
        deduplicate_snapshots(snapshots.filter(F.col("snapshot_date") < target_date))
        .withColumn(
            "daily_growth", (count - F.lag(count).over(product_window)) / elapsed_days
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sightings"),
            last_count.alias("last_count"),
            F.greatest(last_count + growth, F.lit(0.0)).alias("forecast_count"),
        )
        .filter(F.col("sightings") >= min_observations)
        .drop("sightings")
    )


def backtest_forecast(snapshots: DataFrame) -> EvaluationResult:
    """Forecast the latest snapshot from the earlier ones and compare with its actual counts."""
    target_date = snapshots.agg(F.max("snapshot_date")).first()[0] or date.today()
    actuals = deduplicate_snapshots(
        snapshots.filter(F.col("snapshot_date") == target_date)
    ).select("product_id", F.col("rating_count").alias("actual_count"))
    predictions = checkpoint_dataframe(
        forecast_counts(snapshots, target_date)
        .join(actuals, "product_id", "left")
        .select("product_id", "last_count", "actual_count", "forecast_count")
    )
    column_by_metric = {
        "median_error": "forecast_count",
        "median_error_of_last_count": "last_count",
    }
    errors = (
        F.percentile_approx(
            F.abs(F.col("actual_count").cast("double") - F.col(column)), 0.5
        )
        for column in column_by_metric.values()
    )
    metrics = dict(zip(column_by_metric, predictions.agg(*errors).first()))
    log.info("rating forecast for %s: %s", target_date, metrics)
    return EvaluationResult(predictions, metrics)
