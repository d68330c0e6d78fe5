"""Row count metrics for jobs, collected with observations to avoid an extra scan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowCounts:
    """A job's row counts before and after filtering."""

    rows_read: int
    rows_kept: int


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def filter_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, Observation]:
    """Filter by ``condition`` and observe the ``RowCounts`` metrics during the first action."""
    observation = Observation()
    metrics = F.count(F.lit(1)).alias("rows_read"), F.count_if(condition).alias(
        "rows_kept"
    )
    return df.observe(observation, *metrics).filter(condition), observation
