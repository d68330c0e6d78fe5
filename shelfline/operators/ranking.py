"""Top-N ranking. Each task keeps only its local top rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(df: DataFrame, order: Sequence[Column | str], size: int) -> DataFrame:
    """Return the first ``size`` rows in ``order``, prepending their 1-based rank as ``place``."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(size).select(rank.alias("place"), "*")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the first ``size`` rows per group, prepending their 1-based rank as ``place``.

    Spark applies the limit before the shuffle as long as ``size`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, by default 1000.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn("place", rank).filter(F.col("place") <= size)
    return ranked.select(F.col("place").cast("bigint"), *df.columns)
