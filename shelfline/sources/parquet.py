"""Read and write Parquet datasets, optionally partitioned by column values.

Spark's built-in partitioning is lossy: an empty string is read back as null, ``007`` as 7, and a
long value fails the write. Here the original columns stay in the files, and partition directories
are named with a readable slug and a hash of the value, which is short and safe on any file system.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.text import quoted_col
from shelfline.schema import to_struct_type
from shelfline.settings import get_file_listing_settings, preferring
from shelfline.sources.folders import exists
from shelfline.sources.tables import empty_table


def _as_list(columns: str | Sequence[str] | None) -> list[str]:
    if not columns:
        return []
    return [columns] if isinstance(columns, str) else list(columns)


def _partition_folder_name(value: Column) -> Column:
    json_value = F.to_json(F.array(value), {"timeZone": "UTC"})
    slug = F.array_join(F.regexp_extract_all(json_value, F.lit(r"[^\W_]+"), 0), "-")
    return F.concat(
        F.substring(slug, 1, 48),
        F.lit("."),
        F.substring(F.sha2(json_value, 256), 1, 32),
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None
) -> None:
    """Overwrite the entire dataset at ``path``, including partitions absent from ``df``."""
    partition_columns = {name: quoted_col(name) for name in _as_list(partition_by)}
    if not partition_columns:
        df.write.mode("overwrite").parquet(path)
        return
    # Rebalancing keeps a small partition in one file and spreads a large one over several writers.
    # Coalescing small tasks would not reduce the file count, only write the files sequentially.
    partition_keys = {
        f"{name}_key": _partition_folder_name(column)
        for name, column in partition_columns.items()
    }
    writer = (
        df.hint("rebalance", *partition_columns.values())
        .withColumns(partition_keys)
        .write.mode("overwrite")
    )
    with preferring(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_keys
        ).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset written by :func:`write_parquet`, with exactly the columns of ``schema``."""
    with preferring(spark, get_file_listing_settings(spark)):
        return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_partition(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_values: dict[str, Any],
) -> DataFrame:
    """Read the rows with the given partition values, without listing other partitions.

    ``partition_values`` must name the leading partition columns, in the order used when writing.
    """
    schema = to_struct_type(schema)
    if not exists(spark, path):
        raise FileNotFoundError(path)
    keys_df = spark.range(1).select(
        *(
            _partition_folder_name(F.lit(value).cast(schema[name].dataType))
            for name, value in partition_values.items()
        )
    )
    partition_dir = "/".join(
        [
            path,
            *(
                f"{name}_key={key}"
                for name, key in zip(partition_values, keys_df.first())
            ),
        ]
    )
    if not exists(spark, partition_dir):
        return empty_table(spark, schema)
    return read_parquet(spark, partition_dir, schema)


def store(
    df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df`` and return the stored copy."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema)
