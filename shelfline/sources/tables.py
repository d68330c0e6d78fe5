"""Read input tables, each stored as a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfline.schema import TABLE_SCHEMAS
from shelfline.sources.folders import is_file


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in :data:`shelfline.schema.TABLE_SCHEMAS` from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_files(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_step: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and future files in a directory."""
    if is_file(spark, path):
        # The file source only accepts a directory or a glob, so convert the file name to a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{name[:-1]}[{name[-1]}]"
    if files_per_step is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_step)
    # By default Spark ignores a late file whose modification time is over a week behind.
    return reader.option("maxFileAge", "36500d").load(path)


def stream_paths(
    spark: SparkSession, path: str, files_per_step: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each discovered file, for jobs that read the files themselves."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    reader = reader.option("recursiveFileLookup", True)
    return stream_files(spark, reader, path, files_per_step).select("path")


def collect_paths(batch_df: DataFrame) -> list[str]:
    """Collect the paths in a :func:`stream_paths` micro-batch, which the driver already tracks."""
    return [row.path for row in batch_df.collect()]


def stream_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files at ``path`` using the named table's schema."""
    return stream_files(
        spark,
        spark.readStream.format("parquet").schema(TABLE_SCHEMAS[table_name]),
        path,
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
