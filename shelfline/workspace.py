"""Shared checkpoint directory for intermediate results that must survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from shelfline.settings import is_local
from shelfline.sources.folders import locate

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset and get a temporary folder instead: on a cluster the
    executors could not see that folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfline-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if urlsplit(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back.

    Use this for iterative self-joins. A checkpoint inherits the optimizer's size estimate, whose
    number of digits would multiply with each iteration; Parquet files report their actual size.
    """
    return _write_and_read_parquet(new_folder(df.sparkSession, label), df)


class IterationTable:
    """A table that is rewritten on each iteration, retaining only the latest version."""

    def __init__(self, label: str):
        self._label = label
        self._own_copy: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` like :func:`materialize_to_parquet`, then delete the previous version.

        ``df`` may depend on that version. Any other dependent must already be materialized.
        """
        path = new_folder(df.sparkSession, self._label)
        latest_df = _write_and_read_parquet(path, df)
        if self._own_copy:
            file_system, previous_path = locate(df.sparkSession, self._own_copy)
            file_system.delete(previous_path, True)
        self._own_copy = path
        return latest_df


def _write_and_read_parquet(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
