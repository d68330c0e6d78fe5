"""A Parquet table that incremental jobs can update safely without a table format."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key, floor_div
from shelfline.functions.times import DAY, to_micros
from shelfline.operators.joins import attach, broadcast_if_small
from shelfline.operators.unique import get_first_per_key
from shelfline.schema import to_struct_type
from shelfline.settings import get_file_listing_settings, preferring
from shelfline.sources.folders import list_child_names, exists
from shelfline.sources.tables import empty_table
from shelfline.workspace import checkpoint_dataframe

TOMBSTONE_COLUMN = "_deleted"
PART_ROWS_SETTING = "spark.shelfline.partRows"

_DEFAULT_PART_ROWS = 1_000_000
# A null timestamp means "not yet", so it is treated as the maximum epoch microsecond value.
_NEVER = 2**63 - 1


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as versioned Parquet directories, each a snapshot or a delta by ``key``.

    A version is committed once Spark writes its ``_SUCCESS`` marker. Writes never modify earlier
    versions, so the previous version stays readable after a failure. A job that computes
    version n from its batch and ``read(before=n)`` can therefore safely retry the batch.

    An upsert writes only a delta. After ``compact_after`` deltas it also writes a full snapshot;
    directories older than the last two snapshots are never read again and may be expired.
    Concurrent writers are not supported, and key columns must not be null.

    Large snapshots are partitioned so that reads can be pruned: by day of the ``dated_by`` column
    if it is set, otherwise by hash bucket of the first key column.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    dated_by: str | None = None
    compact_after: int = 16

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        version_dirs = self._folders()
        return _parse_version(version_dirs[-1]) + 1 if version_dirs else 0

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        since: int | None = None,
        until: int = _NEVER,
    ) -> DataFrame:
        """Read the latest state, or the state prior to version ``before``.

        ``matching`` filters rows with a semi join on the first key column. If ``since`` is set,
        ``dated_by`` must be between ``since`` and ``until`` (inclusive, in epoch microseconds).
        """
        if since is None:
            return self._merge(self._folders(before), matching)
        days = range(since // to_micros(DAY), until // to_micros(DAY) + 1)
        df = self._merge(self._folders(before), matching, days)
        return df.filter(self._time().between(since, until))

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table contents by writing ``df`` as a full snapshot."""
        df = df.select(*self._typed_columns())
        num_partitions = 1
        if self.key:
            df = checkpoint_dataframe(df)
            target_rows = int(
                self.spark.conf.get(PART_ROWS_SETTING, str(_DEFAULT_PART_ROWS))
            )
            num_partitions = math.ceil(df.count() / target_rows)
        partition_cols = (
            {"_parts": F.lit(num_partitions), "_part": self._part(num_partitions)}
            if num_partitions > 1
            else {}
        )
        if partition_cols:
            df = df.withColumns(partition_cols).hint("rebalance", "_part")
            df = df.sortWithinPartitions(*partition_cols, *self.key)
        self._write(df, f"{version:012}-full", *partition_cols)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or update one row per key, or delete it where ``TOMBSTONE_COLUMN`` is true."""
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        previous_dirs = self._folders(before=version)
        if not previous_dirs:
            self.replace(df.filter(~is_deleted), version)
            return
        changes = df.select(
            *self._typed_columns(),
            is_deleted.alias(TOMBSTONE_COLUMN),
            F.lit(version).cast("bigint").alias("_version"),
        )
        delta_dir = f"{version:012}-changes"
        self._write(changes, delta_dir)
        if len(previous_dirs) >= self.compact_after:
            self.replace(self._merge([*previous_dirs, delta_dir]), version)

    def _typed_columns(self) -> list[Column]:
        return [
            F.col(field.name).cast(field.dataType)
            for field in to_struct_type(self.schema)
        ]

    def _time(self) -> Column:
        return F.coalesce(F.unix_micros(self.dated_by), F.lit(_NEVER))

    def _part(self, num_buckets: int) -> Column:
        if self.dated_by:
            return floor_div(self._time(), to_micros(DAY))
        key = to_struct_type(self.schema)[self.key[0]]
        return F.pmod(
            F.xxhash64(F.col(key.name).cast(key.dataType)), F.lit(num_buckets)
        )

    def _write(self, df: DataFrame, version_dir: str, *partition_by: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.mode("overwrite").parquet(f"{self.path}/{version_dir}")

    def _needed(
        self, snapshot_dir: str, keys: DataFrame | None, days: range | None
    ) -> list[str]:
        """Prune a snapshot to the directories that may contain the given keys or days."""
        names = [
            name
            for name in list_child_names(self.spark, f"{self.path}/{snapshot_dir}")
            if "=" in name
        ]
        partition_filter = days if self.dated_by else keys
        if not names or partition_filter is None:
            return [snapshot_dir]
        if not self.dated_by:
            buckets = keys.select(
                self._part(_parse_partition_value(names[0]))
            ).distinct()
            partition_filter = {bucket for (bucket,) in buckets.collect()}
        root = f"{snapshot_dir}/{names[0]}"
        partitions = list_child_names(self.spark, f"{self.path}/{root}")
        return [
            f"{root}/{name}"
            for name in partitions
            if _parse_partition_value(name) in partition_filter
        ]

    def _folders(self, before: int | None = None) -> list[str]:
        """List the latest committed snapshot directory, then the deltas committed after it."""
        names = [
            name
            for name in list_child_names(self.spark, self.path)
            if name[:1].isdigit()
        ]
        version_dirs: list[str] = []
        for name in sorted(names, reverse=True):
            if before is not None and _parse_version(name) >= before:
                continue
            if exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                version_dirs.insert(0, name)
                if name.endswith("-full"):
                    break
        return version_dirs

    def _merge(
        self,
        version_dirs: list[str],
        matching: DataFrame | None = None,
        days: range | None = None,
    ) -> DataFrame:
        if not version_dirs:
            return empty_table(self.spark, self.schema)
        if matching is not None:
            matching = broadcast_if_small(matching.select(self.key[0]).distinct())

        def scan(schema: str, names: list[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            with preferring(self.spark, get_file_listing_settings(self.spark)):
                df = reader.parquet(*(f"{self.path}/{name}" for name in names))
            return (
                df
                if matching is None
                else attach(df, matching, self.key[:1], "left_semi")
            )

        snapshot = scan(self.schema, self._needed(version_dirs[0], matching, days))
        if len(version_dirs) == 1:
            return snapshot
        changes = latest = scan(
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean, _version bigint",
            version_dirs[1:],
        )
        if len(version_dirs) > 2:
            latest = get_first_per_key(
                changes, self.key, [descending_sort_key("_version")]
            )
        unchanged = snapshot.join(
            changes.select(*self.key), list(self.key), "left_anti"
        )
        return (
            latest.filter(~F.col(TOMBSTONE_COLUMN))
            .select(*snapshot.columns)
            .unionByName(unchanged)
        )


def earliest(df: DataFrame, column: str) -> int:
    """Return a column's minimum timestamp in epoch microseconds, for use as ``since``."""
    return df.agg(F.coalesce(F.unix_micros(F.min(column)), F.lit(_NEVER))).first()[0]


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])


def _parse_partition_value(dir_name: str) -> int:
    return int(dir_name.partition("=")[2])
