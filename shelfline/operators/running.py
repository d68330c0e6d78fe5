"""Running aggregates over ordered groups that may be too large for one task.

A plain window sends a whole group to one task. This module range-partitions each group using a
sparse, deterministic sample of rows as cut points. Large groups are split into slices of similar
size regardless of their distribution, while small groups are not split. The window is evaluated
per slice and then combined with the totals of the group's preceding or following slices. The rows
are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.workspace import checkpoint_dataframe

SLICE_ROWS_SETTING = "spark.shelfline.sliceRows"

_DEFAULT_SLICE_ROWS = 25_000
# Below the minimum number of cut points, the whole input fits in one task. The maximum limits the
# broadcast size; beyond it, the slices grow instead.
_MIN_CUTS, _MAX_CUTS = 8, 200_000


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows, excluding the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    backwards: bool

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[Column]
    ) -> Column:
        """Build the window expression.

        Backward aggregates reverse the sort, as Spark runs in linear time only on expanding frames.
        """
        ordering = [F.desc(column) for column in order] if self.backwards else order
        window = Window.partitionBy(*partition_by).orderBy(*ordering)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return F.coalesce(left + right, left, right)
        return {F.min: F.least, F.max: F.greatest}[self.aggregate](left, right)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def before(
    aggregate: Callable[[Column], Column], value: Column | str
) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over preceding rows; null on a group's first row."""
    return RunningAggregate(aggregate, _to_column(value), backwards=False)


def after(
    aggregate: Callable[[Column], Column], value: Column | str
) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over following rows; null on a group's last row."""
    return RunningAggregate(aggregate, _to_column(value), backwards=True)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of ``keys``, or over all rows if there are no keys.

    ``order`` is ascending and should be unique within a group, because tied rows cannot be split
    across slices. The input is read several times, so it is checkpointed eagerly.
    """
    ordering = [_to_column(column) for column in order]

    def build_window_exprs(partition_by: Sequence[str]) -> dict[str, Column]:
        return {
            name: agg.over(agg.value, partition_by, ordering)
            for name, agg in columns.items()
        }

    checkpointed = checkpoint_dataframe(rows)
    group_key = F.struct(F.lit(0), *keys)
    sort_key = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(ordering)))
    keyed = checkpointed.withColumns({"_group": group_key, "_position": sort_key})
    sample = keyed.select("_group", "_position").filter(
        _sampling_hash() % _get_rows_per_slice(rows) == 0
    )
    if len(sample.select(F.lit(1)).take(_MIN_CUTS)) < _MIN_CUTS:
        return checkpointed.withColumns(build_window_exprs(keys))

    sliced = _assign_slices(
        keyed, checkpoint_dataframe(sample.orderBy(_sampling_hash()).limit(_MAX_CUTS))
    )
    combined_cols = (
        agg.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, agg in columns.items()
    )
    return (
        sliced.withColumns(build_window_exprs([*keys, "_slice"]))
        # Recompute the group key to avoid shuffling it.
        .withColumn("_group", group_key)
        .join(
            F.broadcast(_compute_slice_offsets(sliced, columns)),
            ["_group", "_slice"],
            "left",
        )
        .select(*rows.columns, *combined_cols)
    )


def _get_rows_per_slice(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def _sampling_hash() -> Column:
    return F.xxhash64("_group", "_position")


def _assign_slices(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    """Assign each row to a slice of its group.

    ``_slice`` is the number of the group's cut points at or before the row, and ``_is_cut``
    indicates whether the group has any cut points.
    """
    bounds = cuts.groupBy("_group").agg(
        F.sort_array(F.collect_list("_position")).alias("_cuts")
    )
    sliced = keyed.join(F.broadcast(bounds), "_group", "left").withColumns(
        {"_slice": F.lit(0), "_is_cut": F.col("_cuts").isNotNull()}
    )
    # Binary search over the cut points, resolving one bit of the slice index per iteration.
    slice_index = F.col("_slice")
    for bit in reversed(range(cuts.count().bit_length())):
        cut_reached = F.get("_cuts", slice_index + (2**bit - 1)) <= F.col("_position")
        sliced = sliced.withColumn(
            "_slice", slice_index + F.when(cut_reached, 2**bit).otherwise(0)
        )
    return sliced.drop("_cuts", "_position")


def _compute_slice_offsets(
    sliced: DataFrame, columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate each slice's preceding or following slices, giving at most two rows per cut."""
    slice_totals = (
        sliced.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in columns.items()))
    )
    offset_cols = (
        agg.over(F.col(name), ["_group"], [F.col("_slice")]).alias(f"_carried_{name}")
        for name, agg in columns.items()
    )
    return slice_totals.select("_group", "_slice", *offset_cols)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending ``order``."""
    counted = with_running(rows, keys, order, **{output_col: before(F.sum, F.lit(1))})
    return counted.withColumn(output_col, F.zeroifnull(output_col) + 1)
