"""Per-group skyline (Pareto frontier) over three criteria, computed without a self-join.

With a group sorted by ascending cost, a row is dominated if a preceding row has at least its grade
and at least its merit. Grades are ranked, and each prefix of ranks is decomposed into ranges of
power-of-two length, as in a Fenwick tree (Fenwick 1994). This reduces the problem to one running
maximum per range, with each row belonging to about log2(number of grades) ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import attach
from shelfline.operators.running import before, with_row_number, with_running
from shelfline.workspace import checkpoint_dataframe


def compute_skyline(
    df: DataFrame, keys: Sequence[str], cost: str, grade: str, merit: str
) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row is dominated if another is at least as good in all three columns and better in one.
    Lower is better for ``cost``, and higher for ``grade`` and ``merit``. All three must be
    non-null. Use the column with the lowest cardinality as ``grade``.
    """
    df = checkpoint_dataframe(df)
    point_cols = [*keys, cost, grade, merit]
    candidates = df.groupBy(*keys, cost, grade).agg(F.max(merit).alias(merit))
    grade_ranks = with_row_number(
        df.select(grade).distinct(), [], [-F.col(grade)], "_rank"
    )

    # At each level, a row updates the range containing its rank with its merit, and queries the
    # range, if any, that is part of the prefix [1, rank]. Only even-indexed ranges are queried.
    rank, level = F.col("_rank"), F.col("_level")
    update_range = F.call_function("shiftright", rank - 1, level)
    query_range = F.call_function("shiftright", rank, level) - 1
    is_update = update_range % 2 == 0
    is_query = query_range % 2 == 0
    levels = F.sequence(F.lit(0), F.lit(max(grade_ranks.count().bit_length() - 1, 0)))
    range_entries = (
        attach(candidates, grade_ranks, [grade])
        .withColumn("_level", F.explode(levels))
        .filter(is_update | is_query)
        .withColumn("_range", F.when(is_update, update_range).otherwise(query_range))
    )
    running_maxima = with_running(
        range_entries,
        [*keys, "_level", "_range"],
        [cost, "_rank"],
        _rival=before(F.max, F.when(is_update, F.col(merit))),
    )
    skyline_points = (
        running_maxima.filter(is_query)
        .groupBy(*point_cols)
        .agg(F.max("_rival").alias("_rival"))
        .filter(F.col("_rival").isNull() | (F.col("_rival") < F.col(merit)))
    )
    return attach(df, skyline_points, point_cols, "left_semi")
