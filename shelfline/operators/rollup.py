"""Exact distinct counts for overlapping groups, such as the levels of a hierarchy or a cube."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import attach
from shelfline.workspace import checkpoint_dataframe


def count_distinct_per_node(
    df: DataFrame, id_col: str, cell_cols: list[str], nodes: Column
) -> DataFrame:
    """Count distinct values of the non-null ``id_col`` per ``node``, as ``distinct_count``.

    ``cell_cols`` identify a row's cell (its finest-grained group), and ``nodes`` is the array of
    groups that the cell rolls up to. An ID found in only one cell counts once in each of those
    groups, so such IDs are pre-aggregated per cell. Only IDs that span several cells are exploded
    to every node and deduplicated there.
    """
    pairs = checkpoint_dataframe(df.select(id_col, *cell_cols).distinct())
    cell_counts = (
        pairs.groupBy(id_col)
        .agg(F.count("*").alias("_cells"))
        .filter(F.col("_cells") > 1)
    )
    # Null out single-cell IDs so that they aggregate into one row per cell.
    multi_cell_id = F.when(F.isnotnull("_cells"), F.col(id_col)).alias(id_col)
    weight = F.when(F.isnull(id_col), F.sum("count")).otherwise(1)
    return (
        attach(pairs, cell_counts, [id_col], "left")
        .groupBy(*cell_cols, multi_cell_id)
        .count()
        .select(F.explode(nodes).alias("node"), id_col, "count")
        .groupBy("node", id_col)
        .agg(weight.alias("weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("distinct_count"))
    )
