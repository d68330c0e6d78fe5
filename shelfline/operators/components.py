"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration relabels every node with the ID of its minimum-hash neighbour, itself included.
This removes a constant fraction of the nodes regardless of graph topology, so a path graph
converges in O(log n) iterations, and each iteration processes less data than the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import attach
from shelfline.workspace import IterationTable, checkpoint_dataframe


def group_by_shared_values(
    df: DataFrame, member_col: str, shared_col: str
) -> DataFrame:
    """Group members that are linked, directly or transitively, by a ``shared_col`` value.

    Returns ``member_col`` and ``group_id`` for the members that share a value with another member.
    Each member is linked only to the smallest member with the same value, so a value shared by
    n members produces n edges rather than one per pair.
    """
    hubs = (
        df.groupBy(shared_col)
        .agg(F.min(member_col).alias("other"), F.max(member_col).alias("_greatest"))
        .filter(F.col("other") != F.col("_greatest"))
    )
    edges = attach(df, hubs, [shared_col]).select(
        F.col(member_col).alias("node"), "other"
    )
    return connected_components(edges).toDF(member_col, "group_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected edge list ``(node, other)``.

    Each component's ID is one of its node IDs, chosen deterministically. Nodes that have only
    self-loops are excluded.
    """
    edge_table = IterationTable("edges")
    edges = edge_table.replace(_simplify_edges(edges))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = checkpoint_dataframe(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, mapping), mapping
        )
        edges = edge_table.replace(_simplify_edges(relabelled))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = attach(
            mapping, labels.toDF("component", "_later"), ["component"], "left"
        ).select("node", F.coalesce("_later", "component").alias("component"))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("name")
        )

    return (
        edges.select(
            F.least(hash_node("node"), hash_node("other")).alias("smaller"),
            F.explode(F.array("node", "other")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("smaller")["name"].alias("component"))
    )


def _relabel_and_reverse_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel each edge's first endpoint and reverse the edge, so a second call maps the other."""
    return (
        attach(edges, mapping, ["node"])
        .select("other", "component")
        .toDF("node", "other")
    )
