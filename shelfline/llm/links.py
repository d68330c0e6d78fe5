"""Connected components of a document graph, each labeled with its smallest id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.corpus import stored
from shelfline.operators.components import connected_components
from shelfline.operators.joins import attach


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node index in its connected component."""
    labels = np.arange(size)
    while not np.array_equal(
        left_labels := labels[left], right_labels := labels[right]
    ):
        np.minimum.at(
            labels,
            np.maximum(left_labels, right_labels),
            np.minimum(left_labels, right_labels),
        )
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def components(links: DataFrame, max_local_edges: int = 1_000_000) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the ids connected by the edge list ``links``.

    Eagerly counts the edges. Up to ``max_local_edges`` are resolved in a single task; larger
    graphs use distributed contraction.
    """
    edges = stored(
        links.toDF("node", "other").filter("node != other").distinct(), "links"
    )
    if edges.count() <= max_local_edges:
        labels = edges.coalesce(1).mapInArrow(
            _resolve_local_components, "doc_id long, component_id long"
        )
    else:
        assignments = stored(connected_components(edges), "components")
        min_ids = assignments.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        labels = attach(assignments, min_ids, ["component"]).select(
            "node", "component_id"
        )
    return stored(labels.toDF("doc_id", "component_id"), "components")


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.array(batch.columns) for batch in batches]:
        ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        labels = label_components(len(ids), *endpoints.reshape(2, -1))
        yield pa.record_batch({"doc_id": ids, "component_id": ids[labels]})
