"""Join documents with their classifier training labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.corpus import select_texts_with_id, measured, stored


def join_labels(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labeled 0 or 1 in ``label_column``.

    Null ids, null or non-binary labels, and ids with conflicting labels are dropped.
    """
    label = F.col(label_column).cast("double")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("mean"))
        .filter(F.col("mean").isin(0, 1))
        .select("doc_id", F.col("mean").cast("int").alias("label"))
    )
    return (
        select_texts_with_id(docs)
        .drop("variant")
        .join(measured(stored(consistent_labels, "labels")), "doc_id")
    )
