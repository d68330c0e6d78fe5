"""Shared utilities for the supervised models: the holdout split and text features."""

import logging
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import category_ancestors

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

_SLOTS_PER_TERM = 12
_MAX_WEIGHTS = 2**22


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and holdout metrics. A metric is None if there were too few rows."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def empty_evaluation_result(df: DataFrame, **prediction_types: str) -> EvaluationResult:
    """Build the result for an empty input. Any saved model is left unchanged."""
    columns = {
        name: F.lit(None).cast(dtype) for name, dtype in prediction_types.items()
    }
    return EvaluationResult(df.withColumns(columns), {})


def is_held_out() -> Column:
    """Return whether a product is in the 20% holdout set, based only on a hash of its id."""
    return F.crc32(F.col("product_id").cast("binary")) % 5 == 0


def category_terms() -> Column:
    """Return a term per category path level, so rare categories share their parents' features."""
    return F.transform(
        category_ancestors(), lambda path: F.concat(F.lit("category:"), path)
    )


def build_term_vectorizer(
    train_df: DataFrame, output_column: str = "features", classes: int = 1
) -> HashingTF:
    """Build a ``HashingTF`` that encodes the ``terms`` array column as binary feature vectors.

    No term is dropped, regardless of vocabulary size. There are at least twelve hash buckets per
    distinct term in ``train_df``, up to a cap on model weights; beyond that, collisions increase.
    """
    n_terms = (
        train_df.select(F.explode("terms"))
        .agg(F.approx_count_distinct("col"))
        .first()[0]
    )
    n_buckets = min(
        2 ** (_SLOTS_PER_TERM * n_terms).bit_length(), _MAX_WEIGHTS // classes
    )
    return HashingTF(
        inputCol="terms",
        outputCol=output_column,
        binary=True,
        numFeatures=max(n_buckets, 2**10),
    )


def log_convergence(model_name: str, iterations: int, max_iterations: int) -> None:
    """Log that training converged, or warn that it reached the iteration limit."""
    if iterations < max_iterations:
        log.info("the %s converged after %d iterations", model_name, iterations)
    else:
        log.warning(
            "the %s had not converged after %d iterations", model_name, iterations
        )


def count_training_rows(train_df: DataFrame) -> int:
    """Return the number of training rows, raising ``ValueError`` if there are none."""
    n_rows = train_df.count()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    return n_rows
