"""Department classification by product name, for products with a missing category."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import brand, department, empty_as_null, words
from shelfline.models.training import (
    EvaluationResult,
    is_held_out,
    empty_evaluation_result,
    build_term_vectorizer,
    count_training_rows,
)
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)


def _with_terms(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "terms",
        F.array_append(words("product_name"), F.concat(F.lit("brand:"), brand())),
    )


def train_classifier(examples: DataFrame, model_path: str) -> None:
    """Train and save a naive Bayes model predicting ``known_department`` from ``product_name``."""
    log.info("training on %d names", count_training_rows(examples))
    label_indexer = StringIndexer(inputCol="known_department", outputCol="label")
    train_df = checkpoint_dataframe(
        _with_terms(examples).select("terms", "known_department")
    )
    vectorizer = build_term_vectorizer(
        train_df, classes=train_df.select("known_department").distinct().count()
    )
    # Smoothing applies to every hash bucket, and most buckets are empty.
    pipeline = Pipeline(stages=[label_indexer, vectorizer, NaiveBayes(smoothing=0.03)])
    pipeline.fit(train_df).write().overwrite().save(model_path)


def predict_departments(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_department`` and its ``confidence`` from the saved model."""
    label_indexer, *stages = PipelineModel.load(model_path).stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_department",
        labels=label_indexer.labelsArray[0],
    )
    predictions = PipelineModel([*stages, label_decoder]).transform(_with_terms(df))
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return predictions.select(*df.columns, "predicted_department", confidence)


def impute_departments(products: DataFrame, model_path: str) -> EvaluationResult:
    """Train the classifier, then predict for each unlabelled or held-out (id, name) pair."""
    examples = checkpoint_dataframe(
        products.dropna(subset=["product_id", "product_name"])
        .groupBy("product_id", "product_name")
        .agg(F.min(empty_as_null(department())).alias("known_department"))
    )
    if examples.isEmpty():
        return empty_evaluation_result(
            examples, predicted_department="string", confidence="double"
        )
    is_training_row = F.col("known_department").isNotNull() & ~is_held_out()
    train_classifier(examples.filter(is_training_row), model_path)
    predictions = predict_departments(examples.filter(~is_training_row), model_path)
    is_correct = F.col("predicted_department") == F.col("known_department")
    metrics = (
        predictions.agg(F.avg(is_correct.cast("int")).alias("accuracy"))
        .first()
        .asDict()
    )
    log.info("department classifier on held-out products: %s", metrics)
    return EvaluationResult(predictions, metrics)
