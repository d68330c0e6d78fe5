"""Predict list price from name and category, to price new listings and flag outliers."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import brand, words
from shelfline.models.training import (
    MAX_ITERATIONS,
    EvaluationResult,
    category_terms,
    is_held_out,
    empty_evaluation_result,
    log_convergence,
    build_term_vectorizer,
    count_training_rows,
)
from shelfline.operators.unique import catalogue
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

# L2 regularisation: coefficients shrink towards zero as if by this many zero-effect products.
_PRIOR_PRODUCTS = 2.0
# Beyond this magnitude, the price would overflow or underflow a double.
_MAX_LOG_PRICE = 700.0


def _with_terms(df: DataFrame) -> DataFrame:
    brand_terms = F.array(F.concat(F.lit("brand:"), brand()))
    return df.withColumn(
        "terms", F.concat(words("product_name"), brand_terms, category_terms())
    )


def train_price_model(
    products: DataFrame, model_path: str, max_iterations: int = MAX_ITERATIONS
) -> None:
    """Train and save a ridge regression of log list price. Each term acts as a price multiplier."""
    regression = LinearRegression(
        regParam=_PRIOR_PRODUCTS / count_training_rows(products),
        standardization=False,
        solver="l-bfgs",
        maxIter=max_iterations,
        tol=1e-4,
    )
    label = F.log("actual_price").alias("label")
    train_df = checkpoint_dataframe(_with_terms(products).select("terms", label))
    model = Pipeline(stages=[build_term_vectorizer(train_df), regression]).fit(train_df)
    log_convergence(
        "price model", model.stages[-1].summary.totalIterations, max_iterations
    )
    model.write().overwrite().save(model_path)


def predict_prices(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_price`` from the saved model. Unseen words and categories have no effect."""
    predictions = PipelineModel.load(model_path).transform(_with_terms(df))
    log_price = F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_PRICE)), F.lit(-_MAX_LOG_PRICE)
    )
    return predictions.select(*df.columns, F.exp(log_price).alias("predicted_price"))


def train_and_predict_prices(products: DataFrame, model_path: str) -> EvaluationResult:
    """Train on products outside the holdout set, then predict for all that have a list price."""
    input_columns = ["product_name", "category"]
    priced_products = checkpoint_dataframe(
        catalogue(products.filter(F.col("actual_price") > 0)).select(
            "product_id",
            *input_columns,
            is_held_out().alias("held_out"),
            "actual_price"
        )
    )
    if priced_products.isEmpty():
        return empty_evaluation_result(
            priced_products.drop(*input_columns), predicted_price="double"
        )
    train_price_model(priced_products.filter(~F.col("held_out")), model_path)
    predictions = predict_prices(priced_products, model_path).drop(*input_columns)
    error = F.abs(F.log("predicted_price") - F.log("actual_price"))
    metrics = (
        predictions.filter("held_out").agg(F.avg(error).alias("mean_log_error")).first()
    )
    log.info("price model on held-out products: %s", metrics.asDict())
    return EvaluationResult(predictions, metrics.asDict())
