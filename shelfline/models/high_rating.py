"""Predict the probability that a product is rated above 4.5, without using rating features."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import is_finite
from shelfline.functions.text import brand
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
from shelfline.operators.cleaning import all_of
from shelfline.operators.unique import get_first_per_key
from shelfline.reports.leaders import DEFAULT_TOP_RATED_RULE
from shelfline.schema import TEXT_COLUMNS
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

_OFFER_COLUMNS = ("discounted_price", "actual_price", "discount_percentage")
# Variance of the prior on each coefficient, in log odds.
_PRIOR_VARIANCE = 0.5


def _with_features(df: DataFrame) -> DataFrame:
    discount = F.least(F.greatest("discount_percentage", F.lit(0.0)), F.lit(100.0))
    return df.withColumns(
        {
            "terms": F.array_append(
                category_terms(), F.concat(F.lit("brand:"), brand())
            ),
            "discount_tenths": discount / 10,
            "log_price": F.log("discounted_price"),
        }
    )


def train_rating_model(
    products: DataFrame, model_path: str, max_iterations: int = MAX_ITERATIONS
) -> None:
    """Train and save a logistic regression of ``is_high`` on brand, category, discount and price."""
    train_df = _with_features(products).withColumn(
        "label", F.col("is_high").cast("double")
    )
    stages = [
        build_term_vectorizer(train_df, "term_vector"),
        VectorAssembler(
            inputCols=["term_vector", "discount_tenths", "log_price"],
            outputCol="features",
        ),
        LogisticRegression(
            family="binomial",
            regParam=1 / (_PRIOR_VARIANCE * count_training_rows(products)),
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    log_convergence(
        "rating model", model.stages[-1].summary.totalIterations, max_iterations
    )
    model.write().overwrite().save(model_path)


def predict_high_rating_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``high_chance``, the probability of a high rating, from the saved model."""
    predictions = PipelineModel.load(model_path).transform(_with_features(df))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("high_chance")
    )


def train_and_predict_high_ratings(
    products: DataFrame, model_path: str
) -> EvaluationResult:
    """Train on rated products outside the holdout set, then predict for all, including unrated."""
    rating = F.col("rating")
    max_rating = F.max(F.when((rating > 0) & (rating <= 5), rating))
    valid_products = products.dropna(subset=list(TEXT_COLUMNS)).filter(
        all_of(is_finite(F.col(name)) for name in _OFFER_COLUMNS)
        & (F.col("discounted_price") > 0)
    )
    input_columns = ["product_name", "category", *_OFFER_COLUMNS]
    offers = checkpoint_dataframe(
        get_first_per_key(
            valid_products,
            ["product_id"],
            input_columns,
            is_high=max_rating > DEFAULT_TOP_RATED_RULE.rating_above,
        ).select(
            "product_id", *input_columns, is_held_out().alias("held_out"), "is_high"
        )
    )
    if offers.isEmpty():
        return empty_evaluation_result(
            offers.drop(*input_columns), high_chance="double"
        )
    is_rated = F.col("is_high").isNotNull()
    train_rating_model(offers.filter(is_rated & ~F.col("held_out")), model_path)
    predictions = predict_high_rating_probability(offers, model_path).drop(
        *input_columns
    )
    metrics = {
        "area_under_roc": _area_under_roc(
            predictions.filter(is_rated & F.col("held_out"))
        )
    }
    log.info("high-rating model on held-out products: %s", metrics)
    return EvaluationResult(predictions, metrics)


def _area_under_roc(predictions: DataFrame) -> float | None:
    if predictions.select("is_high").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="high_chance")
    return evaluator.evaluate(
        predictions.withColumn("label", F.col("is_high").cast("double"))
    )
