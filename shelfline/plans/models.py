"""Jobs that train each model on the stored tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.models.departments import impute_departments
from shelfline.models.forecast import backtest_forecast
from shelfline.models.high_rating import train_and_predict_high_ratings
from shelfline.models.list_price import train_and_predict_prices
from shelfline.models.recommendations import recommend_to_active_reviewers
from shelfline.models.segments import segment_products
from shelfline.reviews.links import extract_reviewer_links
from shelfline.sources.tables import read_table
from shelfline.workspace import new_folder


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into eight market segments by price, discount, rating and popularity."""
    return segment_products(
        read_table(spark, data_dir, "products"), new_folder(spark, "segments")
    )


def missing_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names to impute the department of uncategorised products."""
    products_df = read_table(spark, data_dir, "products")
    return impute_departments(
        products_df, new_folder(spark, "department-model")
    ).predictions


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict the list price from product name and category."""
    products_df = read_table(spark, data_dir, "products")
    return train_and_predict_prices(
        products_df, new_folder(spark, "price-model")
    ).predictions


def high_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a rating above 4.5 for each product, including unrated ones."""
    products_df = read_table(spark, data_dir, "products")
    return train_and_predict_high_ratings(
        products_df, new_folder(spark, "rating-model")
    ).predictions


def rating_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's rating count and backtest against the latest snapshot."""
    return backtest_forecast(
        read_table(spark, data_dir, "catalog_snapshots")
    ).predictions


def reviewer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each active reviewer ten products they have not reviewed."""
    links_df = extract_reviewer_links(read_table(spark, data_dir, "source_listings"))
    return recommend_to_active_reviewers(
        links_df, new_folder(spark, "recommendations")
    ).predictions
