"""Individual steps of the batch and feed jobs, for inspecting their effect on ``products``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import cleaning, counting, events
from shelfline.plans import sql
from shelfline.reports.categories import build_category_report, sort_by_product_count
from shelfline.reports.leaders import DEFAULT_TOP_RATED_RULE, get_most_rated
from shelfline.schema import DOUBLE_COLUMNS, PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shelfline.sources.csv import read_typed, write_csv
from shelfline.sources.parquet import store
from shelfline.sources.tables import read_table
from shelfline.sources.topic import FolderTopic
from shelfline.workspace import new_folder

_FINITE_NUMBERS = ", ".join(
    f"if(isfinite({n}), {n}, NULL) AS {n}" for n in DOUBLE_COLUMNS
)
_REPORT = f"(SELECT category, {sql.REPORT_METRICS} FROM products WHERE {sql.IS_CLEAN} GROUP BY category)"


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category report. Spark prunes any aggregates that the caller does not select."""
    return build_category_report(cleaning.clean(_products(spark, data_dir)))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows, sorted by all columns so the result is deterministic."""
    return (
        _products(spark, data_dir)
        .orderBy(*map(F.asc_nulls_last, PRODUCT_COLUMNS))
        .limit(5)
    )


PREVIEW_SQL = "SELECT * FROM products ORDER BY ALL NULLS LAST LIMIT 5"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows."""
    return counting.row_count(_products(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM products"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a non-null category."""
    return _products(spark, data_dir).filter(cleaning.has_category())


FILTER_NOT_NULL_SQL = "SELECT * FROM products WHERE category IS NOT NULL"


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a positive discounted price and rating."""
    return _products(spark, data_dir).filter(cleaning.has_positive_price_and_rating())


FILTER_POSITIVE_SQL = f"SELECT * FROM products WHERE {sql.IS_POSITIVE}"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows with a null or NaN in any column."""
    return _products(spark, data_dir).filter(cleaning.is_complete())


DROP_INCOMPLETE_SQL = f"SELECT * FROM products WHERE {sql.IS_COMPLETE}"


def filter_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean rows that meet the top-rated thresholds."""
    return cleaning.clean(_products(spark, data_dir)).filter(
        DEFAULT_TOP_RATED_RULE.qualifies()
    )


FILTER_THRESHOLDS_SQL = (
    f"SELECT * FROM products WHERE {sql.IS_CLEAN} AND {sql.IS_TOP_RATED}"
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight product columns from the feed's events, in schema order."""
    return read_table(spark, data_dir, "product_events").select(*PRODUCT_COLUMNS)


PROJECT_COLUMNS_SQL = f"SELECT {sql.COLUMNS} FROM product_events"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows per category."""
    return _report(spark, data_dir).select("category", "total_products")


GROUP_COUNT_SQL = f"SELECT category, total_products FROM {_REPORT}"


def group_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean discounted price per category."""
    return _report(spark, data_dir).select("category", "avg_discounted_price")


GROUP_AVG_PRICE_SQL = f"SELECT category, avg_discounted_price FROM {_REPORT}"


def group_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per category."""
    return _report(spark, data_dir).select("category", "avg_rating")


GROUP_AVG_RATING_SQL = f"SELECT category, avg_rating FROM {_REPORT}"


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rating counts per category."""
    return _report(spark, data_dir).select("category", "total_rating_count")


GROUP_SUM_SQL = f"SELECT category, total_rating_count FROM {_REPORT}"


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch job's five-column category report, sorted by descending product count."""
    return sort_by_product_count(_report(spark, data_dir))


SORT_DESC_SQL = f"SELECT * FROM {_REPORT} ORDER BY total_products DESC, category"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clean rows by rating count, regardless of rating."""
    return get_most_rated(cleaning.clean(_products(spark, data_dir)))


TOP_K_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.POPULARITY_ORDER}) AS place, *
FROM products WHERE {sql.IS_CLEAN} QUALIFY place <= 20"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows as CSV and read them back, unchanged except that empty strings become null."""
    output_dir = new_folder(spark, "csv")
    write_csv(_products(spark, data_dir), output_dir)
    return read_typed(spark, output_dir)


CSV_SINK_SQL = f"SELECT * REPLACE ({sql.EMPTY_TEXT_AS_NULL}) FROM products"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows as an unpartitioned Parquet dataset and read them back."""
    return store(_products(spark, data_dir), new_folder(spark, "parquet"))


PARQUET_SINK_SQL = "SELECT * FROM products"


def stamp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a send timestamp to each row."""
    return events.add_send_timestamp(_products(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each row as a JSON string, without the send timestamp."""
    return events.encode(_products(spark, data_dir)).select(
        F.col("value").cast("string")
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all rows to a ``FolderTopic`` in one batch, then read and decode the messages."""
    topic = FolderTopic(new_folder(spark, "topics"), "products")
    topic.send(events.encode(events.add_send_timestamp(_products(spark, data_dir))))
    return events.decode(topic.read(spark), PRODUCT_SCHEMA)


TOPIC_SINK_SQL = (
    f"SELECT * REPLACE ({sql.EMPTY_TEXT_AS_NULL}, {_FINITE_NUMBERS}) FROM products"
)
