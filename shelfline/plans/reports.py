"""Reports on the ``products`` table, and approximate aggregations over the event feed."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.cleaning import clean
from shelfline.operators.unique import deduplicate_products
from shelfline.plans import sql
from shelfline.reports import (
    categories,
    correlation,
    estimates,
    leaders,
    popularity,
    prices,
)
from shelfline.reports.sampling import stratified_sample
from shelfline.sources.parquet import store
from shelfline.sources.tables import read_table
from shelfline.workspace import new_folder


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by descending product count, with mean price, mean rating and total ratings."""
    report_df = categories.build_category_report(
        clean(read_table(spark, data_dir, "products"))
    )
    return categories.rank_categories(report_df).orderBy("place")


CATEGORY_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, category) AS place, category, {sql.REPORT_METRICS}
FROM products WHERE {sql.IS_CLEAN} GROUP BY category"""


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows by rating count among those rated above 4.5 with over 35,000 ratings."""
    return leaders.get_top_rated(clean(read_table(spark, data_dir, "products")))


TOP_RATED_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.POPULARITY_ORDER}) AS place, {sql.COLUMNS}
FROM products WHERE {sql.IS_CLEAN} AND {sql.IS_TOP_RATED} QUALIFY place <= 20"""


def top_rated_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated products per category, deduplicated by product id."""
    deduplicated_df = deduplicate_products(
        clean(read_table(spark, data_dir, "products"))
    )
    return leaders.get_top_rated_per_group(deduplicated_df, ["category"])


TOP_RATED_PER_CATEGORY_SQL = f"""
SELECT row_number() OVER (PARTITION BY category ORDER BY rating_count DESC, product_id) AS place, *
FROM {sql.CLEAN_CATALOGUE} WHERE {sql.IS_TOP_RATED} QUALIFY place <= 20"""


def weighted_rating_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products per department by Bayesian average rating.

    Ratings based on small samples are shrunk towards the category mean.
    """
    return leaders.get_top_by_weighted_rating(read_table(spark, data_dir, "products"))


WEIGHTED_RATING_LEADERS_SQL = f"""
WITH scored AS (
    SELECT *, {sql.DEPARTMENT} AS department,
        avg(rating) OVER (PARTITION BY category) AS category_rating,
        (rating_count * rating + 1000 * category_rating) / (rating_count + 1000) AS score
    FROM {sql.RATED_CATALOGUE})
SELECT department,
    row_number() OVER (PARTITION BY department ORDER BY round(score, 9) DESC, product_id) AS place,
    product_id, rating, rating_count, category_rating, score
FROM scored QUALIFY place <= 20"""


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the category report to every level of the category hierarchy, with a grand total."""
    return categories.build_category_tree_report(
        read_table(spark, data_dir, "products")
    )


CATEGORY_TREE_ROLLUP_SQL = f"""
WITH paths AS (SELECT *, string_split(category, '|') AS levels FROM products WHERE {sql.IS_CLEAN})
SELECT CAST(depth AS INTEGER) AS depth,
    if(depth > 0, array_to_string(levels[1:depth], '|'), NULL) AS category_path,
    {sql.REPORT_METRICS}, count(DISTINCT product_id) AS distinct_products
FROM (SELECT *, unnest(range(len(levels) + 1)) AS depth FROM paths) GROUP BY 1, 2"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of dashboard metrics by department, discount band and rating band."""
    cube_df = categories.build_dashboard_cube(read_table(spark, data_dir, "products"))
    return store(cube_df, new_folder(spark, "dashboard"))


DASHBOARD_CUBE_SQL = f"""
WITH banded AS (
    SELECT *, {sql.DEPARTMENT} AS department,
        CAST(least(greatest(floor(discount_percentage / 10), 0), 9) * 10 AS INT) AS discount_band,
        CAST(least(floor(rating), 5) AS INT) AS rating_band
    FROM products WHERE {sql.IS_CLEAN_AND_FINITE})
SELECT department, discount_band, rating_band, {sql.REPORT_METRICS},
    count(DISTINCT product_id) AS distinct_products
FROM banded GROUP BY CUBE (department, discount_band, rating_band) HAVING count(*) > 0"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per category using the IQR, such as cents entered as whole units."""
    return prices.find_price_outliers(read_table(spark, data_dir, "products"))


PRICE_OUTLIERS_SQL = f"""
WITH kept AS {sql.CATALOGUE},
quartiles AS (
    SELECT category,
        list_sort(list(discounted_price))[(count(*) + 3) // 4] AS lower_quartile,
        list_sort(list(discounted_price))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM kept GROUP BY category),
compared AS (
    SELECT *, {sql.to_decimal("discounted_price")} AS price,
        {sql.to_decimal("lower_quartile")} AS low, {sql.to_decimal("upper_quartile")} AS high
    FROM kept JOIN quartiles USING (category))
SELECT product_id, category, discounted_price, lower_quartile, upper_quartile,
    if(price < low, 'low', 'high') AS side
FROM compared WHERE price < low - 3 * (high - low) OR price > high + 3 * (high - low)"""


def best_value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's Pareto frontier over price, rating and rating count."""
    return prices.find_pareto_frontier(read_table(spark, data_dir, "products"))


BEST_VALUE_FRONTIER_SQL = f"""
WITH kept AS {sql.CATALOGUE}
SELECT product_id, category, discounted_price, rating, rating_count FROM kept a
WHERE NOT EXISTS (
    SELECT 1 FROM kept b
    WHERE b.category = a.category AND b.discounted_price <= a.discounted_price
        AND b.rating >= a.rating AND b.rating_count >= a.rating_count
        AND (b.discounted_price < a.discounted_price OR b.rating > a.rating
            OR b.rating_count > a.rating_count))"""


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find a higher-rated one in the same category that is up to 20% cheaper."""
    return prices.find_cheaper_alternatives(read_table(spark, data_dir, "products"))


CHEAPER_ALTERNATIVES_SQL = f"""
WITH kept AS (SELECT *, {sql.to_decimal("discounted_price")} AS price FROM {sql.CATALOGUE})
SELECT a.product_id, a.discounted_price, a.rating, b.product_id AS alternative_id,
    b.discounted_price AS alternative_price, b.rating AS alternative_rating
FROM kept a LEFT JOIN kept b ON b.category = a.category AND b.rating > a.rating
    AND b.price < a.price AND 5 * b.price >= 4 * a.price
QUALIFY row_number() OVER (
    PARTITION BY a.product_id ORDER BY b.rating DESC, b.price, b.product_id) = 1"""


def discount_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of discount with rating and with rating count, per category."""
    return correlation.compute_discount_correlations(
        read_table(spark, data_dir, "products")
    )


DISCOUNT_RATING_CORRELATION_SQL = f"""
WITH ranked AS (
    SELECT category, discount_percentage AS discount, rating,
        (rank() OVER by_discount + count(*) OVER by_discount) / 2 AS discount_rank,
        (rank() OVER by_count + count(*) OVER by_count) / 2 AS count_rank
    FROM products WHERE {sql.IS_CLEAN_AND_FINITE}
    WINDOW by_discount AS (PARTITION BY category ORDER BY discount_percentage),
        by_count AS (PARTITION BY category ORDER BY rating_count)),
figures AS (
    SELECT category, count(*) AS row_count, count(DISTINCT discount) > 1 AS varies,
        if(varies AND count(DISTINCT rating) > 1, corr(rating, discount), NULL) AS pearson,
        if(varies, regr_slope(rating, discount), NULL) AS slope,
        if(varies AND count(DISTINCT count_rank) > 1, corr(count_rank, discount_rank), NULL) AS rho
    FROM ranked GROUP BY category)
SELECT category, row_count, if(abs(pearson) <= 1e-9, 0, pearson) AS rating_corr,
    if(abs(slope) <= 1e-9, 0, slope) AS rating_slope,
    if(abs(rho) <= 1e-9, 0, rho) AS popularity_corr
FROM figures"""


def popularity_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by rating count and assign ABC classes by cumulative share of ratings."""
    return popularity.assign_abc_classes(read_table(spark, data_dir, "products"))


POPULARITY_ABC_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(rating_count) OVER ranking AS reached,
        sum(rating_count) OVER () AS total
    FROM {sql.RATED_CATALOGUE} WINDOW ranking AS (ORDER BY rating_count DESC, product_id))
SELECT product_id, place, rating_count, reached / total AS running_share,
    CASE WHEN 100 * (reached - rating_count) < 80 * total THEN 'A'
        WHEN 100 * (reached - rating_count) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of ratings and the brand concentration (HHI) per category."""
    return popularity.compute_brand_shares(read_table(spark, data_dir, "products"))


BRAND_SHARE_SQL = f"""
WITH brands AS (
    SELECT category, lower(split_part(trim(product_name, ' '), ' ', 1)) AS brand,
        count(*) AS product_count, CAST(sum(rating_count) AS BIGINT) AS total_rating_count
    FROM {sql.RATED_CATALOGUE} WHERE brand <> '' GROUP BY ALL),
shares AS (
    SELECT *,
        total_rating_count / sum(total_rating_count) OVER (PARTITION BY category) AS rating_share
    FROM brands)
SELECT *, sum(rating_share ** 2) OVER (PARTITION BY category) AS concentration FROM shares"""


def stratified_product_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of products, stratified by category, with sample weights."""
    return stratified_sample(read_table(spark, data_dir, "products"))


STRATIFIED_PRODUCT_SAMPLE_SQL = f"""
WITH drawn AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS n,
        row_number() OVER (PARTITION BY category ORDER BY sha256(product_id)) AS draw
    FROM {sql.CLEAN_CATALOGUE})
SELECT {sql.COLUMNS}, n / ceil(n / 10) AS sample_weight FROM drawn WHERE draw <= ceil(n / 10)"""


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct product count per department and week from daily sketches."""
    sketches_df = estimates.build_daily_product_sketches(
        read_table(spark, data_dir, "product_events")
    )
    return estimates.estimate_distinct_products(
        store(sketches_df, new_folder(spark, "sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate discounted price quantiles per category over the whole feed."""
    return estimates.estimate_price_quantiles(
        read_table(spark, data_dir, "product_events")
    )
