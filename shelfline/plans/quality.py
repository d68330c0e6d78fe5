"""Data quality checks for the catalogue, its snapshots, the CSV deliveries and the topic."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import sql
from shelfline.quality.deliveries import audit_deliveries
from shelfline.quality.drift import profile_field_types
from shelfline.quality.feed import find_contiguous_offset_ranges, find_outages
from shelfline.quality.labels import find_label_variants
from shelfline.quality.products import (
    count_dropped_rows,
    count_rule_violations,
    profile_columns,
)
from shelfline.quality.relisted import build_article_report, match_listings
from shelfline.schema import PRODUCT_COLUMNS, TEXT_COLUMNS
from shelfline.sources.tables import read_table


def cleaning_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule, per category."""
    return count_dropped_rows(read_table(spark, data_dir, "products"))


CLEANING_LOSS_BY_CATEGORY_SQL = f"""
WITH judged AS (
    SELECT category, CASE WHEN category IS NULL THEN 1 WHEN ({sql.IS_POSITIVE}) IS NOT TRUE THEN 2
        WHEN NOT ({sql.IS_COMPLETE}) THEN 3 END AS failed
    FROM products)
SELECT category, count(*) AS input_rows, count(*) FILTER (failed = 1) AS lost_no_category,
    count(*) FILTER (failed = 2) AS lost_not_positive,
    count(*) FILTER (failed = 3) AS lost_incomplete, count(*) FILTER (failed IS NULL) AS kept_rows
FROM judged GROUP BY category"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rule violations for products that pass cleaning and reach the reports."""
    return count_rule_violations(read_table(spark, data_dir, "products"))


RULE_VIOLATIONS_SQL = f"""
WITH findings AS (
    SELECT product_id, 'infinite_value' AS rule_name
    FROM products WHERE {sql.IS_CLEAN} AND NOT ({sql.IS_FINITE})
    UNION ALL
    SELECT product_id, unnest([
        if(rating > 5, 'rating_above_5', NULL),
        if(rating_count < 0, 'negative_count', NULL),
        if(discounted_price > actual_price, 'price_above_list', NULL),
        if(discount_percentage NOT BETWEEN 0 AND 100, 'discount_out_of_range', NULL),
        if(actual_price > 0 AND 100 * {sql.to_decimal("discounted_price")} NOT BETWEEN
            (99 - {sql.to_decimal("discount_percentage")}) * {sql.to_decimal("actual_price")} AND
            (101 - {sql.to_decimal("discount_percentage")}) * {sql.to_decimal("actual_price")},
            'discount_mismatch', NULL)])
    FROM products WHERE {sql.IS_CLEAN_AND_FINITE})
SELECT *, count(*) AS row_count FROM findings WHERE rule_name IS NOT NULL GROUP BY ALL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every product column per snapshot, to help detect corrupt snapshots."""
    return profile_columns(read_table(spark, data_dir, "catalog_snapshots"))


def _profile_sql(name: str) -> str:
    is_text = name in TEXT_COLUMNS
    is_valid = f"trim({name}, ' ') <> ''" if is_text else f"isfinite({name})"
    measure = f"CAST({f'length({name})' if is_text else name} AS DOUBLE)"
    return f"""
SELECT snapshot_date, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(*) FILTER (NOT {is_valid}) AS unusable_count,
    count(DISTINCT {name}) FILTER ({is_valid}) AS distinct_count,
    min({measure}) FILTER ({is_valid}) AS min_value, max({measure}) FILTER ({is_valid}) AS max_value
FROM catalog_snapshots GROUP BY snapshot_date"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, PRODUCT_COLUMNS))


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's header status and clean record count, and flag duplicates."""
    return audit_deliveries(read_table(spark, data_dir, "product_csv"))


CSV_DELIVERY_AUDIT_SQL = f"""
WITH headers AS (
    SELECT file_id, [lower(trim(coalesce(cell, ''), ' ')) FOR cell IN cells] AS names,
        {list(PRODUCT_COLUMNS)} AS expected
    FROM {sql.CSV_RECORDS} WHERE is_header),
yields AS (
    SELECT file_id, count(*) AS records, count(*) FILTER ({sql.IS_CLEAN}) AS kept
    FROM {sql.TYPED_RECORDS} WHERE csv_text <> '' GROUP BY file_id),
contents AS (SELECT file_id, list(csv_text ORDER BY record_no) AS texts FROM product_csv GROUP BY 1)
SELECT file_id,
    CASE WHEN names = expected THEN 'ok' WHEN names[1:8] = expected THEN 'extra'
        WHEN list_has_all(names, expected) THEN 'reordered' ELSE 'missing' END AS header_status,
    coalesce(records, 0) AS data_records, coalesce(kept, 0) AS kept_records,
    min(file_id) OVER (PARTITION BY texts) AS same_as_file
FROM headers JOIN contents USING (file_id) LEFT JOIN yields USING (file_id)"""


def feed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing and redelivered messages from the consumed topic's offsets."""
    return find_contiguous_offset_ranges(read_table(spark, data_dir, "feed_messages"))


FEED_OFFSET_AUDIT_SQL = """
WITH numbered AS (
    SELECT *, msg_offset - dense_rank() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS run
    FROM feed_messages)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) - count(DISTINCT msg_offset) AS redeliveries,
    min(msg_offset) - 1 - lag(max(msg_offset)) OVER (PARTITION BY partition_id ORDER BY run)
        AS missing_before,
    max(received_at) AS last_received_at
FROM numbered GROUP BY partition_id, run"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour between received events, and count the events each one delayed."""
    return find_outages(read_table(spark, data_dir, "product_events"))


FEED_OUTAGES_SQL = """
WITH spans AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS quiet_from, received_at AS resumed_at,
        (epoch_us(resumed_at) - epoch_us(quiet_from)) / 1e6 AS quiet_seconds
    FROM product_events QUALIFY quiet_seconds > 3600)
SELECT spans.*, count(DISTINCT event_id) AS held_up_events
FROM spans LEFT JOIN product_events ON quiet_from < sent_at AND sent_at < resumed_at GROUP BY ALL"""


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of each category to its most frequent spelling."""
    return find_label_variants(read_table(spark, data_dir, "products"))


CATEGORY_LABEL_VARIANTS_SQL = """
WITH labels AS (
    SELECT category, count(*) AS row_count,
        [trim(part, ' ') FOR part IN string_split(lower(strip_accents(category)), '|')
            IF trim(part, ' ') <> ''] AS levels
    FROM products WHERE category IS NOT NULL GROUP BY category)
SELECT category, row_count, first(category) OVER spellings AS usual_category,
    first(row_count) OVER spellings AS usual_row_count
FROM labels WINDOW spellings AS (PARTITION BY levels ORDER BY row_count DESC, category)
QUALIFY category <> usual_category"""


def match_relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products relisted under a new id and a similar name."""
    return match_listings(read_table(spark, data_dir, "products"))


def article_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category report after deduplicating repeated ids and relisted products."""
    return build_article_report(match_relisted_products(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of the topic's messages per day to detect schema drift."""
    return profile_field_types(read_table(spark, data_dir, "feed_messages"))
