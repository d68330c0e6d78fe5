"""Ingestion jobs for the archived CSV deliveries, the listings export and the product catalogue."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.messages import (
    TIME_FIELD,
    json_double,
    json_text,
    parse_json_object,
)
from shelfline.ingest import deliveries, listings, products
from shelfline.operators.events import decode
from shelfline.plans import sql
from shelfline.reports.batch_job import read_reports, write_reports
from shelfline.schema import (
    DOUBLE_COLUMNS,
    LISTING_COLUMNS,
    NUMBER_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_SCHEMA,
    TEXT_COLUMNS,
)
from shelfline.sources.csv import (
    profile_column_types,
    read_as_strings,
    write_csv,
    write_csv_file,
)
from shelfline.sources.parquet import store
from shelfline.sources.records import split_records
from shelfline.sources.replay import replay_deliveries, restore_deliveries
from shelfline.sources.tables import read_table, stream_paths
from shelfline.sources.topic import FolderTopic
from shelfline.streaming.deliveries import DeliveryLoader
from shelfline.streaming.publish import Pace, publish_files
from shelfline.workspace import new_folder


def _stage_delivery_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived deliveries as CSV files in a new directory and return its path."""
    return restore_deliveries(read_table(spark, data_dir, "product_csv"))


def _export_table_to_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table as enough CSV files to use every core, and return their new directory."""
    df = read_table(spark, data_dir, table)
    output_dir = new_folder(spark, "export")
    min_files = spark.sparkContext.defaultParallelism
    write_csv(
        df.repartition(min_files) if len(df.inputFiles()) < min_files else df,
        output_dir,
    )
    return output_dir


def _parse_formatted_number_sql(name: str) -> str:
    """Build SQL that parses a number after stripping ``$``, ``%``, commas and spaces."""
    stripped = f"regexp_replace({name}, '[$%, ]', '', 'g')"
    if name in DOUBLE_COLUMNS:
        return sql.cast_if_matches(stripped, r"-?\d+(\.\d+)?", "DOUBLE")
    return sql.cast_if_matches(stripped, r"-?\d+(\.0+)?", "BIGINT")


_REPAIRED_NUMBERS = ", ".join(
    f"{_parse_formatted_number_sql(name)} AS {name}" for name in NUMBER_COLUMNS
)


def batch_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the delivered CSV files, then write the category and top-rated reports."""
    output_dir = new_folder(spark, "reports")
    write_reports(spark, _stage_delivery_files(spark, data_dir), output_dir)
    return read_reports(spark, output_dir)


BATCH_REPORTS_JOB_SQL = f"""
WITH kept AS (SELECT {sql.COLUMNS} FROM {sql.TYPED_RECORDS} WHERE {sql.IS_CLEAN})
SELECT 'top_rated_products' AS report, row_number() OVER (ORDER BY {sql.POPULARITY_ORDER}) AS place, *
FROM kept WHERE {sql.IS_TOP_RATED} QUALIFY place <= 20
UNION ALL BY NAME
SELECT 'sales_by_category' AS report,
    row_number() OVER (ORDER BY count(*) DESC, category) AS place, category, {sql.REPORT_METRICS}
FROM kept GROUP BY category"""


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw product row from CSV files as a JSON message, and read the topic back."""
    feed_dir = new_folder(spark, "feed")
    topic = FolderTopic(feed_dir, "products")
    rate_limit = Pace(
        rows_per_step=read_table(spark, data_dir, "products").count() // 2 + 1
    )
    input_dir = _export_table_to_csv(spark, data_dir, "products")
    publish_files(spark, input_dir, topic, f"{feed_dir}/checkpoint", rate_limit)
    messages_df = decode(topic.read(spark), f"{PRODUCT_SCHEMA}, {TIME_FIELD} string")
    return messages_df.withColumnRenamed(TIME_FIELD, "sent_text")


def publish_export_paced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listings export from one CSV file in five batches, preserving row order."""
    df = read_table(spark, data_dir, "source_listings")
    feed_dir = new_folder(spark, "feed")
    export_path = f"{feed_dir}/export.csv"
    topic = FolderTopic(feed_dir, "listings")
    write_csv_file(df, export_path)
    rate_limit = Pace(rows_per_step=max(math.ceil(df.count() / 5), 1), in_order=True)
    publish_files(
        spark, export_path, topic, f"{feed_dir}/checkpoint", rate_limit, text_columns=()
    )

    message = F.col("message")
    numeric_columns = ("stock_count", "weight_kg")
    fields = (
        (json_double if name in numeric_columns else json_text)(message[name]).alias(
            name
        )
        for name in LISTING_COLUMNS
    )
    return (
        topic.read_in_order(spark, "step")
        .withColumn(
            "message", parse_json_object(F.col("value"), (*LISTING_COLUMNS, TIME_FIELD))
        )
        .select("place", "step", *fields, json_text(message[TIME_FIELD]))
        .toDF("record_no", "step_no", *LISTING_COLUMNS, "sent_text")
    )


def raw_csv_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the listings CSV export, rewrite it losslessly, and read the copy back."""
    output_dir = new_folder(spark, "raw")
    listings.rewrite_export(
        spark, _export_table_to_csv(spark, data_dir, "source_listings"), output_dir
    )
    return read_as_strings(spark, output_dir)


RAW_CSV_REWRITE_SQL = "SELECT nullif(COLUMNS(*), '') FROM source_listings"


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files with the product schema, setting unparsable values to null."""
    input_dir = _stage_delivery_files(spark, data_dir)
    output_dir = new_folder(spark, "landed")
    return deliveries.land_files(
        spark, input_dir, output_dir, f"file_id bigint, {PRODUCT_SCHEMA}"
    )


CSV_SCAN_TYPED_SQL = (
    f"SELECT file_id, {sql.COLUMNS} FROM {sql.TYPED_RECORDS} WHERE csv_text <> ''"
)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, inferred types and row count of the CSV export."""
    return profile_column_types(
        read_as_strings(spark, _export_table_to_csv(spark, data_dir, "source_listings"))
    )


CSV_SCAN_INFERRED_SQL = " UNION ALL ".join(
    f"""
SELECT {column_no} AS column_no, '{name}' AS column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN count(cell) = count({sql.cast_if_matches("cell", sql.INTEGER_PATTERN, "BIGINT")}) THEN 'bigint'
        WHEN count(cell) = count({sql.cast_if_matches("cell", sql.DECIMAL_PATTERN, "DOUBLE")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) AS row_count, count(cell) AS filled_count
FROM (SELECT nullif({name}, '') AS cell FROM source_listings)"""
    for column_no, name in enumerate(LISTING_COLUMNS, start=1)
)


def csv_record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered files into data records, using multiple tasks per large file."""
    records_df = split_records(spark, _stage_delivery_files(spark, data_dir))
    data_df = records_df.filter((F.col("record_no") > 1) & (F.col("csv_text") != ""))
    file_id = F.regexp_extract("file_path", r".*/file_id=(-?\d+)/", 1).cast("bigint")
    return data_df.select(file_id.alias("file_id"), "csv_text")


CSV_RECORD_SPLIT_SQL = f"""
SELECT file_id, csv_text FROM {sql.CSV_RECORDS} WHERE NOT is_header AND csv_text <> ''"""


def csv_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV records, quarantine invalid ones, and return every record's status."""
    records_df = read_table(spark, data_dir, "product_csv")
    return deliveries.load_with_quarantine(
        records_df, new_folder(spark, "validated")
    ).statuses()


CSV_INGEST_QUARANTINE_SQL = f"""
SELECT file_id, record_no,
    CASE WHEN csv_text = '' THEN 'blank'
        WHEN len(cells) < 8 THEN 'short'
        WHEN list_count(cells[4:8]) > list_count([{", ".join(NUMBER_COLUMNS)}]) THEN 'bad_number'
        WHEN category IS NULL THEN 'no_category'
        WHEN discounted_price <= 0 OR rating <= 0 THEN 'not_positive'
        WHEN NOT ({sql.IS_COMPLETE}) THEN 'incomplete'
        ELSE 'accepted' END AS status
FROM {sql.TYPED_RECORDS}"""


def csv_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries into one table by header name, handling schema and number format drift."""
    records_df = read_table(spark, data_dir, "product_csv")
    return deliveries.load_by_header(
        records_df, new_folder(spark, "by-header")
    ).products


CSV_INGEST_BY_HEADER_SQL = f"""
WITH records AS {sql.CSV_RECORDS},
headers AS (
    SELECT file_id, [lower(trim(cell, ' ')) FOR cell IN cells] AS names
    FROM records WHERE is_header),
named AS (
    SELECT file_id, record_no,
        {", ".join(f"cells[list_position(names, '{name}')] AS {name}" for name in PRODUCT_COLUMNS)}
    FROM records JOIN headers USING (file_id) WHERE NOT is_header AND csv_text <> '')
SELECT * REPLACE ({_REPAIRED_NUMBERS}) FROM named"""


def delivery_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the CSV files into a table of current products, in delivery order."""
    input_dirs = replay_deliveries(read_table(spark, data_dir, "product_csv"))
    loader = DeliveryLoader(spark, new_folder(spark, "current-products"))
    return loader.catch_up(stream_paths(spark, input_dir) for input_dir in input_dirs)


DELIVERY_INCREMENTAL_LOAD_SQL = f"""
SELECT {sql.COLUMNS}, file_id, count(*) OVER (PARTITION BY product_id) AS records_seen
FROM {sql.TYPED_RECORDS} WHERE {sql.IS_CLEAN}
QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY delivered_at DESC, file_id DESC, rating_count DESC, {sql.TIE_BREAK_ORDER}) = 1"""


def listing_number_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's formatted prices, percentages and counts into the product schema."""
    listings_df = read_table(spark, data_dir, "source_listings")
    return listings.write_repaired_products(listings_df, new_folder(spark, "repaired"))


LISTING_NUMBER_REPAIR_SQL = f"""
SELECT {", ".join(TEXT_COLUMNS)}, {_REPAIRED_NUMBERS},
    CAST(list_count([nullif(cell, '') FOR cell IN [{", ".join(NUMBER_COLUMNS)}]])
        - list_count([{", ".join(map(_parse_formatted_number_sql, NUMBER_COLUMNS))}]) AS INTEGER) AS unparsed_cells
FROM source_listings"""


def listing_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category report from the export, and count the rows a typed scan would keep."""
    listings_df = read_table(spark, data_dir, "source_listings")
    report_df, _ = listings.write_category_report(
        listings_df, new_folder(spark, "export-report")
    )
    return report_df


LISTING_CATEGORY_REPORT_SQL = f"""
WITH repaired AS (
    SELECT {sql.EMPTY_TEXT_AS_NULL}, {_REPAIRED_NUMBERS},
        NOT regexp_matches(concat({", ".join(NUMBER_COLUMNS)}), '[$%, ]')
            AND NOT contains(rating_count, '.') AS plain
    FROM source_listings)
SELECT category, {sql.REPORT_METRICS}, count(*) FILTER (plain) AS plain_products
FROM repaired WHERE {sql.IS_CLEAN} GROUP BY category"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned product table used by the reports."""
    products_df = read_table(spark, data_dir, "products")
    clean_df, _ = products.write_clean_products(products_df, new_folder(spark, "clean"))
    return clean_df


CLEAN_PRODUCTS_SQL = f"SELECT * FROM products WHERE {sql.IS_CLEAN}"


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by product id, writing the most complete row with copy and version counts."""
    products_df = read_table(spark, data_dir, "products")
    return products.write_deduplicated_products(
        products_df, new_folder(spark, "unique")
    )


DEDUP_PRODUCTS_SQL = f"""
SELECT {sql.COLUMNS}, CAST(sum(n) OVER product AS BIGINT) AS copies,
    count(*) OVER product AS versions
FROM (SELECT *, count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY ALL)
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
    list_count([product_name, category])
        + len([x FOR x IN [{", ".join(NUMBER_COLUMNS)}] IF NOT isnan(x)]) DESC,
    rating_count DESC NULLS LAST, {sql.TIE_BREAK_ORDER}) = 1"""


def parquet_sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as Parquet partitioned by category, and read it back unchanged."""
    products_df = read_table(spark, data_dir, "products")
    return store(products_df, new_folder(spark, "by-category"), partition_by="category")


PARQUET_SINK_PARTITIONED_SQL = "SELECT * FROM products"
