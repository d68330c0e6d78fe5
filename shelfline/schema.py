"""The product schema and the table schemas derived from it."""

from pyspark.sql.types import DataType, StructType

# The eight product columns, in CSV column order.
TEXT_COLUMNS = ("product_id", "product_name", "category")
DOUBLE_COLUMNS = ("discounted_price", "actual_price", "discount_percentage", "rating")
NUMBER_COLUMNS = (*DOUBLE_COLUMNS, "rating_count")
PRODUCT_COLUMNS = (*TEXT_COLUMNS, *NUMBER_COLUMNS)

LISTING_COLUMNS = (
    *PRODUCT_COLUMNS,
    "about_product",
    "review_ids",
    "reviewer_ids",
    "review_text",
    "stock_count",
    "weight_kg",
    "product_link",
)

PRODUCT_SCHEMA = (
    "product_id string, product_name string, category string, discounted_price double, "
    "actual_price double, discount_percentage double, rating double, rating_count bigint"
)

TABLE_SCHEMAS = {
    "products": PRODUCT_SCHEMA,
    "product_csv": "file_id bigint, record_no bigint, delivered_at timestamp, csv_text string",
    "source_listings": ", ".join(f"{name} string" for name in LISTING_COLUMNS),
    "catalog_snapshots": f"snapshot_date date, {PRODUCT_SCHEMA}",
    "feed_messages": (
        "partition_id bigint, msg_offset bigint, received_at timestamp, payload binary"
    ),
    "product_events": (
        f"event_id bigint, {PRODUCT_SCHEMA}, sent_at timestamp, received_at timestamp"
    ),
}


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing one unchanged."""
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema
