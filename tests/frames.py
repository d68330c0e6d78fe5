"""Helpers for building and inspecting small test DataFrames."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.schema import TABLE_SCHEMAS, to_struct_type
from tests.awkward import START

_DEFAULT_PRODUCT = {
    "product_id": "P1",
    "product_name": "Acme kettle",
    "category": "Home|Kitchen",
    "discounted_price": 10.0,
    "actual_price": 20.0,
    "discount_percentage": 50.0,
    "rating": 4.0,
    "rating_count": 100,
}


def product(product_id: str | None = "P1", **changes) -> tuple:
    """Build a product row from valid defaults, overriding the columns in ``changes``."""
    return tuple({**_DEFAULT_PRODUCT, "product_id": product_id, **changes}.values())


def event(event_id: int, offset_minutes: float, **changes) -> tuple:
    """Build an event row that is sent and received ``offset_minutes`` after ``START``."""
    timestamp = START + timedelta(minutes=offset_minutes)
    return event_id, *product(**changes), timestamp, timestamp


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a key of ``TABLE_SCHEMAS``."""
    struct = to_struct_type(TABLE_SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def rows_of(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, preserving their order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(map(_to_utc, column.to_pylist()) for column in table.columns)))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, treating NaNs as equal."""
    return Counter(map(repr, rows_of(rows) if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
