"""Deduplicate rows by key.

Deduplication uses an aggregate rather than a window, so map-side partial aggregation reduces each
key before the shuffle and a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key
from shelfline.operators.cleaning import clean, filter_clean_finite_rows
from shelfline.schema import PRODUCT_COLUMNS

TIE_BREAK_COLUMNS = tuple(
    name for name in PRODUCT_COLUMNS if name not in ("product_id", "rating_count")
)


def get_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key in ascending ``order``, plus ``aggregates`` over all its rows.

    Columns passed by name in ``order`` are not duplicated in the shuffled data.
    """
    sort_col_names = [col for col in order if isinstance(col, str)]
    sortable_row = F.struct(
        *(
            col if isinstance(col, str) else col.alias(f"_{i}")
            for i, col in enumerate(order)
        ),
        *(
            name
            for name in rows.columns
            if name not in keys and name not in sort_col_names
        ),
    )
    grouped = rows.groupBy(*keys).agg(
        F.min(sortable_row).alias("_first"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    output_cols = (name if name in keys else f"_first.{name}" for name in rows.columns)
    return grouped.select(*output_cols, *aggregates)


def product_dedup_order() -> list[Column | str]:
    """Return the product deduplication order: rating count descending, then the tie-breakers."""
    return [descending_sort_key("rating_count"), *TIE_BREAK_COLUMNS]


def deduplicate_products(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the most ratings per product and ``within`` group. Expects cleaned rows."""
    return get_first_per_key(rows, [*within, "product_id"], product_dedup_order())


def catalogue(products: DataFrame) -> DataFrame:
    """Return one clean, finite-valued row per product, the input to most product-level analyses."""
    return deduplicate_products(filter_clean_finite_rows(products))


def build_rated_catalogue(products: DataFrame) -> DataFrame:
    """Build the :func:`catalogue` of products that have at least one rating."""
    return catalogue(products.filter(F.col("rating_count") > 0))


def get_latest_events(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each product's latest clean event by send time, breaking ties by highest event ID."""
    clean_events = clean(events).select(*PRODUCT_COLUMNS, "sent_at", "event_id")
    order = [
        descending_sort_key(F.unix_micros("sent_at")),
        descending_sort_key("event_id"),
    ]
    return get_first_per_key(clean_events, ["product_id"], order, **aggregates)
