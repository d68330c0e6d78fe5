"""Tests that extreme values do not cause job failures or excessive computation."""

import sys
from datetime import date, timedelta

from shelfline.history.trends import price_index
from shelfline.quality.feed import find_outages
from shelfline.quality.products import count_rule_violations
from shelfline.reports.popularity import assign_abc_classes
from shelfline.reports.prices import find_cheaper_alternatives, find_price_outliers
from tests.awkward import START
from tests.frames import event, create_df, product, rows_of


def create_products_with_prices(spark, **prices):
    """Create a products DataFrame with the given prices and ratings decreasing by 0.1 per row."""
    rows = [
        product(product_id, discounted_price=price, rating=5 - i / 10)
        for i, (product_id, price) in enumerate(prices.items())
    ]
    return create_df(spark, "products", rows)


def test_far_future_arrival_produces_single_outage(spark):
    future_event = (*event(2, 5)[:-1], START + timedelta(days=2_000_000))
    outages_df = find_outages(
        create_df(spark, "product_events", [event(1, 0), future_event, future_event])
    )
    assert rows_of(outages_df, "quiet_from", "held_up_events") == [(START, 1)]


def test_price_index_handles_min_and_max_snapshot_dates(spark):
    snapshots_df = create_df(
        spark, "catalog_snapshots", [(date.min, *product()), (date.max, *product())]
    )
    match_counts = rows_of(
        price_index(snapshots_df), "snapshot_date", "matched_products"
    )
    assert sorted(match_counts) == [(date.min, 0), (date.max, 1)]


def test_finds_cheaper_alternatives_at_extreme_double_values(spark):
    products_df = create_products_with_prices(
        spark, a=5e-324, b=9e-20, c=1e-19, d=1.7e308, e=sys.float_info.max
    )
    alternatives = dict(
        rows_of(find_cheaper_alternatives(products_df), "product_id", "alternative_id")
    )
    assert alternatives == {"a": None, "b": None, "c": "b", "d": None, "e": "d"}


def test_flags_price_that_overflows_decimal(spark):
    products_df = create_products_with_prices(spark, a=10.0, b=10.0, c=10.0, d=1e300)
    assert rows_of(find_price_outliers(products_df), "product_id", "side") == [
        ("d", "high")
    ]
    assert sorted(rows_of(count_rule_violations(products_df))) == [
        ("d", "discount_mismatch", 1),
        ("d", "price_above_list", 1),
    ]


def test_assigns_abc_classes_when_total_overflows_int64(spark):
    products_df = create_df(
        spark,
        "products",
        [product(product_id, rating_count=2**63 - 1) for product_id in "abcde"],
    )
    assert sorted(rows_of(assign_abc_classes(products_df), "abc_class")) == [
        *zip("AAAAB")
    ]
