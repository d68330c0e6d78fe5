"""Test the named queries on small inputs against hand-computed results."""

import math
from datetime import timedelta

import pytest

from shelfline.plans import history, quality, reports
from tests.awkward import START, write_tables
from tests.frames import to_multiset, event, product, rows_of

MINUTES_PER_DAY = 24 * 60
WEEKS = [START.date() + timedelta(weeks=week) for week in range(4)]


@pytest.fixture
def check(spark, tmp_path):
    def normalize_rows(rows):
        return to_multiset(
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        )

    def assert_query_result(query, expected, **tables):
        assert normalize_rows(
            rows_of(query(spark, write_tables(tmp_path, tables)))
        ) == normalize_rows(expected)

    return assert_query_result


def make_snapshot_row(week, *product_args, **overrides):
    return WEEKS[week], *product(*product_args, **overrides)


def test_category_tree_rollup(check):
    products = [product(category="a|b")] * 2 + [
        product("P2", category="a", discounted_price=40.0)
    ]
    overall_metrics = (3, 20.0, 4.0, 300, 2)
    expected = [
        (0, None, *overall_metrics),
        (1, "a", *overall_metrics),
        (2, "a|b", 2, 10.0, 4.0, 200, 1),
    ]
    check(reports.category_tree_rollup, expected, products=products)


def test_dashboard_cube(check):
    products = [
        product(discount_percentage=120.0),
        product(discount_percentage=95.0, rating=7.0),
    ]
    metrics_by_rating = {
        4: (1, 10.0, 4.0, 100),
        5: (1, 10.0, 7.0, 100),
        None: (2, 10.0, 5.5, 200),
    }
    expected = [
        (department, discount, rating, *metrics, 1)
        for department in ("Home", None)
        for discount in (90, None)
        for rating, metrics in metrics_by_rating.items()
    ]
    check(reports.dashboard_cube, expected, products=products)


def test_brand_share(check):
    names = [" ÄCME pot", "äcme", "Äcme pan", "Bolt lid", " "]
    products = [product(f"P{i}", product_name=name) for i, name in enumerate(names)]
    expected = [("äcme", 3, 300, 0.75, 0.625), ("bolt", 1, 100, 0.25, 0.625)]
    check(
        reports.brand_share,
        [("Home|Kitchen", *row) for row in expected],
        products=products,
    )


def test_weighted_rating_leaders(check):
    rows = [("P2", 4.5, 4000), ("P1", 5.0, 250), ("P3", 2.5, 1000)]
    products = [
        product(product_id, rating=rating, rating_count=count)
        for product_id, rating, count in rows
    ]
    scores = [4.4, 4.2, 3.25]
    expected = [("Home", i + 1, *rows[i], 4.0, score) for i, score in enumerate(scores)]
    check(reports.weighted_rating_leaders, expected, products=products)


def test_discount_rating_correlation(check):
    products = [
        product(discount_percentage=discount, rating=rating, rating_count=count)
        for discount, rating, count in [(10.0, 1.0, 9), (20.0, 3.0, 5), (30.0, 2.0, 5)]
    ]
    expected = [
        ("Home|Kitchen", 3, 0.5, 0.05, -math.sqrt(3) / 2),
        ("x", 1, None, None, None),
    ]
    products.append(product(category="x"))
    check(reports.discount_rating_correlation, expected, products=products)


def test_stratified_product_sample(check):
    # Of the product IDs a to k, d and j have the lowest hash digests: 18ac… and 189f….
    products = [*map(product, "abcdefghijkk"), product("z", category="x")]
    expected = [(*product("d"), 5.5), (*product("j"), 5.5), (*products[-1], 1.0)]
    check(reports.stratified_product_sample, expected, products=products)


def test_cleaning_loss_by_category(check):
    products = [
        product(),
        product(category=None, rating=0.0),
        product(rating=None, product_name=None),
        product(rating=math.nan),
        product(None),
    ]
    expected = [(None, 1, 1, 0, 0, 0), ("Home|Kitchen", 4, 0, 1, 2, 1)]
    check(quality.cleaning_loss_by_category, expected, products=products)


def test_column_profile(check):
    rows = [
        make_snapshot_row(0),
        make_snapshot_row(0, None, product_name=" ", rating=math.inf, rating_count=7),
    ]
    profiles = [
        ("product_id", 2, 1, 0, 1, 2.0, 2.0),
        ("product_name", 2, 0, 1, 1, 11.0, 11.0),
        ("category", 2, 0, 0, 1, 12.0, 12.0),
        ("discounted_price", 2, 0, 0, 1, 10.0, 10.0),
        ("actual_price", 2, 0, 0, 1, 20.0, 20.0),
        ("discount_percentage", 2, 0, 0, 1, 50.0, 50.0),
        ("rating", 2, 0, 1, 1, 4.0, 4.0),
        ("rating_count", 2, 0, 0, 2, 7.0, 100.0),
    ]
    check(
        quality.column_profile,
        [(WEEKS[0], *row) for row in profiles],
        catalog_snapshots=rows,
    )


def test_feed_offset_audit(check):
    def get_arrival_time(offset):
        return START + timedelta(seconds=offset)

    partition_offsets = [(0, 5), (0, 6), (0, 6), (0, 10), (1, 7)]
    messages = [
        (partition, offset, get_arrival_time(offset), None)
        for partition, offset in partition_offsets
    ]
    expected = [
        (0, 5, 6, 1, None, get_arrival_time(6)),
        (0, 10, 10, 0, 3, get_arrival_time(10)),
        (1, 7, 7, 0, None, get_arrival_time(7)),
    ]
    check(quality.feed_offset_audit, expected, feed_messages=messages)


def test_category_label_variants(check):
    labels = ["Café|Mug", "Café|Mug", "cafe || mug", "Café|Jug"]
    products = [product(category=label) for label in labels]
    check(
        quality.category_label_variants,
        [("cafe || mug", 1, "Café|Mug", 2)],
        products=products,
    )


def test_feed_schema_drift(check):
    # Synthetic payloads; the last one is intentionally truncated.
    payloads = [
        b'{"a": "}", "\\u0061": 12.0}',
        b'{"a":1e3,"b":[{"a":1}]}',
        b'{"a":NaN}',
        b'{"c":1',
    ]
    arrival_times = [START, *[START + timedelta(weeks=1)] * 3]
    messages = [
        (0, offset, *row) for offset, row in enumerate(zip(arrival_times, payloads))
    ]
    first_week, second_week = WEEKS[:2]
    expected = [
        (first_week, "a", "decimal", 1, 1.0, first_week),
        (first_week, "b", "absent", 1, 1.0, first_week),
        (second_week, "a", "decimal", 1, 0.5, first_week),
        (second_week, "a", "non_finite", 1, 0.5, second_week),
        (second_week, "b", "array", 1, 0.5, second_week),
        (second_week, "b", "absent", 1, 0.5, first_week),
    ]
    check(quality.feed_schema_drift, expected, feed_messages=messages + messages[1:2])


def test_top_rated_churn(check):
    rating_counts = [
        (0, "A", 50_000),
        (0, "B", 40_000),
        (1, "B", 60_000),
        (1, "C", 70_000),
        (1, "A", 9),
    ]
    rows = [
        make_snapshot_row(week, product_id, rating=4.8, rating_count=count)
        for week, product_id, count in rating_counts
    ]
    expected = [
        (WEEKS[0], "A", 1, None, "entered"),
        (WEEKS[0], "B", 2, None, "entered"),
        (WEEKS[1], "C", 1, None, "entered"),
        (WEEKS[1], "B", 2, 2, "stayed"),
        (WEEKS[1], "A", None, 1, "left"),
    ]
    check(history.top_rated_churn, expected, catalog_snapshots=rows)


def test_rating_count_movers(check):
    rating_counts = [
        (0, "A", 0),
        (2, "A", 28),
        (0, "B", 50),
        (1, "B", 40),
        (2, "B", 61),
    ]
    rows = [
        make_snapshot_row(week, product_id, rating_count=count)
        for week, product_id, count in rating_counts
    ]
    expected = [
        (WEEKS[2], "Home|Kitchen", *row)
        for row in [(1, "B", 21, 3.0), (2, "A", 28, 2.0)]
    ]
    check(history.rating_count_movers, expected, catalog_snapshots=rows)


def test_department_price_sensitivity(check):
    # Halving the price quadruples the number of new ratings, giving an elasticity of -2.
    weekly_observations = enumerate([(10.0, 0), (5.0, 7), (5.0, 35)])
    rows = [
        make_snapshot_row(week, discounted_price=price, rating_count=count)
        for week, (price, count) in weekly_observations
    ]
    rows += [
        make_snapshot_row(week, "steady", rating_count=week**2) for week in range(3)
    ]
    check(
        history.department_price_sensitivity,
        [("Home", 1, 2, -2.0)],
        catalog_snapshots=rows,
    )


def test_daily_price_bars(check):
    prices = enumerate([(12, 10.0), (18, 20.0), (24 + 6, 4.0)])
    events = [
        event(event_id, 60 * hour, discounted_price=price)
        for event_id, (hour, price) in prices
    ]
    expected = [
        ("P1", START.date(), 2, 10.0, 20.0, 10.0, 20.0, 15.0),
        ("P1", START.date() + timedelta(days=1), 1, 4.0, 4.0, 4.0, 4.0, 8.0),
    ]
    check(history.daily_price_bars, expected, product_events=events + events[:1])


def test_snapshot_feed_reconcile(check):
    events = [
        event(1, 1),
        event(2, 14 * MINUTES_PER_DAY),
        event(3, 14 * MINUTES_PER_DAY, discounted_price=9.0),
    ]
    expected = [
        (WEEKS[0], "P1", 10.0, None, None, "no_event"),
        (WEEKS[1], "P1", 10.0, 10.0, events[0][-1], "same"),
        (WEEKS[2], "P1", 10.0, 9.0, events[2][-1], "differs"),
    ]
    tables = dict(
        catalog_snapshots=[
            make_snapshot_row(0),
            make_snapshot_row(1),
            make_snapshot_row(2),
        ],
        product_events=events,
    )
    check(history.snapshot_feed_reconcile, expected, **tables)


def test_snapshot_gap_fill(check):
    null_name_row = make_snapshot_row(0, product_name=None)
    rows = [
        null_name_row,
        make_snapshot_row(2, rating=0.0),
        make_snapshot_row(2, rating=None, category=None),
        make_snapshot_row(1, None),
    ]
    expected = [
        (*null_name_row, True, 0),
        (WEEKS[1], *null_name_row[1:], False, 6),
        (*make_snapshot_row(2), True, 1),
    ]
    check(
        history.snapshot_gap_fill,
        expected,
        catalog_snapshots=[*rows, make_snapshot_row(3, None)],
    )
