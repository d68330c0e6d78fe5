"""Tests for history tables under reruns, interruptions, duplicates and late-arriving data."""

from datetime import date, timedelta
from random import Random
from unittest.mock import patch

import pytest

from shelfline.cli import main
from shelfline.history import backfill
from shelfline.history.change_feed import CHANGE_SCHEMA, publish_changes
from shelfline.history.current import CurrentCatalogue
from shelfline.history.price_history import PriceHistory
from shelfline.history.progress import DateCheckpoint
from shelfline.operators.events import decode
from shelfline.plans.history import CATALOG_UPSERT_SQL, PRICE_HISTORY_INTERVALS_SQL
from shelfline.sources.tables import read_table
from shelfline.sources.topic import FolderTopic
from shelfline.sources.versioned import VersionedTable
from tests.awkward import START
from tests.comparison import assert_matches_sql
from tests.frames import to_multiset, event, create_df, product, rows_of

DAYS = [date(2025, 3, day) for day in (3, 10, 17)]


def downloads(spark, *prices):
    rows = [(day, *product(discounted_price=price)) for day, price in zip(DAYS, prices)]
    return create_df(spark, "catalog_snapshots", rows)


def read_stored_prices(spark, history_dir):
    history_df = backfill.read_history(spark, str(history_dir))
    return dict(rows_of(history_df, "snapshot_date", "avg_discounted_price"))


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    backfill.backfill_reports(downloads(spark, 1.0, 1.0, 1.0), str(tmp_path))
    backfill.backfill_reports(
        downloads(spark, 2.0, 2.0, 0.0), str(tmp_path), first=DAYS[1]
    )
    assert read_stored_prices(spark, tmp_path) == {DAYS[0]: 1.0, DAYS[1]: 2.0}


def test_interrupted_backfill_rerun_resumes_pending_dates(spark, tmp_path):
    backfill.backfill_reports(downloads(spark, 1.0, 1.0, 1.0), str(tmp_path))
    updated_df = downloads(spark, 2.0, 2.0, 2.0)
    with patch.object(backfill.log, "info", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            backfill.backfill_reports(updated_df, str(tmp_path), dates_per_step=1)
    assert backfill.backfill_reports(updated_df, str(tmp_path), resume=True) == DAYS[1:]
    assert read_stored_prices(spark, tmp_path) == dict.fromkeys(DAYS, 2.0)


def test_change_feed_publishes_each_date_exactly_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "changes")
    checkpoint = str(tmp_path / "progress")
    assert publish_changes(downloads(spark, 1.0, 2.0), topic, checkpoint) == DAYS[1:2]
    initial_messages = to_multiset(topic.read(spark))
    snapshots_df = downloads(spark, 1.0, 2.0, 0.0)
    with patch.object(DateCheckpoint, "mark", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            publish_changes(snapshots_df, topic, checkpoint)
    assert publish_changes(snapshots_df, topic, checkpoint) == DAYS[2:]
    assert publish_changes(snapshots_df, topic, checkpoint) == []

    assert initial_messages <= to_multiset(topic.read(spark))
    assert sorted(rows_of(decode(topic.read(spark), CHANGE_SCHEMA))) == [
        (DAYS[1], "P1", "changed", "discounted_price", 1.0, 2.0),
        (DAYS[2], "P1", "removed", None, 2.0, None),
    ]


def test_cli_runs_backfill_and_change_feed(spark, tmp_path):
    source = str(tmp_path / "downloads")
    topic = FolderTopic(str(tmp_path), "t")
    downloads(spark, 1.0, 1.0, 3.0).write.parquet(source)
    main(["backfill", source, str(tmp_path / "history"), "--last", "2025-03-09"])
    main(
        [
            "changes",
            source,
            "t",
            "--topic-folder",
            topic.root,
            "--checkpoint",
            f"{source}-sent",
        ]
    )
    assert read_stored_prices(spark, tmp_path / "history") == {DAYS[0]: 1.0}
    assert topic.read(spark).count() == 1


def shuffled_batches(spark, tables_dir):
    """Return the events as three randomly ordered batches, followed by a replay of the first."""
    rows = rows_of(read_table(spark, tables_dir, "product_events"))
    Random(5).shuffle(rows)
    return [
        create_df(spark, "product_events", rows[start::3]) for start in (0, 1, 2, 0)
    ]


@pytest.mark.usefixtures("tiny_parts")
def test_catalogue_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_tables
):
    catalogue = CurrentCatalogue(spark, str(tmp_path))
    initial_state = catalogue.load(read_table(spark, awkward_tables, "products"))
    for batch_df in shuffled_batches(spark, awkward_tables):
        applied_df = catalogue.merge(batch_df)
    assert applied_df.isEmpty()
    assert_matches_sql(
        catalogue.compared_with(initial_state), CATALOG_UPSERT_SQL, awkward_tables
    )


@pytest.mark.usefixtures("tiny_parts")
def test_price_history_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_tables
):
    history = PriceHistory(spark, str(tmp_path))
    for batch_df in shuffled_batches(spark, awkward_tables):
        history.merge(batch_df)
    assert_matches_sql(history.read(), PRICE_HISTORY_INTERVALS_SQL, awkward_tables)


def test_late_events_split_and_merge_intervals_despite_interrupted_upsert(
    spark, tmp_path
):
    history = PriceHistory(spark, str(tmp_path))
    original_upsert = VersionedTable.upsert

    def merge(*events):
        history.merge(create_df(spark, "product_events", events))
        return sorted(rows_of(history.read().drop("product_id")))

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    assert merge(event(1, 0), event(2, 20)) == [(1, 10.0, START, None, 2)]
    with patch.object(VersionedTable, "upsert", upsert_then_fail), pytest.raises(
        InterruptedError
    ):
        merge(event(3, 10, discounted_price=7.0))
    minute_10 = START + timedelta(minutes=10)
    minute_20 = START + timedelta(minutes=20)
    assert merge(event(3, 10, discounted_price=7.0)) == [
        (1, 10.0, START, minute_10, 1),
        (2, 7.0, minute_10, minute_20, 1),
        (3, 10.0, minute_20, None, 1),
    ]
    assert merge(event(4, 10)) == [(1, 10.0, START, None, 3)]


def test_price_history_merge_avoids_redundant_shuffles(
    spark, tmp_path, configure, stored_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    history = PriceHistory(spark, str(tmp_path))
    history.merge(create_df(spark, "product_events", [event(1, 0), event(2, 20)]))
    stored_plans.clear()
    history.merge(
        create_df(spark, "product_events", [event(3, 10, discounted_price=7.0)])
    )

    (aggregate_plan,) = (plan for plan in stored_plans if "partial_max_by" in plan)
    assert "SortMergeJoin" in aggregate_plan and aggregate_plan.count("Exchange") == 2
    assert "".join(stored_plans).count("partial_min(sent_at") == 1
    assert not any(
        "Window" in plan and "SortMergeJoin" in plan for plan in stored_plans
    )


@pytest.mark.usefixtures("tiny_slices")
def test_interval_numbers_stay_contiguous_with_nulls_duplicates_and_corrections(
    spark, tmp_path
):
    history = PriceHistory(spark, str(tmp_path))

    def merge(*events):
        history.merge(create_df(spark, "product_events", events))
        return sorted(rows_of(history.read().drop("valid_from", "valid_to")))

    price_increases = [
        event(n, n, product_id="", discounted_price=float(n)) for n in range(1, 81)
    ]
    intervals = [("", n, float(n), 1) for n in range(1, 81)]
    invalid_events = [
        event(90, 5, product_id=None),
        event(91, 5, product_id="", discounted_price=None),
    ]
    assert merge(*price_increases[:20], *invalid_events) == intervals[:20]
    assert (
        merge(*price_increases[15:], *price_increases[15:], *invalid_events)
        == intervals
    )
    assert merge() == intervals
    corrections = [
        event(100 + n, n, product_id="", discounted_price=78.0) for n in (79, 80)
    ]
    assert merge(*corrections) == [*intervals[:77], ("", 78, 78.0, 3)]
