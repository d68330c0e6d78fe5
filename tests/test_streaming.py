"""Test that streaming results are independent of batch boundaries, input order and restarts."""

import os
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from shelfline.cli import main
from shelfline.operators.running import with_running
from shelfline.plans import ingest
from shelfline.plans import streaming as plans
from shelfline.schema import TABLE_SCHEMAS
from shelfline.sources.replay import replay_deliveries
from shelfline.sources.tables import read_table, stream_paths
from shelfline.streaming.activity import SilentProducts, UpdateSessions
from shelfline.streaming.alerts import CataloguePriceCheck, PriceDropAlerts
from shelfline.streaming.archive import CleanArchive, LateEventRouter
from shelfline.streaming.deliveries import DeliveryLoader
from shelfline.streaming.live_reports import LiveCategoryReport, LiveTopRated
from shelfline.streaming.monitoring import BusiestProducts, FeedHealth, WindowMetrics
from shelfline.streaming.topic_feed import FeedCategoryReport, FeedDecoder
from tests.awkward import START
from tests.comparison import assert_matches_sql, run_sql
from tests.frames import to_multiset, event, create_df, rows_of

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to the input directory and returns a stream over it."""

    def append_rows(rows, table="product_events"):
        input_dir = str(tmp_path / "inbox")
        create_df(spark, table, rows).coalesce(2).write.mode("append").parquet(
            input_dir
        )
        return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(input_dir)

    return append_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Run a job, crash it between writing and committing its second batch, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_batch_ids = []

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise InterruptedError("the machine was lost")

        return original_foreach_batch(writer, write_and_crash)

    def run(job, streams):
        for stream in streams:
            try:
                job.catch_up([stream])
            except StreamingQueryException as error:
                assert "the machine was lost" in str(error)
                job.catch_up([stream])
        assert crashed_batch_ids
        return job.read()

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return run


@pytest.mark.parametrize(
    "job_type, table, statement",
    [
        (FeedDecoder, "feed_messages", plans.STREAM_DECODE_FEED_SQL),
        (FeedCategoryReport, "feed_messages", plans.STREAM_FEED_CATEGORY_REPORT_SQL),
        (CleanArchive, "product_events", plans.STREAM_CLEAN_ARCHIVE_SQL),
        (CataloguePriceCheck, "product_events", plans.STREAM_CATALOG_PRICE_CHECK_SQL),
        (FeedHealth, "product_events", plans.STREAM_FEED_HEALTH_SQL),
        (WindowMetrics, "product_events", plans.STREAM_WINDOW_METRICS_SQL),
        (LiveCategoryReport, "product_events", plans.STREAM_LIVE_CATEGORY_SUMMARY_SQL),
        (LiveTopRated, "product_events", plans.STREAM_TOP_RATED_SQL),
        (UpdateSessions, "product_events", plans.STREAM_UPDATE_SESSIONS_SQL),
        (SilentProducts, "product_events", plans.STREAM_SILENT_PRODUCTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.usefixtures("tiny_parts")
def test_matches_sql_with_out_of_order_input_and_crash(
    spark, awkward_tables, folder, deliver, run_with_a_crash, job_type, table, statement
):
    job = job_type(spark, folder)
    if job_type is CataloguePriceCheck:
        job.load_catalogue(read_table(spark, awkward_tables, "products"))
    rows = rows_of(read_table(spark, awkward_tables, table))
    Random(7).shuffle(rows)
    result_df = run_with_a_crash(
        job, (deliver(rows[start::4], table) for start in range(4))
    )
    assert_matches_sql(result_df, statement, awkward_tables)


@pytest.mark.parametrize(
    "job_type, statement",
    [
        (LateEventRouter, plans.STREAM_LATE_EVENTS_SQL),
        (PriceDropAlerts, plans.STREAM_PRICE_DROP_ALERTS_SQL),
    ],
    ids=["late events", "price drops"],
)
def test_matches_sql_with_cross_batch_duplicates_and_crash(
    spark, awkward_tables, folder, deliver, run_with_a_crash, job_type, statement
):
    events_df = read_table(spark, awkward_tables, "product_events")
    rows = rows_of(events_df.orderBy("received_at", "event_id"))
    duplicate_indices = [i for i in range(1, len(rows)) if rows[i][0] == rows[i - 1][0]]
    batch_boundaries = [0, duplicate_indices[20], duplicate_indices[45], len(rows)]
    streams = (deliver(rows[start:end]) for start, end in pairwise(batch_boundaries))
    result_df = run_with_a_crash(job_type(spark, folder), streams)
    columns = run_sql(statement, awkward_tables).column_names
    assert_matches_sql(result_df.select(*columns), statement, awkward_tables)


def test_deliveries_load_exactly_once_after_crash(
    spark, awkward_tables, folder, run_with_a_crash
):
    input_dirs = replay_deliveries(
        read_table(spark, awkward_tables, "product_csv"), min_steps=4
    )
    streams = (stream_paths(spark, input_dir) for input_dir in input_dirs)
    result_df = run_with_a_crash(DeliveryLoader(spark, folder), streams)
    assert_matches_sql(result_df, ingest.DELIVERY_INCREMENTAL_LOAD_SQL, awkward_tables)


def test_every_event_is_either_on_time_or_late(spark, folder, deliver):
    job = LateEventRouter(spark, folder)
    events = [event(1, 60), event(2, 50), event(3, 49)]
    job.catch_up(deliver(rows) for rows in (events[:1], events))
    assert to_multiset(job.on_time()) == to_multiset(events[:2])
    assert rows_of(job.read(), "event_id", "behind_micros") == [(3, 11 * 60 * 10**6)]


def test_archive_partitions_late_events_by_sent_date_and_drops_late_retries(
    spark, folder, deliver
):
    batches = [event(1, 0), event(2, 40 * MINUTES_PER_DAY)], [
        event(3, 0),
        event(4, MINUTES_PER_DAY - 1),
    ]
    CleanArchive(spark, folder).catch_up(map(deliver, batches))
    first_day_df = spark.read.parquet(f"{folder}/archive/sent_date={START.date()}")
    last_minute = START + timedelta(minutes=MINUTES_PER_DAY - 1)
    assert sorted(rows_of(first_day_df, "sent_at")) == [(START,), (last_minute,)]


def test_dead_letters_preserve_raw_payload(spark, folder, deliver):
    # Synthetic, intentionally malformed payloads.
    payloads = {
        b"\xff{": "bad_payload",
        None: "bad_payload",
        b'{"timestamp": 1}': "bad_time",
    }
    messages = [(0, offset, START, payload) for offset, payload in enumerate(payloads)]
    job = FeedDecoder(spark, folder)
    job.catch_up([deliver(messages * 2, "feed_messages")])
    assert to_multiset(job.dead_letters().select("payload", "reason")) == to_multiset(
        payloads.items()
    )


def test_inactivity_gap_is_opened_closed_and_retracted(spark, folder, deliver):
    def ingest_and_read_gaps(*events):
        return rows_of(SilentProducts(spark, folder).catch_up([deliver(events)]))

    assert (
        ingest_and_read_gaps(
            event(1, 0), event(2, 7 * MINUTES_PER_DAY, product_id=None)
        )
        == []
    )
    assert ingest_and_read_gaps(event(3, 8 * MINUTES_PER_DAY, product_id=None)) == [
        ("P1", START, None)
    ]
    assert ingest_and_read_gaps(event(4, 9 * MINUTES_PER_DAY)) == [
        ("P1", START, START + timedelta(days=9))
    ]
    assert ingest_and_read_gaps(event(5, 4 * MINUTES_PER_DAY)) == []


def test_empty_category_is_removed_from_report(spark, folder, deliver):
    def ingest_and_read_report(*events):
        return rows_of(LiveCategoryReport(spark, folder).catch_up([deliver(events)]))

    assert ingest_and_read_report(event(1, 0, category="a")) == [
        ("a", 1, 10.0, 4.0, 100)
    ]
    assert ingest_and_read_report(event(2, 5, category="b")) == [
        ("b", 1, 10.0, 4.0, 100)
    ]
    assert ingest_and_read_report(event(3, 2, category="c")) == [
        ("b", 1, 10.0, 4.0, 100)
    ]


def test_handles_lagging_partition_without_data_loss_or_state_store(
    spark, folder, deliver
):
    def make_messages(partition):
        return [
            (partition, day, START + timedelta(days=day), None) for day in range(30)
        ]

    job = FeedDecoder(spark, folder)
    for batch in (make_messages(0), make_messages(1), make_messages(0)[:5]):
        query = job.start(deliver(batch, "feed_messages"))
        query.awaitTermination()
    assert job.read().count() == job.read().distinct().count() == 60
    assert query.lastProgress.stateOperators == []


def test_events_are_deduplicated_before_sorting(spark, folder, deliver):
    events = [event(1, 0), *[event(2, 5, discounted_price=5.0)] * 5000]
    with patch(
        "shelfline.streaming.alerts.with_running", wraps=with_running
    ) as with_running_spy:
        alerts_df = PriceDropAlerts(spark, folder).catch_up([deliver(events)])
    assert rows_of(alerts_df, "event_id", "drop_percentage") == [(2, 50.0)]
    assert with_running_spy.call_args.args[0].count() == 2


def test_latest_file_takes_precedence_in_unpartitioned_input_dir(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for price, mtime in [(10, 2000), (12, 3000), (8, 1000)]:
        file = input_dir / f"{price}.csv"
        record = f'P1,"a\r\nb",c,{price},20,50,4,100,99,{9000 - mtime}'
        file.write_bytes(f"header\r\n{record}".encode())
        os.utime(file, (mtime, mtime))
        current_df = DeliveryLoader(spark, folder).catch_up(
            [stream_paths(spark, str(input_dir))]
        )
    [row] = current_df.collect()
    assert (row.product_name, row.discounted_price, row.records_seen) == (
        "a\r\nb",
        12,
        3,
    )
    assert row.file_id not in (None, 99)


def assert_heavy_hitters(result_df, ids, min_share):
    counts = Counter(product_id for product_id in ids if product_id is not None)
    total = counts.total()
    heavy_hitters = {row.product_id: row for row in result_df.collect()}
    assert {
        key for key, count in counts.items() if count >= min_share * total
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert counts[key] >= min_share * total / 2
        assert 0 <= counts[key] - row.approx_rows <= min_share * total / 2
        assert row.total_rows == total


def test_heavy_hitters_use_bounded_state(spark, folder, deliver, run_with_a_crash):
    rng = Random(9)
    ids = [str(int(rng.paretovariate(0.25))) for _ in range(3000)] + [None] * 300
    events = [event(0, 0, product_id=product_id) for product_id in ids]
    job = BusiestProducts(spark, folder, min_share=0.04)
    result_df = run_with_a_crash(job, (deliver(events[start::3]) for start in range(3)))
    assert_heavy_hitters(result_df, ids, job.min_share)
    assert (
        spark.read.parquet(f"{folder}/summary/*2-full").count() <= 2 / job.min_share + 1
    )


def test_heavy_hitters_on_sample_feed(spark, sample_tables):
    ids = rows_of(read_table(spark, sample_tables, "product_events"), "product_id")
    result_df = plans.approx_busiest_products(spark, sample_tables)
    assert_heavy_hitters(result_df, [product_id for (product_id,) in ids], 0.001)


def test_cli_runs_job_and_preserves_session_config(spark, tmp_path, folder, deliver):
    original_conf = spark.conf.getAll
    deliver([event(1, 0), event(1, 0), event(2, 1, rating=0.0)])
    main(["stream", "health", str(tmp_path / "inbox"), folder])
    assert rows_of(FeedHealth(spark, folder).read()) == [(START, 3, 2, 1, 0.0, 0.0)]
    assert spark.conf.getAll == original_conf
