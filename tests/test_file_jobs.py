"""Tests for the file-based jobs, including side outputs, reruns and failure handling."""

import json
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from shelfline.cli import main
from shelfline.ingest.deliveries import load_by_header, load_with_quarantine
from shelfline.ingest.listings import (
    rewrite_export,
    write_category_report,
    write_repaired_products,
)
from shelfline.ingest.products import write_clean_products, write_deduplicated_products
from shelfline.operators.counting import RowCounts
from shelfline.plans import ingest, steps
from shelfline.reports.batch_job import read_reports, write_reports
from shelfline.reviews.links import store_reviews
from shelfline.schema import LISTING_COLUMNS, PRODUCT_COLUMNS
from shelfline.sources.csv import read_as_strings
from shelfline.sources.tables import read_table
from shelfline.sources.topic import FolderTopic
from shelfline.streaming.publish import Pace, PublishCounts, publish_files
from tests.awkward import START
from tests.comparison import assert_matches_sql, run_sql
from tests.frames import to_multiset, create_df, product, rows_of

HEADER = ",".join(PRODUCT_COLUMNS)

# Synthetic data. The first seven records are valid; each remaining record has a defect.
RECORDS = [
    'P01,"Cable 6"", black",Tech/Cables,10.00,20.00,50,4.6,50000',
    'P02,"Cable, 2 m",Tech/Cables,10.01,20.00,50,4.7,50000',
    "P03,Kettle,Home,30.00,40.00,25,4.5,90000",
    "P04,Toaster,Home,20.00,40.00,50,4.8,35000",
    "P05,Lamp,Home,25.00,50.00,50,4.9,35001",
    "P05,Lamp,Home,25.00,50.00,50,4.9,35001",
    "P06,Pen,Office,5.00,4.00,-25,7.0,0",
    "P07,No category,,5.00,10.00,50,4.9,99000",
    "P08,Free,Home,0,10.00,100,4.9,99000",
    "P09,Unrated,Home,5.00,10.00,50,0,99000",
    "P10,,Home,5.00,10.00,50,4.9,99000",
    "P11,No count,Home,5.00,10.00,50,4.9,",
    'P12,Formatted,Home,"$1,099",10.00,64%,4.9,"24,269"',
    "P13,NaN price,Home,NaN,10.00,50,4.9,99000",
    "P14,Float count,Home,5.00,10.00,50,4.9,12.0",
    "P15,Short row,Home,5.00",
]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(4):
        (input_dir / f"{i}.csv").write_text("\n".join([HEADER, *RECORDS[i::4]]))
    return str(input_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def create_csv_archive_df(spark, *files):
    rows = [
        (file_id, record_no, START, text)
        for file_id, records in enumerate(files)
        for record_no, text in enumerate(records)
    ]
    return create_df(spark, "product_csv", rows)


def test_batch_job_writes_both_reports_sorted(spark, inbox, target):
    assert write_reports(spark, inbox, target) == RowCounts(rows_read=16, rows_kept=7)
    assert rows_of(spark.read.parquet(f"{target}/sales_by_category")) == [
        ("Home", 4, 25.0, 4.78, 195002),
        ("Tech/Cables", 2, 10.01, 4.65, 100000),
        ("Office", 1, 5.0, 7.0, 0),
    ]
    top_rated_df = spark.read.parquet(f"{target}/top_rated_products")
    assert tuple(top_rated_df.columns) == PRODUCT_COLUMNS
    assert [row.product_id for row in top_rated_df.collect()] == [
        "P01",
        "P02",
        "P05",
        "P05",
    ]


def test_batch_job_rerun_overwrites_both_reports(spark, inbox, target):
    main(["reports", inbox, target])
    main(
        [
            "reports",
            f"{inbox}/0.csv",
            target,
            "--top",
            "1",
            "--partition-by",
            "category",
        ]
    )
    assert sorted(
        rows_of(read_reports(spark, target), "report", "place", "category")
    ) == [
        ("sales_by_category", 1, "Home"),
        ("sales_by_category", 2, "Tech/Cables"),
        ("top_rated_products", 1, "Tech/Cables"),
    ]


def test_batch_job_returns_counts_when_all_rows_are_dropped(spark, tmp_path, target):
    (tmp_path / "formatted.csv").write_text(
        "\n".join([HEADER, RECORDS[12], RECORDS[12]])
    )
    assert write_reports(spark, str(tmp_path / "formatted.csv"), target) == RowCounts(
        2, 0
    )
    assert read_reports(spark, target).isEmpty()


def test_batch_job_raises_on_missing_input(spark, tmp_path, target):
    with pytest.raises(AnalysisException):
        write_reports(spark, str(tmp_path / "absent"), target)


def test_rewrite_previews_five_rows_and_is_idempotent(spark, inbox, target, capsys):
    for _ in range(2):
        main(["rewrite", inbox, target])
    assert len(re.findall(r"P\d\d", capsys.readouterr().out)) == 2 * 5
    rewrite_export(spark, target, f"{target}-again")
    assert to_multiset(read_as_strings(spark, f"{target}-again")) == to_multiset(
        read_as_strings(spark, inbox)
    )


def test_rewrite_rejects_target_overlapping_source(spark, inbox):
    with pytest.raises(ValueError, match="overlaps"):
        rewrite_export(spark, f"{inbox}/0.csv", f"file:{inbox}/")
    assert read_as_strings(spark, inbox).count() == len(RECORDS)


class FlakyTopic(FolderTopic):
    """Topic that simulates a broker failure when sending the message for product P15."""

    def send(self, messages, batch_column=None):
        should_fail = F.col("value").cast("string").contains("P15")
        value = F.when(should_fail, F.raise_error("broker is down")).otherwise(
            F.col("value")
        )
        super().send(messages.withColumn("value", value), batch_column)


def test_publish_raises_on_failure_and_resumes_without_loss_or_duplicates(
    spark, inbox, tmp_path
):
    topic = FolderTopic(str(tmp_path), "t")
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="broker is down"):
        publish_files(
            spark, inbox, FlakyTopic(topic.root, "t"), checkpoint, Pace(rows_per_step=3)
        )

    counts = publish_files(spark, inbox, topic, checkpoint, Pace(rows_per_step=3))
    assert counts == PublishCounts(rows_loaded=16, rows_sent=1)
    step_counts_df = topic.read_in_order(spark, "step").groupBy("step").count()
    assert sorted(rows_of(step_counts_df)) == list(enumerate([3, 3, 3, 3, 3, 1], 1))
    main(
        [
            "publish",
            inbox,
            "t",
            "--topic-folder",
            topic.root,
            "--checkpoint",
            checkpoint,
        ]
    )
    messages = [json.loads(value) for (value,) in rows_of(topic.read(spark))]
    assert sorted(message["product_id"] for message in messages) == [
        row[:3] for row in RECORDS
    ]


def test_publishes_single_file_with_arbitrary_schema(spark, tmp_path):
    source = tmp_path / "export.csv"
    topic = FolderTopic(str(tmp_path), "t")
    source.write_text(
        "product_id,timestamp,net.kg,stock\n007,old,1.5,\n008,old,inf,12\n"
    )
    publish_files(
        spark, str(source), topic, str(tmp_path / "checkpoint"), clock=F.lit("now")
    )
    assert [json.loads(value) for (value,) in rows_of(topic.read(spark))] == [
        {"product_id": "007", "net.kg": 1.5, "stock": None, "timestamp": "now"},
        {"product_id": "008", "net.kg": None, "stock": 12, "timestamp": "now"},
    ]


def test_publish_restart_preserves_types_and_newlines_and_skips_processed_files(
    spark, tmp_path
):
    source = tmp_path / "inbox"
    topic = FolderTopic(str(tmp_path), "t")
    source.mkdir()
    files = {"a [1].csv": '1.5,7,"x\r\ny"', "b.csv": '1.5,7,6" pan\r\nn/a,12.0,8'}
    for name, records in files.items():
        (source / name).write_bytes(f"price,count,note\r\n{records}\r\n".encode())
        counts = publish_files(
            spark, str(source), topic, str(tmp_path / "c"), clock=F.lit(0)
        )
        (source / name).write_text('"no longer readable')
    assert counts == PublishCounts(rows_loaded=3, rows_sent=2)
    assert sorted(rows_of(topic.read(spark))) == [
        (b'{"price":"n/a","count":12,"note":"8","timestamp":0}',),
        (b'{"price":1.5,"count":7,"note":"6\\" pan","timestamp":0}',),
        (b'{"price":1.5,"count":7,"note":"x\\r\\ny","timestamp":0}',),
    ]


def test_publish_preserves_row_order_across_input_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    source = tmp_path / "export.csv"
    topic = FolderTopic(str(tmp_path), "t")
    source.write_text("n,text\n" + "".join(f'{n},"two\nlines"\n' for n in range(200)))
    publish_files(
        spark, str(source), topic, str(tmp_path / "c"), Pace(90, in_order=True)
    )
    messages = sorted(
        rows_of(topic.read_in_order(spark, "step"), "place", "step", "value")
    )
    assert [(json.loads(value)["n"], step) for _, step, value in messages] == [
        (n, n // 90 + 1) for n in range(200)
    ]


def test_rate_limited_export_publishes_all_data_in_five_steps(spark, small_tables):
    published_df = ingest.publish_export_paced(spark, small_tables)
    expected_sql = """
        SELECT * REPLACE (stock_count::DOUBLE AS stock_count, weight_kg::DOUBLE AS weight_kg)
        FROM (SELECT nullif(COLUMNS(*), '') FROM source_listings)"""
    assert_matches_sql(
        published_df.drop("record_no", "step_no", "sent_text"),
        expected_sql,
        small_tables,
    )
    record_numbers, step_numbers = zip(
        *sorted(rows_of(published_df, "record_no", "step_no"))
    )
    assert list(record_numbers) == list(range(1, len(record_numbers) + 1))
    assert list(step_numbers) == sorted(step_numbers) and set(step_numbers) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_rate_limited_export_writes_single_file_without_shuffle_or_coalesce(
    spark, tmp_path, stored_plans, monkeypatch
):
    listings = [
        (f"P{n}", *["two\nlines"] * (len(LISTING_COLUMNS) - 1)) for n in range(40)
    ]
    listings_df = create_df(spark, "source_listings", listings).repartition(4)
    listings_df.write.parquet(str(tmp_path / "source_listings.parquet"))
    stored_plans.clear()
    monkeypatch.setattr(ingest, "new_folder", lambda *_: str(tmp_path / "feed"))

    published_df = ingest.publish_export_paced(spark, str(tmp_path))
    scan_plans = [
        plan for plan in stored_plans if "FileScan parquet [product_id" in plan
    ]
    assert scan_plans and not any(
        re.search("Exchange|Coalesce", plan) for plan in scan_plans
    )
    (export_path,) = (tmp_path / "feed").rglob("*.csv")
    exported_ids = re.findall(r"^P\d+", export_path.read_text(), re.MULTILINE)
    assert to_multiset(exported_ids) == to_multiset(listing[0] for listing in listings)
    assert sorted(rows_of(published_df, "record_no", "product_id")) == list(
        enumerate(exported_ids, 1)
    )


def test_published_messages_contain_raw_rows_and_utc_timestamp(spark, awkward_tables):
    published_df = ingest.publish_events(spark, awkward_tables)
    assert_matches_sql(
        published_df.drop("sent_text"), steps.TOPIC_SINK_SQL, awkward_tables
    )
    for (timestamp,) in published_df.select("sent_text").distinct().collect():
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}", timestamp)
        age = datetime.now(timezone.utc) - datetime.fromisoformat(f"{timestamp}+00:00")
        assert timedelta(0) < age < timedelta(minutes=10)


def test_timestamping_and_json_encoding_preserve_all_rows(spark, awkward_tables):
    timestamped_df = steps.stamp_events(spark, awkward_tables).dropna(
        subset="timestamp"
    )
    assert to_multiset(timestamped_df.drop("timestamp")) == to_multiset(
        read_table(spark, awkward_tables, "products")
    )
    messages = [
        json.loads(text)
        for (text,) in rows_of(steps.json_encode(spark, awkward_tables))
    ]
    assert to_multiset(messages) == to_multiset(
        run_sql(steps.TOPIC_SINK_SQL, awkward_tables).to_pylist()
    )


def test_quarantine_stores_raw_text_and_rejection_reason(spark, target):
    load_with_quarantine(create_csv_archive_df(spark, [HEADER, "old"]), target)
    result = load_with_quarantine(
        create_csv_archive_df(spark, [HEADER, *RECORDS, ""]), target
    )
    assert sorted(rows_of(result.accepted, "product_id")) == [
        (row[:3],) for row in RECORDS[:7]
    ]
    reasons = [
        "no_category",
        "not_positive",
        "not_positive",
        "incomplete",
        "incomplete",
    ]
    reasons += ["bad_number", "incomplete", "bad_number", "short", "blank"]
    quarantined_df = result.quarantine.select("csv_text", "reason")
    assert to_multiset(quarantined_df) == to_multiset(zip([*RECORDS[7:], ""], reasons))


def test_cli_validates_files(spark, inbox, target):
    main(["validate", inbox, target])
    audit_df = spark.read.parquet(f"{target}/audit").filter("header_status = 'ok'")
    assert rows_of(audit_df, F.sum("data_records"), F.sum("kept_records")) == [(16, 7)]
    short_rows_df = spark.read.parquet(f"{target}/quarantine").filter(
        "reason = 'short'"
    )
    [(path, record_no)] = rows_of(
        short_rows_df.join(audit_df, "file_id"), "file_path", "record_no"
    )
    assert path.endswith("/3.csv") and record_no == 5


def test_load_by_header_reports_schema_drift(spark, target):
    drifted_file = [" Rating,note,product_id,rating", "4.5%,x,P9,1"]
    result = load_by_header(
        create_csv_archive_df(spark, [HEADER, RECORDS[2]], drifted_file), target
    )
    assert sorted(rows_of(result.products, "product_id", "rating")) == [
        ("P03", 4.5),
        ("P9", 4.5),
    ]
    missing_columns = [
        name for name in PRODUCT_COLUMNS if name not in ("product_id", "rating")
    ]
    assert rows_of(result.drifted_files) == [(1, missing_columns, ["note"])]


def test_repair_preserves_raw_values_of_unparseable_rows(spark, inbox, target):
    assert write_repaired_products(read_as_strings(spark, inbox), target).count() == 16
    unparsed_df = spark.read.parquet(f"{target}/unparsed")
    assert rows_of(unparsed_df, "product_id", "discounted_price") == [("P13", "NaN")]


def test_category_report_returns_row_counts(spark, inbox, target):
    report_df, counts = write_category_report(read_as_strings(spark, inbox), target)
    assert counts == RowCounts(rows_read=16, rows_kept=9)
    assert rows_of(report_df, F.sum("plain_products")) == [(7,)]


def test_product_writers_count_rows_and_quarantine_null_ids(spark, target):
    products_df = create_df(spark, "products", [product(), product(), product(None)])
    assert write_clean_products(products_df, f"{target}/clean")[1] == RowCounts(
        rows_read=3, rows_kept=2
    )
    assert rows_of(write_deduplicated_products(products_df, target)) == [
        (*product(), 2, 1)
    ]
    assert rows_of(spark.read.parquet(f"{target}/without_id")) == [product(None)]


def test_store_reviews_reports_mismatched_list_lengths(spark, target):
    rows = [("a", "r1,r2", "u1"), ("b", " r1,", "u2 ,u3"), ("c", "r3", None)]
    listings_df = create_df(
        spark, "product_id string, review_ids string, reviewer_ids string", rows
    )
    reviews_df, misaligned_df = store_reviews(listings_df, target)
    assert rows_of(misaligned_df) == rows[:1]
    assert rows_of(reviews_df.dropna()) == [("b", "r1", "u2", 2)]
