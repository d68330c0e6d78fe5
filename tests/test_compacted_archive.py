"""Tests for alternating CleanArchive and compaction runs on the same directory."""

from datetime import date, datetime, timezone

from shelfline.history.compaction import compact_archive
from shelfline.schema import TABLE_SCHEMAS
from shelfline.streaming.archive import CleanArchive
from tests.frames import create_df, rows_of

EVENT_SCHEMA = TABLE_SCHEMAS["product_events"]


def event(number):
    sent_at = datetime(2025, 1, 6 + number % 2, 1, number, tzinfo=timezone.utc)
    return (
        number,
        f"P{number}",
        "Acme rake",
        "Garden",
        1.0,
        2.0,
        50.0,
        4.0,
        7,
        sent_at,
        sent_at,
    )


def test_compaction_preserves_readability_and_retry_deduplication(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = CleanArchive(spark, str(tmp_path / "job"))

    def ingest_events(*event_ids):
        create_df(spark, EVENT_SCHEMA, list(map(event, event_ids))).write.parquet(
            input_dir, mode="append"
        )
        return job.catch_up([spark.readStream.schema(EVENT_SCHEMA).parquet(input_dir)])

    ingest_events(0, 1, 2, 3)
    counts = compact_archive(spark, f"{job.folder}/archive", 100, last=date(2025, 1, 6))
    assert (counts.files_after, counts.rows_after) == (1, 2)

    archived_df = ingest_events(0, 1, 4, 5)
    expected = [(f"P{number}", date(2025, 1, 6 + number % 2)) for number in range(6)]
    assert sorted(rows_of(archived_df, "product_id", "sent_date")) == expected

    # Verify partition pruning: reading the first day must not open this corrupt file in the second.
    (tmp_path / "job/archive/sent_date=2025-01-07/broken.parquet").write_text(
        "not Parquet"
    )
    first_day_df = job.read().filter("sent_date = DATE '2025-01-06'")
    assert sorted(rows_of(first_day_df, "product_id", "sent_date")) == expected[::2]
