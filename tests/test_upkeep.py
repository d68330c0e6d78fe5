"""Test warehouse loads and archive compaction, including reruns and failure recovery."""

import math
from itertools import pairwise
from unittest.mock import patch

import pytest

from shelfline.history import compaction
from shelfline.history.compaction import CompactionCounts, compact_archive
from shelfline.history.downloads import get_snapshot_dates, snapshot_date_in
from shelfline.history.warehouse import Warehouse
from shelfline.plans import history, sql
from shelfline.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.frames import to_multiset, create_df, rows_of

FACTS_SQL = f"""
WITH marked AS (
    SELECT *, (product_name, category) IS DISTINCT FROM lag((product_name, category)) OVER (
        PARTITION BY product_id ORDER BY snapshot_date) AS opens
    FROM {sql.SNAPSHOT_CATALOGUE})
SELECT snapshot_date, {sql.COLUMNS},
    max(if(opens, snapshot_date, NULL)) OVER dates AS valid_from,
    min(if(opens, snapshot_date, NULL)) OVER (
        dates ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
FROM marked WINDOW dates AS (PARTITION BY product_id ORDER BY snapshot_date)"""


def test_warehouse_surrogate_keys_are_stable_across_failures_and_reruns(
    spark, awkward_tables, tmp_path
):
    snapshots_df = read_table(spark, awkward_tables, "catalog_snapshots")
    warehouse = Warehouse(spark, str(tmp_path))
    surrogate_keys = ["product_key", "category_key"]
    warehouse.load(
        snapshots_df.filter(snapshot_date_in(get_snapshot_dates(snapshots_df)[:2]))
    )
    initial_rows = set(
        rows_of(warehouse.read(), "snapshot_date", "product_id", *surrogate_keys)
    )

    with patch("shelfline.history.warehouse.store", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            warehouse.load(snapshots_df)
    assert warehouse.read().count() == len(initial_rows)
    warehouse.load(snapshots_df)
    warehouse.load(snapshots_df)

    facts_df = warehouse.read()
    assert_matches_sql(facts_df.drop(*surrogate_keys), FACTS_SQL, awkward_tables)
    assert initial_rows < set(
        rows_of(facts_df, "snapshot_date", "product_id", *surrogate_keys)
    )
    for columns in (
        ["product_key", "product_id", "valid_from"],
        ["category_key", "category"],
    ):
        rows = set(rows_of(facts_df, *columns))
        assert (
            len(rows) == len({row[0] for row in rows}) == len({row[1:] for row in rows})
        )


@pytest.mark.usefixtures("tiny_slices")
def test_compaction_preserves_rows_in_fewest_range_partitioned_files(
    spark, awkward_tables
):
    events_df = read_table(spark, awkward_tables, "product_events")
    compacted_df = history.archive_compaction(spark, awkward_tables)
    max_rows_per_file = math.ceil(events_df.count() / 50)
    assert to_multiset(compacted_df.select(*events_df.columns)) == to_multiset(
        events_df
    )

    files_by_day = {}
    for day, file_name, key in rows_of(
        compacted_df, "sent_date", "file_name", "product_id"
    ):
        files_by_day.setdefault(day, {}).setdefault(file_name, []).append(
            (key is not None, key or "")
        )
    for keys_by_file in files_by_day.values():
        row_counts = list(map(len, keys_by_file.values()))
        assert (
            len(row_counts) == math.ceil(sum(row_counts) / max_rows_per_file)
            and max(row_counts) <= max_rows_per_file
        )
        key_ranges = sorted((min(keys), max(keys)) for keys in keys_by_file.values())
        assert all(first[1] <= second[0] for first, second in pairwise(key_ranges))


def test_compaction_resumes_and_rewrites_only_partitions_with_new_files(
    spark, tmp_path
):
    archive_dir = str(tmp_path)
    original_move_all = compaction.move_all

    def append_file(day, *ids):
        df = create_df(spark, "product_id string", zip(ids)).coalesce(1)
        df.write.parquet(f"{archive_dir}/sent_date=2025-01-0{day}", "append")

    def fail_before_last_move(session, folder, renames):
        original_move_all(session, folder, renames[:-1])
        raise InterruptedError

    append_file(1, "c", "a")
    append_file(1, "b")
    append_file(2, "d")
    with patch.object(compaction, "move_all", fail_before_last_move), pytest.raises(
        InterruptedError
    ):
        compact_archive(spark, archive_dir, 10)
    assert compact_archive(spark, archive_dir, 10) == CompactionCounts()
    append_file(2, "e")
    assert compact_archive(spark, archive_dir, 10) == CompactionCounts(2, 1, 2, 2)
    archive_df = spark.read.parquet(archive_dir)
    assert len(archive_df.inputFiles()) == 2 and to_multiset(
        archive_df.select("product_id")
    ) == to_multiset(zip("abcde"))
