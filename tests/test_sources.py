"""Round-trip tests for CSV, Parquet, topics and versioned tables."""

import csv
import uuid
from pathlib import Path
from random import Random
from unittest.mock import MagicMock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelfline.schema import PRODUCT_SCHEMA, to_struct_type
from shelfline.sources import folders
from shelfline.sources.csv import (
    read_as_strings,
    read_inferred,
    read_typed,
    write_csv,
    write_csv_file,
)
from shelfline.sources.parquet import read_partition, store, write_parquet
from shelfline.sources.records import split_records
from shelfline.sources.replay import iter_arrival_batches, restore_deliveries
from shelfline.sources.tables import read_table
from shelfline.sources.topic import FolderTopic, KafkaTopic
from shelfline.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from shelfline.workspace import get_checkpoint_dir
from tests.awkward import START
from tests.frames import to_multiset, create_df, product, rows_of

CATEGORIES = [
    None,
    "",
    " ",
    "null",
    "007",
    "7",
    "a",
    "A",
    "a/%:=*",
    "é",
    "e\u0301",
    "x" * 300,
]


@pytest.fixture
def split_files(configure):
    """Force many input splits and Arrow batches, even for small files."""
    configure("spark.sql.files.maxPartitionBytes", 400)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.fixture(params=["whole", "split"])
def either_reader(request):
    if request.param == "split":
        request.getfixturevalue("split_files")


@pytest.mark.usefixtures("either_reader")
@pytest.mark.parametrize("schema", ["a string, `b.c` string", "a string"])
def test_csv_round_trip_preserves_values(spark, tmp_path, schema):
    rng = Random(0)
    tokens = ['"', ",", "\n", "\r", "\r\n", " ", "\\", "#", "\t", "\0", "é", "NA", "12"]
    rows = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in schema.split(",")
        )
        for _ in range(2000)
    ]
    write_csv(create_df(spark, schema, rows), str(tmp_path), rows_per_file=100)

    assert to_multiset(read_as_strings(spark, str(tmp_path))) == to_multiset(
        tuple(c or None for c in r) for r in rows
    )
    stdlib_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += map(tuple, list(csv.reader(file))[1:])
    assert to_multiset(stdlib_rows) == to_multiset(rows)


@pytest.fixture
def remote_folder(tmp_path, configure):
    """Mount ``tmp_path`` on a file system that supports neither random-access writes nor concat."""
    mount_table = uuid.uuid4().hex
    configure(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.mark.parametrize("is_remote", [False, True], ids=["mounted", "remote"])
@pytest.mark.parametrize("schema", ["a string, `b,c` string", "a string"])
def test_parallel_csv_write_matches_single_task_write(
    spark, tmp_path, remote_folder, schema, is_remote
):
    rng = Random(1)
    tokens = ['"', ",", "\n", "\r\n", " ", "\\", "#", "\0", "é", "12"]
    rows = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in to_struct_type(schema)
        )
        for _ in range(300)
    ]
    partitions = [[], rows[:200], [], rows[200:201], rows[201:]]
    rdd = spark.sparkContext.parallelize(partitions, len(partitions)).flatMap(iter)
    write_csv(create_df(spark, schema, rows).coalesce(1), str(tmp_path / "one"))
    (expected,) = (tmp_path / "one").glob("*.csv")

    target = f"{remote_folder if is_remote else tmp_path}/50% off/all.csv"
    write_csv_file(spark.createDataFrame(rdd, schema), target, rows_per_part=30)
    assert (tmp_path / "50% off/all.csv").read_bytes() == expected.read_bytes()
    assert folders.list_child_names(spark, str(tmp_path / "50% off")) == ["all.csv"]


def test_csv_file_preserves_order_with_over_1000_parts(spark, tmp_path, remote_folder):
    write_csv_file(
        spark.range(0, 1002, 1, 1), f"{remote_folder}/all.csv", rows_per_part=1
    )
    assert (tmp_path / "all.csv").read_text().split() == [
        f'"{n}"' for n in ("id", *range(1002))
    ]


def test_concat_files_uses_native_concat_when_supported(
    spark, remote_folder, monkeypatch
):
    file_system, root = folders.locate(spark, remote_folder)
    mock_fs = MagicMock(
        spec=["concat", "makeQualified"], makeQualified=file_system.makeQualified
    )
    monkeypatch.setattr(folders, "locate", lambda *_: (mock_fs, root))
    assert (
        folders.concat_files(spark, remote_folder, ["c", "a", "b"])
        == f"{remote_folder}/c"
    )
    target, sources = mock_fs.concat.call_args.args
    assert [part.getName() for part in (target, *sources)] == ["c", "a", "b"]


def test_csv_file_write_is_atomic_and_does_not_overwrite(spark, tmp_path):
    target = tmp_path / "all.csv"
    with pytest.raises(SparkRuntimeException):
        write_csv_file(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), str(target)
        )
    assert not target.exists()
    write_csv_file(spark.range(0), str(target))
    with pytest.raises(FileExistsError):
        write_csv_file(spark.range(9), str(target))
    assert target.read_text() == '"id"\n'


@pytest.mark.usefixtures("either_reader")
def test_read_typed_applies_schema_by_position(spark, tmp_path):
    (tmp_path / "shop=007").mkdir()
    (tmp_path / "shop=007" / "a.csv").write_bytes(
        b'x,y\r\n1,"a\r\nb",extra\r\n\r\n2.0\r\nx,y\r\n'
    )
    df = read_typed(spark, str(tmp_path), "shop string, n int, text string")
    assert to_multiset(df) == to_multiset(
        [("007", 1, "a\r\nb"), ("007", None, None), ("007", None, "y")]
    )


@pytest.mark.parametrize("split_bytes", [2**20, 23])
def test_line_endings_and_unescaped_quotes_parse_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    raw_to_parsed = {
        'Cable 6" black': 'Cable 6" black',
        '"a\r\nb\rc\nd"': "a\r\nb\rc\nd",
        '"Big" pan': '"Big" pan',
        '"""\n\n,""\n,"': '"\n\n,"\n,',
        '"' + "line\n" * 15 + '"': "line\n" * 15,
    }
    for name, line_ending in {"lf": "\n", "crlf": "\r\n", "cr": "\r"}.items():
        records = [
            "\ufeff",
            "n,text",
            *(f"{i},{raw}" for i, raw in enumerate(raw_to_parsed)),
        ]
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(records).encode())
    df = read_typed(spark, str(tmp_path), "n int, text string")
    assert to_multiset(df) == to_multiset(list(enumerate(raw_to_parsed.values())) * 3)
    records_df = split_records(spark, str(tmp_path / "lf.csv")).filter("row_no > 0")
    assert sorted(rows_of(records_df, "row_no", "record_no")) == list(
        enumerate([3, 4, 8, 9, 13], 1)
    )


@pytest.mark.usefixtures("either_reader")
def test_rejects_unclosed_quotes_and_extra_fields(spark, tmp_path):
    # Synthetic, intentionally malformed CSV files.
    (tmp_path / "open.csv").write_text('name\n"6 pan\n' + "lid\n" * 200)
    (tmp_path / "long.csv").write_text("a,b\n1,2,\n1,2,3\n")
    for name, error_pattern in {
        "open": "still open",
        "long": "line 3 .* more cells",
    }.items():
        with pytest.raises(Exception, match=error_pattern):
            read_as_strings(spark, str(tmp_path / f"{name}.csv")).collect()


def test_single_value_widens_inferred_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c,d,e\n1,1,1,,1\n")
    (tmp_path / "b.csv").write_text(f"a,b,c,d,e\n,NaN,5%,,{2**63}\n")
    types = [dtype for _, dtype in read_inferred(spark, str(tmp_path)).dtypes]
    assert types == ["bigint", "double", "string", "string", "double"]


@pytest.mark.usefixtures("either_reader")
def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="different header"):
        read_as_strings(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "partition_by", [None, [], "category", ["category", "rating_count"]]
)
def test_parquet_overwrite_preserves_values_and_drops_stale_partitions(
    spark, tmp_path, configure, partition_by
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_parquet(
        create_df(spark, "products", [product(category="gone")]),
        str(tmp_path),
        "category",
    )
    rows = [
        product(category=name, rating_count=n) for name in CATEGORIES for n in (1, None)
    ]
    assert to_multiset(
        store(create_df(spark, "products", rows), str(tmp_path), partition_by)
    ) == to_multiset(rows)
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == len(CATEGORIES) * bool(
        partition_by
    )


def test_read_partition_scans_only_requested_category(spark, tmp_path):
    products_df = create_df(
        spark, "products", [product(category=name) for name in CATEGORIES]
    )
    write_parquet(products_df, str(tmp_path), "category")
    for name in CATEGORIES:
        partition_df = read_partition(
            spark, str(tmp_path), PRODUCT_SCHEMA, {"category": name}
        )
        assert rows_of(partition_df) == [product(category=name)]
        assert len(partition_df.inputFiles()) == 1
    assert read_partition(
        spark, str(tmp_path), PRODUCT_SCHEMA, {"category": "?"}
    ).isEmpty()


def test_folder_topic_overwrites_only_resent_batch(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "t")
    for rows in ([(b"1", "x"), (b"2", "y")], [(b"3", "y")]):
        topic.send(
            create_df(spark, "value binary, day string", rows), batch_column="day"
        )
    assert to_multiset(topic.read(spark)) == to_multiset([(b"1",), (b"3",)])


def test_kafka_topic_sends_only_value_column():
    # Placeholder broker address; no connection is made.
    topic = KafkaTopic("broker.example:9092", "t", {"acks": "all"})
    mock_df = MagicMock()
    topic.send(mock_df)
    options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "all",
        "topic": "t",
    }
    mock_df.select.assert_called_with("value")
    writer = mock_df.select().write
    writer.format.assert_called_once_with("kafka")
    writer.format().options.assert_called_once_with(**options)


def test_kafka_topic_consume_matches_feed_messages_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    mock_spark = MagicMock()
    records_df = create_df(spark, schema, [(None, b"{}", 3, 17, START)])
    mock_spark.readStream.format().options().load.return_value = records_df
    # Placeholder broker address; no connection is made.
    messages_df = KafkaTopic("broker.example:9092", "t").consume(mock_spark)
    assert messages_df.dtypes == create_df(spark, "feed_messages", []).dtypes
    assert rows_of(messages_df) == [(3, 17, START, b"{}")]


@pytest.mark.usefixtures("tiny_parts")
def test_versioned_table_prunes_partitions_on_filtered_reads(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id", "timestamp_seconds(nullif(id, 0) * 8640) AS at"
    )
    hash_partitioned, time_partitioned = (
        VersionedTable(
            spark,
            str(tmp_path / str(time_column)),
            "id bigint, at timestamp",
            ["id"],
            time_column,
        )
        for time_column in (None, "at")
    )
    for table in (hash_partitioned, time_partitioned):
        table.replace(df, 0)
        assert len(table.read().inputFiles()) >= 20

    matched_df = hash_partitioned.read(matching=spark.range(7, 8))
    assert rows_of(matched_df, "id") == [(7,)] and len(matched_df.inputFiles()) == 1
    recent_df = time_partitioned.read(since=198 * 8640 * 10**6)
    assert (
        sorted(rows_of(recent_df, "id")) == [(0,), (198,), (199,)]
        and len(recent_df.inputFiles()) == 2
    )


def test_versioned_table_upserts_match_dict_model_across_compactions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_after=3
    )
    rng, expected_states = Random(3), [{}]
    for version in range(8):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        for _ in range(2):
            table.upsert(
                create_df(
                    spark, f"{table.schema}, {TOMBSTONE_COLUMN} boolean", changes
                ),
                version,
            )
        state = expected_states[-1] | {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        expected_states.append(
            {key: value for key, value in state.items() if value is not None}
        )

    assert table.next_version() == 8
    assert len(list(tmp_path.glob("*-full"))) == 3
    for version, state in enumerate(expected_states):
        assert to_multiset(table.read(before=version)) == to_multiset(state.items())
    matched_df = table.read(matching=spark.range(4).toDF("key"))
    assert to_multiset(matched_df) == to_multiset(
        item for item in expected_states[-1].items() if item[0] < 4
    )


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(2), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.range(9).select(F.raise_error("stopped").alias("id")), 1)
    assert to_multiset(table.read()) == to_multiset([(0,), (1,)])
    assert table.next_version() == 1


def test_large_delivery_is_restored_as_part_files_with_headers(spark):
    lines = ["head", *"abcdefghijklmnopqrstuvw"]
    records = [(7, i**9, START, line) for i, line in enumerate(lines)]
    folder = restore_deliveries(
        create_df(spark, "product_csv", records[::-1]), records_per_part=8
    )
    parts = [path.read_text().splitlines() for path in Path(folder).rglob("part-*")]
    assert [part[0] for part in parts] == ["head"] * 3
    assert all(part[1:] == sorted(part[1:]) for part in parts)
    assert sorted(line for part in parts for line in part[1:]) == lines[1:]


def test_replayed_batches_contain_all_rows_in_arrival_order(spark, awkward_tables):
    events_df = read_table(spark, awkward_tables, "product_events").select(
        "received_at", "event_id"
    )
    batches = [
        rows_of(batch_df) for batch_df in iter_arrival_batches(events_df, min_steps=4)
    ]
    assert len(batches) == 4
    assert [row for batch in batches for row in sorted(batch)] == sorted(
        rows_of(events_df)
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
