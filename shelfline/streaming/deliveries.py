"""Incremental, exactly-once ingestion of delivered CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.functions.numbers import descending_sort_key
from shelfline.ingest.records import parse_by_position
from shelfline.operators.cleaning import clean
from shelfline.operators.evaluation import evaluated_once
from shelfline.operators.unique import get_first_per_key, product_dedup_order
from shelfline.schema import PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shelfline.sources.records import split_records
from shelfline.sources.tables import collect_paths
from shelfline.sources.versioned import VersionedTable
from shelfline.streaming.job import StreamJob
from shelfline.workspace import checkpoint_dataframe

_RECORD_SCHEMA = f"{PRODUCT_SCHEMA}, file_id bigint, delivered_micros bigint"


def _read_delivered_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read typed data records from ``paths``, adding each file's id and delivery time."""

    def extract_from_path(name: str, default: Column) -> Column:
        value = F.regexp_extract("file_path", rf".*/{name}=(-?\d+)/", 1).try_cast(
            "bigint"
        )
        return F.coalesce(value, default).alias(name)

    return parse_by_position(split_records(spark, paths).filter("row_no > 0")).select(
        *PRODUCT_COLUMNS,
        extract_from_path("file_id", F.xxhash64("file_path")),
        extract_from_path("delivered_micros", F.unix_micros("modified_at")),
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return each product's most recently delivered record, with ``records_seen`` summed."""
    order = [
        descending_sort_key("delivered_micros"),
        descending_sort_key("file_id"),
        *product_dedup_order(),
    ]
    latest = get_first_per_key(
        records, ["product_id"], order, total=F.sum("records_seen")
    )
    return latest.withColumn("records_seen", F.col("total")).drop("total")


class DeliveryLoader(StreamJob):
    """Upserts clean records from a stream of CSV file paths into the current products table.

    A file's id and delivery time come from its ``file_id=<id>`` and ``delivered_micros=<micros>``
    partition directories, defaulting to a hash of its path and its modification time.
    A late-arriving file never overwrites data from a more recent delivery.
    """

    @property
    def _products(self) -> VersionedTable:
        return self._table(
            "products", f"{_RECORD_SCHEMA}, records_seen bigint", ["product_id"]
        )

    def read(self) -> DataFrame:
        """Return one row per product, with its source file id and clean record count."""
        return self._products.read().drop("delivered_micros")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._upsert)

    def _upsert(self, files: DataFrame, batch_id: int) -> None:
        if not (paths := collect_paths(files)):
            return
        records = clean(evaluated_once(_read_delivered_records(self.spark, paths)))
        incoming = checkpoint_dataframe(
            _get_latest_records(records.withColumn("records_seen", F.lit(1)))
        )
        existing = self._products.read(before=batch_id, matching=incoming)
        self._products.upsert(
            _get_latest_records(incoming.unionByName(existing)), batch_id
        )
