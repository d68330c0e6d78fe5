"""A star schema of the weekly snapshots, for the dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.history.downloads import (
    date_array,
    deduplicate_snapshots,
    get_snapshot_dates,
    snapshot_date_in,
)
from shelfline.operators.joins import attach
from shelfline.operators.running import with_row_number
from shelfline.schema import DOUBLE_COLUMNS, NUMBER_COLUMNS, PRODUCT_COLUMNS
from shelfline.sources.parquet import store
from shelfline.sources.versioned import VersionedTable
from shelfline.workspace import checkpoint_dataframe

_FACT_KEY_COLUMNS = ["snapshot_date", "product_key", "category_key"]
_FACT_SCHEMA = (
    "snapshot_date date, product_key bigint, category_key bigint, "
    f"{', '.join(f'{name} double' for name in DOUBLE_COLUMNS)}, rating_count bigint"
)
_PRODUCT_SCHEMA = (
    "product_key bigint, product_id string, product_name string, category string, "
    "valid_from date, valid_to date"
)
_VERSION_KEY_COLUMNS = ["product_id", "valid_from"]


class Warehouse:
    """A fact table with category and product dimensions, stored under ``base_path``.

    The fact grain is one row per snapshot and product. The product dimension is SCD Type 2 on name
    and category. Surrogate keys are sequential and never change. A load commits by writing its
    dates last, so an interrupted load is invisible to readers and can be rerun.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._facts = f"{base_path}/facts"
        self._categories = VersionedTable(
            spark,
            f"{base_path}/categories",
            "category_key bigint, category string",
            ["category"],
        )
        self._products = VersionedTable(
            spark, f"{base_path}/products", _PRODUCT_SCHEMA, _VERSION_KEY_COLUMNS
        )
        self._dates = VersionedTable(spark, f"{base_path}/dates", "snapshot_date date")

    def read(self) -> DataFrame:
        """Return all facts with their dimensions. ``valid_to`` is null for current product versions."""
        load_count = self._dates.next_version()
        paths = (f"{self._facts}/{load_id}" for load_id in range(load_count))
        facts = self._spark.read.schema(_FACT_SCHEMA).parquet(*paths)
        return self._joined(facts, load_count).select(
            *_FACT_KEY_COLUMNS, *PRODUCT_COLUMNS, "valid_from", "valid_to"
        )

    def load(self, snapshots: DataFrame) -> None:
        """Append the snapshots not yet loaded. They must be later than all loaded snapshots."""
        loaded_dates = get_snapshot_dates(self._dates.read())
        new_dates = sorted(set(get_snapshot_dates(snapshots)).difference(loaded_dates))
        if not new_dates:
            return
        if loaded_dates and new_dates[0] < loaded_dates[-1]:
            raise ValueError(
                f"the download of {new_dates[0]} comes after that of {loaded_dates[-1]}"
            )

        load_id = self._dates.next_version()
        batch = checkpoint_dataframe(
            deduplicate_snapshots(snapshots.filter(snapshot_date_in(new_dates)))
        )
        self._add_categories(batch, load_id)
        facts = attach(
            self._add_versions(batch, load_id), self._categories.read(), ["category"]
        )
        facts = store(
            facts.select(*_FACT_KEY_COLUMNS, *NUMBER_COLUMNS),
            f"{self._facts}/{load_id}",
        )

        match_counts = (
            self._joined(facts, load_id + 1).groupBy(*_FACT_KEY_COLUMNS).count()
        )
        if match_counts.filter("count = 1").count() != batch.count():
            raise RuntimeError(
                "some facts do not find exactly one row in each dimension"
            )
        all_dates = F.explode(date_array(loaded_dates + new_dates)).alias(
            "snapshot_date"
        )
        self._dates.replace(
            self._spark.range(1, numPartitions=1).select(all_dates), load_id
        )

    def _joined(self, facts: DataFrame, load_count: int) -> DataFrame:
        products = self._products.read(before=load_count).drop("category")
        categories = self._categories.read(before=load_count)
        return attach(facts.join(products, "product_key"), categories, ["category_key"])

    def _add_categories(self, batch: DataFrame, load_id: int) -> None:
        existing = self._categories.read(before=load_id)
        new_categories = (
            batch.select("category").distinct().join(existing, "category", "left_anti")
        )
        self._categories.upsert(
            _assign_surrogate_keys(
                new_categories, "category_key", ["category"], existing
            ),
            load_id,
        )

    def _add_versions(self, batch: DataFrame, load_id: int) -> DataFrame:
        """Upsert SCD Type 2 product versions and return the batch with its ``product_key``."""
        current = self._products.read(before=load_id, matching=batch).filter(
            "valid_to IS NULL"
        )
        current = current.withColumnRenamed("valid_from", "snapshot_date").drop(
            "valid_to"
        )
        product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
        tracked_attributes = F.struct("product_name", "category")
        snapshot_date = F.col("snapshot_date")
        is_version_start = ~tracked_attributes.eqNullSafe(
            F.lag(tracked_attributes).over(product_window)
        )
        versioned_rows = checkpoint_dataframe(
            batch.unionByName(current, allowMissingColumns=True)
            .withColumn("valid_from", F.when(is_version_start, snapshot_date))
            .withColumn("valid_from", F.max("valid_from").over(product_window))
        )
        versions = versioned_rows.filter(snapshot_date == F.col("valid_from"))
        versions = versions.withColumn(
            "valid_to", F.lead(snapshot_date).over(product_window)
        )
        is_new = F.isnull("product_key")
        existing = self._products.read(before=load_id)
        new_versions = _assign_surrogate_keys(
            versions.filter(is_new), "product_key", _VERSION_KEY_COLUMNS, existing
        )
        expired_versions = versions.filter(~is_new & F.isnotnull("valid_to"))
        self._products.upsert(new_versions.unionByName(expired_versions), load_id)
        key_lookup = self._products.read(matching=batch).select(
            *_VERSION_KEY_COLUMNS, "product_key"
        )
        return (
            versioned_rows.filter(is_new)
            .drop("product_key")
            .join(key_lookup, _VERSION_KEY_COLUMNS)
        )


def _assign_surrogate_keys(
    df: DataFrame, key: str, order_by: list[str], existing: DataFrame
) -> DataFrame:
    """Assign sequential surrogate keys, starting after the highest key in ``existing``."""
    max_key = existing.agg(F.zeroifnull(F.max(key))).first()[0]
    return with_row_number(df.drop(key), [], order_by, key).withColumn(
        key, F.col(key) + max_key
    )
