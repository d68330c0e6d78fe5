import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from shelfline.operators.running import SLICE_ROWS_SETTING
from shelfline.sources.versioned import PART_ROWS_SETTING
from tests import awkward
from tests.frames import get_physical_plan

# The tests run thousands of tiny jobs, so startup overhead matters more than peak throughput.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONFIG)
        # A half-hour UTC offset with DST exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    previous = {}

    def set_value(key, value):
        previous.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_value
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(configure):
    """Lower the slice size so running aggregates split small groups as they would large ones."""
    configure(SLICE_ROWS_SETTING, 3)


@pytest.fixture
def tiny_parts(configure):
    """Lower the partition size so small versioned tables are partitioned like large ones."""
    configure(PART_ROWS_SETTING, 10)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written or checkpointed during a test."""
    plans = []

    def spy_on(cls, method_name, get_df):
        method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrame, "checkpoint", lambda df: df)
    for file_format in ("parquet", "text", "csv"):
        spy_on(DataFrameWriter, file_format, lambda writer: writer._df)
    return plans


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
