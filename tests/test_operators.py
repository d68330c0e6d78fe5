"""Tests for the generic operators against brute-force results and under data skew."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfline.functions.numbers import floor_div
from shelfline.operators.cleaning import clean
from shelfline.operators.components import connected_components, group_by_shared_values
from shelfline.operators.joins import attach, broadcast_if_small
from shelfline.operators.running import (
    SLICE_ROWS_SETTING,
    after,
    before,
    with_row_number,
    with_running,
)
from shelfline.operators.skyline import compute_skyline
from shelfline.operators.trailing import with_trailing_minimum
from shelfline.operators.unique import deduplicate_products
from shelfline.sources.folders import list_child_names
from shelfline.workspace import (
    IterationTable,
    get_checkpoint_dir,
    materialize_to_parquet,
)
from tests.frames import to_multiset, create_df, get_physical_plan, product, rows_of


@pytest.fixture(params=[2, 10**9], ids=["sliced", "whole"])
def any_slices(request, configure):
    configure(SLICE_ROWS_SETTING, request.param)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_clean_checks_only_missing_values_and_lower_bounds(spark):
    valid = [
        product(""),
        product(rating=7.0),
        product(discounted_price=math.inf, rating_count=-1),
    ]
    invalid = [product(None), product(product_name=None)]
    invalid += [product(rating=0.0), product(rating=math.nan)]
    cleaned_df = clean(create_df(spark, "products", valid * 2 + invalid))
    assert (
        to_multiset(cleaned_df)
        == to_multiset(clean(cleaned_df))
        == to_multiset(valid * 2)
    )


def test_deduplicate_keeps_highest_rating_count_at_bigint_limits(spark):
    rows = [product(rating_count=count) for count in (-(2**63), 0, 2**63 - 1)]
    assert (
        rows_of(deduplicate_products(create_df(spark, "products", rows))) == rows[-1:]
    )


@pytest.mark.usefixtures("any_slices")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, keys):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 9 + [None, "", f"k{pos}"]),
            pos,
            rng.choice([None, *range(99)]),
        )
        for pos in rng.sample(range(-150, 150), 300)
    ]
    result_df = with_running(
        create_df(spark, "key string, at int, value int", rows),
        keys,
        ["at"],
        total=before(F.sum, "value"),
        high=before(F.max, "value"),
        low=after(F.min, "value"),
    )

    def compute_expected(key, pos, value):
        group = [
            row for row in rows if (row[0] == key or not keys) and row[2] is not None
        ]
        preceding = [r[2] for r in group if r[1] < pos]
        following = [r[2] for r in group if r[1] > pos]
        total = sum(preceding) if preceding else None
        return (
            key,
            pos,
            value,
            total,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert to_multiset(result_df) == to_multiset(compute_expected(*row) for row in rows)


def test_row_number_distributes_hot_key_across_partitions(spark, configure):
    configure(SLICE_ROWS_SETTING, 200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_number(
        spark.range(40_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    correct_df = numbered_df.filter(F.col("place") == F.col("id") + 1)
    assert correct_df.count() == 40_000
    assert largest_task_share(correct_df) < 0.25


def test_join_to_aggregate_uses_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    join_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("key", join_key)
    joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcast_if_small_respects_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    large_df = spark.range(10_000)
    small_df = spark.range(100)
    assert "Broadcast" in get_physical_plan(
        large_df.join(broadcast_if_small(small_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(small_df, limit_bytes=99), "id")
    )


@pytest.mark.usefixtures("any_slices")
@pytest.mark.parametrize("block", [10, 3])
def test_trailing_minimum(spark, block):
    rng = Random(2)
    rows = [
        (n, rng.choice("aab"), rng.randint(-60, 60), rng.random()) for n in range(120)
    ]
    result_df = with_trailing_minimum(
        create_df(spark, "id int, key string, at bigint, value double", rows),
        "low",
        keys=["key"],
        row_id="id",
        value=F.col("value"),
        position=F.col("at"),
        reach=F.col("at") + 10,
        block_of=lambda pos: floor_div(pos, block),
    )

    def compute_window_min(key, pos):
        return min(
            (r[3] for r in rows if r[1] == key and pos - 10 <= r[2] < pos), default=None
        )

    assert to_multiset(result_df) == to_multiset(
        (*row, compute_window_min(row[1], row[2])) for row in rows
    )


@pytest.mark.usefixtures("any_slices")
@pytest.mark.parametrize("grades", [1, 4, 1000])
def test_skyline_returns_non_dominated_rows(spark, grades):
    rng = Random(grades)
    rows = []
    for _ in range(250):
        grade = rng.randrange(grades)
        merit = rng.randrange(9)
        rows.append((rng.choice("aab"), grade + merit + rng.randrange(3), grade, merit))

    def dominates(a, b):
        return (
            a[0] == b[0] and a != b and a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3]
        )

    points_df = create_df(spark, "key string, cost int, grade int, merit int", rows)
    expected = [row for row in rows if not any(dominates(other, row) for other in rows)]
    assert to_multiset(
        compute_skyline(points_df, ["key"], "cost", "grade", "merit")
    ) == to_multiset(expected)


def collect_groups(labels_df):
    members_df = labels_df.groupBy(labels_df.columns[1]).agg(
        F.collect_list(labels_df.columns[0])
    )
    return sorted(sorted(group) for _, group in members_df.collect())


def test_connected_components_handles_long_chains(spark):
    edges = [(n, n + 1) for n in range(3000) if n != 1999] + [(5, 5), (1, 0), (-1, -1)]
    labels_df = connected_components(create_df(spark, "node int, other int", edges))
    assert collect_groups(labels_df) == [list(range(2000)), list(range(2000, 3001))]


def test_iteration_table_deletes_only_its_own_stale_checkpoints(spark):
    external_df = materialize_to_parquet(spark.range(2), "doubling")
    table = IterationTable("doubling")
    df = table.replace(external_df)
    for _ in range(3):
        df = table.replace(df.union(df))
    with pytest.raises(Exception, match="a failed pass"):
        table.replace(
            df.filter(F.assert_true(F.col("id") < 0, "a failed pass").isNull())
        )

    assert (df.count(), external_df.count()) == (16, 2)
    checkpoint_dir = get_checkpoint_dir(spark)
    checkpoints = [
        name
        for name in list_child_names(spark, checkpoint_dir)
        if name.startswith("doubling-")
    ]
    assert (
        sum(
            "_SUCCESS" in list_child_names(spark, f"{checkpoint_dir}/{name}")
            for name in checkpoints
        )
        == 2
    )


def test_group_by_shared_values_excludes_isolated_members(spark):
    edges_df = create_df(
        spark, "member string, value int", zip("abbcdef", [1, 1, 2, 2, 3, 4, 4])
    )
    assert collect_groups(group_by_shared_values(edges_df, "member", "value")) == [
        ["a", "b", "c"],
        ["e", "f"],
    ]
