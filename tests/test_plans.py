"""Tests for the physical plans of the core reports and for running queries by name."""

import re

from shelfline.cli import main
from shelfline.plans import discover_queries, reports, steps
from tests.frames import get_physical_plan


def test_top_rated_pushes_down_filters_and_avoids_global_sort(
    spark, small_tables, configure
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    plan = get_physical_plan(reports.top_rated_products(spark, small_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert (
        "GreaterThan(rating,4.5)" in plan and "GreaterThan(rating_count,35000)" in plan
    )


def test_category_report_uses_partial_aggregation_and_single_hash_shuffle(
    spark, small_tables
):
    plan = get_physical_plan(steps.sort_desc(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "SortAggregate" not in plan


def test_top_rated_per_category_applies_group_limit_before_shuffle(spark, small_tables):
    plan = get_physical_plan(reports.top_rated_per_category(spark, small_tables))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_price_quantiles_prune_unused_columns(spark, small_tables):
    plan = get_physical_plan(reports.approx_price_quantiles(spark, small_tables))
    assert "ReadSchema: struct<category:string,discounted_price:double>" in plan


def test_cli_lists_and_runs_queries(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    main(["query", "top_k", small_tables, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 20
