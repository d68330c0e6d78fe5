"""Tests for models and estimates: holdout quality against baselines, error bounds, edge cases."""

import zlib
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfline.models.departments import predict_departments, impute_departments
from shelfline.models.forecast import forecast_counts
from shelfline.models.high_rating import train_and_predict_high_ratings
from shelfline.models.list_price import (
    predict_prices,
    train_price_model,
    train_and_predict_prices,
)
from shelfline.models.recommendations import recommend
from shelfline.models.segments import segment_products
from shelfline.plans import models, discover_queries, reports, sql, get_reference_sql
from shelfline.sources.tables import read_table
from tests.comparison import run_sql
from tests.frames import to_multiset, create_df, product, rows_of

QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in discover_queries().items()
    if not get_reference_sql(query)
}


def as_pandas(df):
    return df.toArrow().to_pandas()


def is_held_out(product_id):
    return zlib.crc32(product_id.encode()) % 5 == 0


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL.values(), ids=QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "query",
    [models.missing_category_classifier, models.price_model, models.high_rating_model],
)
def test_predictions_are_finite_for_edge_case_products(spark, awkward_tables, query):
    predictions = as_pandas(query(spark, awkward_tables)).iloc[:, -1]
    assert len(predictions) > 0 and np.isfinite(predictions).all()


def test_department_classifier_beats_majority_class_baseline(spark, sample_tables):
    predictions = as_pandas(models.missing_category_classifier(spark, sample_tables))
    holdout = predictions.dropna(subset="known_department")
    assert holdout.product_id.map(is_held_out).all() and len(holdout) < len(predictions)
    assert predictions.confidence.between(0, 1).all()
    baseline_accuracy = holdout.known_department.value_counts(normalize=True).max()
    assert (
        holdout.predicted_department == holdout.known_department
    ).mean() >= baseline_accuracy + 0.4


def test_department_prediction_ignores_case_and_surrounding_spaces(spark, tmp_path):
    rows = [
        product(f"k{n}", product_name="Acme kettle", category="Home") for n in range(9)
    ]
    rows += [
        product(f"r{n}", product_name="Bolt rake", category="Garden|Tools")
        for n in range(9)
    ]
    impute_departments(create_df(spark, "products", rows), str(tmp_path))
    names_df = create_df(
        spark, "product_name string", [("bolt hoe",), ("  BOLT Hoe ",)]
    )
    first, second = rows_of(
        predict_departments(names_df, str(tmp_path)).drop("product_name")
    )
    assert first == second and first[0] == "Garden"


def test_price_model_beats_median_baseline(spark, sample_tables):
    predictions = as_pandas(models.price_model(spark, sample_tables))
    assert (predictions.held_out == predictions.product_id.map(is_held_out)).all()
    holdout = predictions[predictions.held_out]
    train_median = predictions[~predictions.held_out].actual_price.median()
    model_error, baseline_error = (
        np.abs(np.log(prediction / holdout.actual_price)).mean()
        for prediction in (holdout.predicted_price, train_median)
    )
    assert model_error <= 0.6 * baseline_error


def test_holdout_prices_do_not_leak_into_training(spark, tmp_path):
    def fit_predict(holdout_price):
        rows = [
            product(key, product_name=f"Acme {n % 3}", actual_price=price)
            for n, key in enumerate(map(str, range(40)))
            for price in [holdout_price if is_held_out(key) else 5.0 + n % 3]
        ]
        predictions_df = train_and_predict_prices(
            create_df(spark, "products", rows), str(tmp_path)
        ).predictions
        return dict(rows_of(predictions_df, "product_id", "predicted_price"))

    assert fit_predict(1.0) == pytest.approx(fit_predict(1e6))


def test_price_model_learns_rare_brand_in_large_vocabulary(spark, tmp_path, caplog):
    names = [" ".join(f"w{n}x{m}" for m in range(1000)) for n in range(270)] * 2
    rows = [product(product_name=name) for name in names]
    rows.append(product(product_name="Rarity", actual_price=2000.0))
    train_price_model(
        create_df(spark, "products", rows).coalesce(1), str(tmp_path), max_iterations=5
    )
    assert "had not converged after 5 iterations" in caplog.text

    scoring_df = create_df(
        spark, "products", [product(product_name=name) for name in ("Rarity", "Other")]
    )
    [(rare_price,), (unseen_price,)] = rows_of(
        predict_prices(scoring_df, str(tmp_path)), "predicted_price"
    )
    assert rare_price > 1.2 * unseen_price


def test_high_rating_model_meets_auc_threshold(spark, sample_tables):
    predictions = as_pandas(models.high_rating_model(spark, sample_tables))
    assert (
        predictions.high_chance.between(0, 1).all() and predictions.is_high.isna().any()
    )
    holdout = predictions[predictions.held_out].dropna().astype({"is_high": bool})
    scores = holdout.high_chance.to_numpy()
    assert (scores[holdout.is_high][:, None] > scores[~holdout.is_high]).mean() >= 0.68


def test_models_train_on_constant_features_and_labels(spark, tmp_path):
    products_df = create_df(spark, "products", [product(str(n)) for n in range(20)])
    rating_result = train_and_predict_high_ratings(
        products_df, str(tmp_path / "rating")
    )
    assert rating_result.metrics == {"area_under_roc": None}
    assert set(rows_of(rating_result.predictions, "high_chance")) == {(0.0,)}
    price_result = train_and_predict_prices(products_df, str(tmp_path / "price"))
    assert price_result.metrics == {"mean_log_error": pytest.approx(0)}
    assert impute_departments(products_df, str(tmp_path / "department")).metrics == {
        "accuracy": 1
    }


def test_forecast_beats_last_value_baseline(spark, sample_tables):
    holdout = as_pandas(models.rating_count_forecast(spark, sample_tables)).dropna()
    model_error, baseline_error = (
        (prediction - holdout.actual_count).abs().median()
        for prediction in (holdout.forecast_count, holdout.last_count)
    )
    assert len(holdout) >= 200 and model_error <= 0.75 * baseline_error


def test_forecast_handles_gaps_and_outliers_without_target_leakage(spark):
    counts = {
        "steady": [0, 70, None, 210, None, None, 9999],
        "glitch": [10, 20, 0, 40, 50, 60, None],
        "falling": [90, 50, 10, None, None, None, None],
        "new": [None, None, None, None, 1, 2, 3],
    }
    days = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(7)]
    rows = [
        (day, *product(key, rating_count=count))
        for key, series in counts.items()
        for day, count in zip(days, series)
    ]
    forecast_df = forecast_counts(create_df(spark, "catalog_snapshots", rows), days[-1])
    expected = {"steady": 420, "glitch": 70, "falling": 0}
    assert dict(rows_of(forecast_df, "product_id", "forecast_count")) == pytest.approx(
        expected
    )


def test_segments_are_compact_converged_and_deterministic(
    spark, sample_tables, tmp_path
):
    features_sql = "ln(discounted_price), discount_percentage, rating, ln(rating_count)"
    table = run_sql(
        f"SELECT product_id, {features_sql} FROM {sql.RATED_CATALOGUE}", sample_tables
    )
    features = table.to_pandas().set_index("product_id").sort_index()
    points = (features - features.mean()) / features.std(ddof=0)
    result_df = models.product_segments(spark, sample_tables)
    segments = as_pandas(result_df).set_index("product_id").sort_index()
    centroids = points.groupby(segments.segment_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), segments.segment_no - 1]

    assert list(centroids.index) == list(range(1, 9))
    np.testing.assert_allclose(segments.centre_distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.52 * (points.to_numpy() ** 2).sum()
    repartitioned_df = read_table(spark, sample_tables, "products").repartition(
        5, "rating"
    )
    rerun_df = segment_products(repartitioned_df, str(tmp_path))
    assert to_multiset(rerun_df.drop("centre_distance")) == to_multiset(
        result_df.drop("centre_distance")
    )
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 8


@pytest.mark.parametrize("copies", [1, 9, 300])
@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_up_to_k_distinct_points_get_separate_segments(
    spark, tmp_path, distinct, copies
):
    rows = [product(f"same{n}") for n in range(copies)]
    rows += [
        product(f"odd{n}", discount_percentage=50 + 100.0**-n)
        for n in range(distinct - 1)
    ]
    segments_df = segment_products(create_df(spark, "products", rows), str(tmp_path))
    assert {number for (number,) in rows_of(segments_df, "segment_no")} == set(
        range(1, distinct + 1)
    )


def test_recommendations_beat_popularity_baseline(spark, sample_tables):
    interactions = run_sql(
        f"FROM {sql.links('reviewer_ids', 'reviewer_id')}", sample_tables
    ).to_pandas()
    interactions["draw"] = (
        (interactions.reviewer_id + interactions.product_id)
        .str.encode("utf-8")
        .map(zlib.crc32)
    )
    eligible = interactions[
        interactions.groupby("reviewer_id").draw.transform("size") >= 3
    ]
    holdout = (
        eligible.sort_values(["draw", "product_id"]).groupby("reviewer_id").tail(1)
    )
    training = interactions.drop(holdout.index)
    seen_by_reviewer = training.groupby("reviewer_id").product_id.agg(set)
    interaction_counts = training.groupby("product_id").size()
    popular_ids = interaction_counts.sort_values(ascending=False, kind="stable").index

    result = as_pandas(
        models.reviewer_recommendations(spark, sample_tables)
    ).sort_values("place")
    recs_by_reviewer = dict(iter(result.groupby("reviewer_id")))
    assert recs_by_reviewer.keys() == set(holdout.reviewer_id)
    hit_gain = 0
    for row in holdout.itertuples():
        recs = recs_by_reviewer[row.reviewer_id]
        candidates = [
            key for key in popular_ids if key not in seen_by_reviewer[row.reviewer_id]
        ]
        assert (
            list(recs.place) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert recs.product_id.is_unique and recs.product_id.isin(candidates).all()
        hit_gain += (row.product_id in set(recs.product_id)) - (
            row.product_id in candidates[:10]
        )
    assert hit_gain / len(holdout) >= 0.1


def test_recommendations_fall_back_to_popular_products_until_exhausted(spark):
    pairs = ["ua", "ub", "va", "vc", "wd", "xd", "ye", "za", "zb", "zc"]
    interactions_df = create_df(spark, "reviewer_id string, product_id string", pairs)
    recs_df = recommend(
        interactions_df, create_df(spark, "reviewer_id string", ["u"]), size=4
    )
    assert sorted(rows_of(recs_df, "place", "product_id")) == [
        (1, "c"),
        (2, "d"),
        (3, "e"),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT {sql.DEPARTMENT} AS department,
            CAST(date_trunc('week', {sql.utc_date("sent_at")}) AS DATE) AS week,
            count(DISTINCT product_id) AS n
        FROM product_events WHERE product_id IS NOT NULL AND category IS NOT NULL
        GROUP BY CUBE (department, week)"""
    exact = {
        (r["department"], r["week"]): r["n"]
        for r in run_sql(exact_sql, tables_dir).to_pylist()
    }
    estimates = rows_of(reports.approx_distinct_products(spark, tables_dir))
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        exact, rel=0.05, abs=2
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    events = pd.read_parquet(f"{tables_dir}/product_events.parquet")
    valid_events = events[
        events.discounted_price.between(0, np.inf, inclusive="neither")
    ]
    prices = dict(iter(valid_events.groupby("category").discounted_price))
    estimates = rows_of(reports.approx_price_quantiles(spark, tables_dir))
    assert len(estimates) == 7 * len(prices)
    for category, percentile, count, price in estimates:
        min_rank = (prices[category] < price).sum() + 1
        max_rank = (prices[category] <= price).sum()
        tolerance = 0.005 * count + 1
        assert count == len(prices[category]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
