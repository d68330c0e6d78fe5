"""Test review graph algorithms against brute force, and text analysis on hand-written listings."""

import re
from collections import defaultdict
from functools import reduce
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans import quality, reviews
from shelfline.quality.relisted import build_article_report, match_listings
from shelfline.reviews import neighbours
from shelfline.reviews.influence import compute_pagerank
from shelfline.reviews.links import extract_reviewer_links
from shelfline.reviews.neighbours import find_nearest_neighbours
from shelfline.reviews.themes import extract_department_themes
from shelfline.sources.tables import read_table
from tests.frames import to_multiset, create_df, get_physical_plan, product, rows_of

LINK_SCHEMA = "product_id string, reviewer_id string"
SHUFFLE_BY_PAIR = r"Exchange hashpartitioning\(product_id#\w+, other_id#"


def brute_force_nearest_neighbours(links, size):
    reviewers_by_product = defaultdict(set)
    for product_id, reviewer_id in links:
        reviewers_by_product[product_id].add(reviewer_id)
    for product_id, reviewers in reviewers_by_product.items():
        candidates = sorted(
            (
                -len(reviewers & other_reviewers),
                other_id,
                len(reviewers | other_reviewers),
            )
            for other_id, other_reviewers in reviewers_by_product.items()
            if other_id != product_id and reviewers & other_reviewers
        )
        for rank, (neg_overlap, other_id, union_size) in enumerate(
            candidates[:size], start=1
        ):
            yield product_id, rank, other_id, -neg_overlap, -neg_overlap / union_size


def generate_skewed_links(seed):
    """Generate links with high-degree reviewers, a hub product and many identical reviewer sets."""
    rng = Random(seed)
    links = {
        (f"p{n}", f"u{int(40 * rng.random() ** 3)}")
        for n in range(150)
        for _ in range(4)
    }
    links |= {("p77", f"u{n}") for n in range(40)}
    return sorted(links | {(f"copy{n}", f"v{m}") for n in range(30) for m in range(6)})


@pytest.mark.parametrize(
    "pair_limit, list_limit", [(1, 1000), (8, 1000), (1000, 1000), (5, 3)]
)
def test_nearest_neighbours_are_exact_for_any_limits(spark, pair_limit, list_limit):
    links = generate_skewed_links(pair_limit)
    neighbours_df = find_nearest_neighbours(
        create_df(spark, LINK_SCHEMA, links), 3, pair_limit, list_limit
    )
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_nearest_neighbours(links, 3)
    )


def test_nearest_neighbours_are_exact_on_dense_graph(spark):
    links = [(f"p{n}", f"u{m}") for n in range(30) for m in range(30) if n != m]
    neighbours_df = find_nearest_neighbours(
        create_df(spark, LINK_SCHEMA, links), size=2, pair_limit=3
    )
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_nearest_neighbours(links, 2)
    )


def test_high_degree_reviewers_do_not_cause_all_pairs_join(spark):
    links_df = spark.range(50_000).select(
        F.format_string("p%05d", "id").alias("product_id"),
        F.explode(F.lit(["u1", "u2", "u3"])).alias("reviewer_id"),
    )
    counts_df = (
        find_nearest_neighbours(links_df, size=1)
        .groupBy("other_id", "shared_reviewers")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset(
        [("p00000", 3, 49_999), ("p00001", 3, 1)]
    )


def test_candidate_count_is_bounded_with_few_distinct_reviewer_sets(spark):
    def count_candidates(num_products):
        rng = Random(1)
        links = [
            (f"p{n}", f"u{m}")
            for n in range(num_products)
            for m in rng.sample(range(5), 3)
        ]
        original_meet = neighbours._meet
        candidate_dfs = []

        def capture_candidates(*args, **kwargs):
            candidate_dfs.append(original_meet(*args, **kwargs))
            return candidate_dfs[-1]

        with patch.object(neighbours, "_meet", capture_candidates):
            neighbours_df = find_nearest_neighbours(
                create_df(spark, LINK_SCHEMA, links), pair_limit=20
            )
        assert to_multiset(neighbours_df) == to_multiset(
            brute_force_nearest_neighbours(links, 5)
        )
        return reduce(DataFrame.union, candidate_dfs).count()

    assert count_candidates(1200) == count_candidates(300)


def test_pairs_are_shuffled_once_with_numeric_ids(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    plan = get_physical_plan(
        find_nearest_neighbours(
            create_df(spark, LINK_SCHEMA, generate_skewed_links(1)), pair_limit=1000
        )
    )
    assert re.search(r"hashpartitioning\(product_id#\d+L, \d+\), REPARTITION", plan)
    assert not re.search(SHUFFLE_BY_PAIR, plan)
    assert "Exchange" not in plan[plan.index("Window") : plan.index("partial_sum")]
    assert re.search(r"ReusedExchange .*coalesce\(key#", plan)


@pytest.mark.parametrize("most", [1, 100], ids=["one spread", "all spread"])
def test_popular_product_pairs_are_distributed_across_tasks(spark, monkeypatch, most):
    monkeypatch.setattr(neighbours, "_MAX_POPULAR", most)
    links = [
        (product_id, f"u{n}")
        for n in range(50)
        for product_id in ("hub", "twin", f"p{n}")
    ]
    neighbours_df = find_nearest_neighbours(
        create_df(spark, LINK_SCHEMA, links), list_limit=10
    )
    assert re.search(SHUFFLE_BY_PAIR, get_physical_plan(neighbours_df))
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_nearest_neighbours(links, 5)
    )


def test_nearest_neighbours_with_null_empty_and_duplicate_ids(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = ["", " ", "Z", "a", "p10", "p9", "é", "\uffee", "\U0001f6d2"]
    rows = [(product_id, "u1, u1,,") for product_id in [*ids, None] * 2] + [
        ("a", None),
        ("lone", ""),
    ]
    links_df = extract_reviewer_links(
        create_df(spark, "product_id string, reviewer_ids string", rows)
    )
    expected = to_multiset(
        brute_force_nearest_neighbours([(product_id, "u1") for product_id in ids], 8)
    )
    assert (
        to_multiset(
            find_nearest_neighbours(
                links_df.union(create_df(spark, LINK_SCHEMA, [(None, "u1")])), 8
            )
        )
        == expected
    )
    assert find_nearest_neighbours(create_df(spark, LINK_SCHEMA, [])).isEmpty()


def assert_matches_stationary_distribution(scores_df, links):
    products, reviewers = (sorted(set(nodes)) for nodes in zip(*links))
    adjacency = np.zeros((len(products), len(reviewers)))
    for product_id, reviewer_id in links:
        adjacency[products.index(product_id), reviewers.index(reviewer_id)] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)) @ (
        adjacency / adjacency.sum(axis=0)
    ).T
    expected = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition.T, np.full(len(products), 0.15)
    )
    ids, counts, influence = zip(*sorted(rows_of(scores_df)))
    assert (list(ids), list(counts)) == (products, adjacency.sum(axis=1).tolist())
    np.testing.assert_allclose(influence, expected, rtol=0.004)


def test_pagerank_with_hub_product(spark):
    links = [
        (product_id, f"u{n}") for n in range(300) for product_id in ("hub", f"p{n}")
    ] + [("lone", "v")]
    assert_matches_stationary_distribution(
        compute_pagerank(create_df(spark, LINK_SCHEMA, links)), links
    )


def test_pagerank_on_edge_case_listings(spark, awkward_tables):
    links = rows_of(
        extract_reviewer_links(read_table(spark, awkward_tables, "source_listings"))
    )
    assert_matches_stationary_distribution(
        reviews.product_influence_rank(spark, awkward_tables), links
    )


def test_themes_infer_sentiment_of_words_outside_lexicon(spark):
    # Synthetic review text.
    positive_review = "The blade glides. The lid clicks!"
    negative_review = "The blade glides, but the lid leaks"
    rows = [(f"g{n}", "Cook|Knives", "4.5", positive_review) for n in range(30)]
    rows += [(f"m{n}", "Cook|Pots", "3.0", negative_review) for n in range(3)] * 2
    rows += [(f"b{n}", "Cook|Pots", "3.0", "The lid leaks.") for n in range(7)]
    rows += [
        (None, "Cook", "1", positive_review),
        ("x", None, "1", positive_review),
        ("y", "Cook", "?", positive_review),
    ]
    schema = "product_id string, category string, rating string, review_text string"
    themes = {
        row.theme: row
        for row in extract_department_themes(create_df(spark, schema, rows)).collect()
    }

    assert themes.keys() == {"blade", "lid"}
    assert (themes["blade"].praised_products, themes["blade"].rating_drag) == (33, 0)
    lid = themes["lid"]
    assert (lid.praised_products, lid.criticised_products) == (30, 10)
    assert (lid.typical_praise, lid.typical_complaint) == (
        "The lid clicks",
        "The lid leaks",
    )
    assert lid.department_rating + lid.rating_drag == pytest.approx(4.5)


def test_extracts_themes_without_determiner_and_multiple_per_sentence(spark):
    # Synthetic review text.
    texts = [
        "Battery died fast",
        "The lid and the handle broke",
        "Great lid",
        "A good handle",
    ]
    rows = [
        (f"p{n}", "Cook", "2" if n < 2 else "5", text) for n, text in enumerate(texts)
    ]
    schema = "product_id string, category string, rating string, review_text string"
    themes_df = extract_department_themes(create_df(spark, schema, rows))
    sentiment_counts = rows_of(
        themes_df, "theme", "praised_products", "criticised_products"
    )
    assert sorted(sentiment_counts) == [
        ("battery", 0, 1),
        ("handle", 1, 1),
        ("lid", 1, 1),
    ]


def test_themes_separate_praise_from_complaints_on_sample_listings(
    spark, sample_tables
):
    themes_df = reviews.review_themes(spark, sample_tables)
    excerpts = rows_of(themes_df, "typical_praise", "typical_complaint")
    negative_phrases = ("poor", "flimsy", "let me down", "not as shown", "trouble")
    assert len(excerpts) > 100
    for praise, complaint in excerpts:
        assert praise is None or not any(
            phrase in praise for phrase in negative_phrases
        )
        assert complaint is None or any(
            phrase in complaint for phrase in negative_phrases
        )


def test_matches_relistings_but_not_variants(spark):
    names = {
        "a1": "Acme Zeta 300 Steel Pan (Crème)",
        "a2": " ACME 300 zeta pan, steel - Cre\u0300me",
        "a3": "Acme Zeta 300 Steel Pan (Creme) NEW",
        "colour": "Acme Zeta 300 Steel Pan (Red)",
        "model": "Acme Zeta 310 Steel Pan (Crème)",
        "no colour": "Acme Zeta 300 Steel Pan",
        "gap1": "NA",
        "gap2": "NA",
        "gap3": None,
    }
    rows = [product(key, product_name=name) for key, name in names.items()]
    rows += [
        product("a2", product_name=names["a2"], rating_count=900),
        product("a4", product_name=names["a1"], category=None, rating_count=5000),
        product(
            "elsewhere", product_name=names["a1"], category="Toys", actual_price=3.0
        ),
        product(None, product_name=names["a1"]),
    ]
    matched_df = match_listings(create_df(spark, "products", rows))
    expected = {key: key for key in [*names, "elsewhere"]} | {
        f"a{n}": "a2" for n in (1, 2, 3, 4)
    }
    assert to_multiset(matched_df.select("product_id", "article_id")) == to_multiset(
        expected.items()
    )
    relisted_df = matched_df.filter("is_main AND listings > 1")
    assert rows_of(relisted_df, "product_id", "listings") == [("a2", 4)]
    report_df = build_article_report(matched_df).select(
        "category", "total_products", "relistings"
    )
    assert to_multiset(report_df) == to_multiset(
        [("Home|Kitchen", 6, 3), ("Toys", 1, 0)]
    )


def test_distinguishes_sizes_and_matches_short_or_unspaced_names(spark):
    names = {
        "size 1": "Acme Steamer, 1.2 kg (Black, Size 1)",
        "size 2": "Acme Steamer, 1.2 kg (Black, Size 2)",
        "size 2 again": "Acme 1.2 kg Steamer - Size 2, black",
        "heavier": "Acme Steamer, 2.1 kg (Black, Size 2)",
        "short": "Acme Pan",
        "short again": "ACME pan!",
        "unspaced": "电热水壶白色",
        "unspaced again": "电热水壶（白色）",
    }
    rows = [product(key, product_name=name) for key, name in names.items()]
    rows.append(product("dearer", product_name=names["short"], actual_price=99.0))
    matched_df = match_listings(create_df(spark, "products", rows))
    expected = {key: key.removesuffix(" again") for key in [*names, "dearer"]}
    assert dict(rows_of(matched_df, "product_id", "article_id")) == expected


def test_relisting_rate_is_low_on_sample_products(spark, sample_tables):
    matched_df = quality.match_relisted_products(spark, sample_tables)
    assert 0.005 < matched_df.filter("NOT is_main").count() / matched_df.count() < 0.03
    sizes_df = matched_df.select(
        "article_id", F.regexp_substr("product_name", F.lit(r"Size \d+"))
    )
    assert (
        sizes_df.dropna()
        .distinct()
        .groupBy("article_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
