"""Quality and toxicity model tests: numerical correctness, held-out accuracy and edge cases."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from shelfline.llm import kneser_ney, toxicity
from shelfline.llm.boosting import BoostingConfig, fit_boosted_trees
from shelfline.llm.kneser_ney import (
    END,
    UNSEEN,
    fit_class_models,
    compute_log_likelihoods,
)
from shelfline.llm.labels import join_labels
from shelfline.llm.quality import fit_quality, score_quality
from shelfline.llm.toxicity import _deduplicate_examples, fit_toxicity, score_toxicity
from tests.frames import to_multiset, create_df, rows_of
from tests.llm.samples import (
    assert_added_columns,
    documents,
    generate_words,
    build_docs_with_edge_cases,
)

EXAMPLE_SCHEMA = "text string, label int"


def test_boosted_trees_learn_xor_and_match_per_tree_traversal():
    rows = np.random.default_rng(1).random((3000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = fit_boosted_trees(
        rows[:2000], labels[:2000], BoostingConfig(trees=20, depth=3)
    )
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.96

    for row in rows[:20]:
        log_odds = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - 7]
        assert forest.probabilities(row[None])[0] == pytest.approx(
            1 / (1 + np.exp(-log_odds))
        )


@pytest.mark.parametrize(
    "broadcast", [3, 2], ids=["all broadcast", "rare token joined"]
)
def test_language_model_probabilities_sum_to_one_and_match_kneser_ney(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(kneser_ney, "_BROADCAST_TOKENS", broadcast)
    counts = [(70, 10, 8, False), (80, 0, 5, True), (UNSEEN, 6, 2, False)]
    models = fit_class_models(
        create_df(
            spark, "token long, ordinary long, toxic long, is_telling boolean", counts
        ),
        create_df(
            spark, "token long, next long, ordinary long, toxic long", [(70, 80, 0, 4)]
        ),
        0.75,
    )
    texts = [text for size in (1, 2) for text in product((70, 80, 90), repeat=size)]
    bigrams = [
        (i, *pair) for i, text in enumerate(texts) for pair in pairwise([*text, END])
    ]
    means_df = compute_log_likelihoods(
        create_df(spark, "id long, token long, next long", bigrams), ["id"], models
    )
    log_probs = np.array(sorted(rows_of(means_df))).T[1:]
    conditional_probs = np.exp(
        2 * log_probs[:, 3:].reshape(2, 3, 3) - log_probs[:, :3, None]
    )
    assert conditional_probs.sum(axis=2) == pytest.approx(np.ones((2, 3)))
    # The token at index 1 has 2 of the toxic class's 12 contexts; both classes total 28, plus 3.
    unigram_prob = 1.25 / 12 + (1 - 1.25 / 12) * 3 / 31
    assert conditional_probs[1, 0, 1] == pytest.approx(
        3.25 / 8 + (1 - 3.25 / 8) * unigram_prob
    )
    assert conditional_probs[0, 0, 1] == pytest.approx(3 / 31)


def test_join_labels_keeps_only_valid_unambiguous_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    docs_df = documents(spark, [(None, "n"), *((i, str(i)) for i in range(7))])
    examples_df = join_labels(
        docs_df, create_df(spark, "doc_id long, toxic int", labels), "toxic"
    )
    assert sorted(rows_of(examples_df)) == [(1, "1", 1), (2, "2", 0)]


def test_quality_model_scores_held_out_and_edge_case_rows(spark):
    rng = random.Random(1)

    def generate_text(is_high_quality, size=60):
        words = generate_words(rng, rng.randrange(size // 2, size), vocabulary=10**9)
        return " ".join(words if is_high_quality else words[:1] * len(words))

    rows = [(generate_text(i % 2), i % 2) for i in range(400)] + [
        (None, 0),
        ("", 0),
        ("x", None),
    ]
    model = fit_quality(create_df(spark, EXAMPLE_SCHEMA, rows), max_rows=90)
    texts = [generate_text(i % 2) for i in range(41)] + [generate_text(True, 400_000)]
    docs = build_docs_with_edge_cases(texts)
    scored_df = score_quality(documents(spark, docs, "quality_score"), model)
    scores = dict(rows_of(scored_df, "text", "quality_score"))
    assert [round(scores[text]) for text in texts] == [0, 1] * 21
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert_added_columns(
        scored_df, docs, [{"quality_score": scores[text]} for _, text in docs]
    )


def test_toxicity_model_classifies_words_phrases_and_edge_case_rows(spark):
    rng = random.Random(1)

    def generate_text(phrase, repeats=2):
        return f" {phrase} ".join(
            " ".join(generate_words(rng, 20, 300)) for _ in range(repeats + 1)
        )

    # Synthetic insults. The second is non-toxic when its words are reversed.
    phrases = ["Grumbleduck", "hat off", "off hat", "fine"]
    examples = [(generate_text(phrases[i % 4]), int(i % 4 < 2)) for i in range(400)]
    examples += [(generate_text("grumbleduck quince"), 1)] * 200 + [
        (None, 0),
        ("", 1),
        ("x", None),
    ]
    model = fit_toxicity(create_df(spark, EXAMPLE_SCHEMA, examples))

    toxic = [
        generate_text("GRUMBLEDUCK!"),
        generate_text("hat off"),
        generate_text("grumbleduck", 10_000),
    ]
    toxic.append(generate_text("fine fine grumbleduck", 3))
    clean = [
        generate_text("off hat"),
        generate_text("quince"),
        "words never seen before",
        generate_text("fine", 10_000),
    ]
    docs = build_docs_with_edge_cases(toxic + clean)
    scored_df = score_toxicity(documents(spark, docs, "is_toxic"), model)
    assert_added_columns(
        scored_df, docs, [{"is_toxic": text in toxic} for _, text in docs]
    )
    assert all(0 < score < 1 for (score,) in rows_of(scored_df, "toxicity_score"))


def test_rare_discriminative_words_and_phrases_affect_scores(spark):
    # Synthetic insults, each making up less than a millionth of the toxic tokens.
    examples = [(f"t{i} zarg u{i}", 1) for i in range(8)]
    examples += [(f"v{i} hat off w{i}", 1) for i in range(8)]
    examples += [(f"a x{i} off y{i} hat z{i}", 0) for i in range(200)]
    model = fit_toxicity(
        create_df(spark, EXAMPLE_SCHEMA, [*examples, ("a " * 8_100_000, 1)])
    )
    texts = ["zarg", "blip", "hat off", "off hat"]
    scored_df = score_toxicity(
        create_df(spark, "text string", [(text,) for text in texts]), model
    )
    log_ratio = scored_df["toxic_log_likelihood"] - scored_df["ordinary_log_likelihood"]
    log_ratios = dict(rows_of(scored_df.select("text", log_ratio.alias("ratio"))))
    assert log_ratios["zarg"] > log_ratios["blip"] + 0.1
    assert log_ratios["hat off"] > log_ratios["off hat"] + 0.1


def test_deduplication_removes_only_verified_near_duplicates(spark):
    rng = random.Random(1)
    template = generate_words(rng, 60)
    original = generate_words(rng, 400)
    distinct = [" ".join(template + generate_words(rng, 30)) for _ in range(40)]
    near_duplicates = [" ".join([*original, f"x{i}"]) for i in range(5)]
    df = create_df(
        spark, EXAMPLE_SCHEMA, [(text, 1) for text in (distinct + near_duplicates) * 2]
    )
    deduplicated = [text for (text,) in rows_of(_deduplicate_examples(df), "text")]
    assert sorted(deduplicated) == sorted([*distinct, near_duplicates[0]])


def test_exact_deduplication_shuffles_only_candidate_duplicates(spark, stored_plans):
    rows = [
        ("alone", 0),
        ("twice", 0),
        ("twice", 0),
        ("twice", 1),
        (None, 1),
        ("", 1),
        ("x", None),
    ]
    result_df = _deduplicate_examples(create_df(spark, EXAMPLE_SCHEMA, rows))
    assert to_multiset(result_df) == to_multiset(
        [(0, "alone"), (0, "twice"), (1, "twice"), (1, "")]
    )
    (plan,) = (
        plan for plan in stored_plans if re.search(r"Exchange hashpart.*text#", plan)
    )
    assert "LeftSemi" in plan.partition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize(
    "limit, screened",
    [(10_000, [True, True]), (30, [False, True]), (0, [False, False])],
)
def test_non_discriminative_bigrams_are_filtered_before_shuffle(
    spark, monkeypatch, limit, screened
):
    rng = random.Random(1)
    common_prefix = " ".join(f"g{i}" for i in range(50))
    # Synthetic insults, plus non-toxic uses of the same words.
    phrases = ["zarg", "zarg hat off", "zarg pie", *["off hat"] * 12, "hat off hat"]
    rows = [
        (
            " ".join([common_prefix, phrases[i % 16], *generate_words(rng, 40, 1000)]),
            int(i % 16 < 2),
        )
        for i in range(1600)
    ]
    df = create_df(spark, EXAMPLE_SCHEMA, [*rows, ("", 0), ("zarg", 1)])
    association = toxicity._class_association(1401, 201)
    count_ngrams = toxicity._counted
    shuffle_inputs = []
    tokens_df = (
        count_ngrams(df, ["token"])
        .withColumn("is_telling", association > 0)
        .checkpoint()
    )
    bigrams_df = (
        count_ngrams(df, kneser_ney.BIGRAM)
        .withColumn("leaning", association)
        .checkpoint()
    )
    discriminative_tokens_df = tokens_df.filter("is_telling").select(
        "token", "is_telling"
    )
    expected_df = toxicity._select_discriminative_bigrams(
        bigrams_df, discriminative_tokens_df
    )

    def count_ngrams_spy(
        subset_df, ngram_cols, before_shuffle=lambda partial_df: partial_df
    ):
        def capture_shuffle_input(partial_df):
            shuffle_inputs.append(before_shuffle(partial_df))
            return shuffle_inputs[-1]

        return count_ngrams(subset_df, ngram_cols, capture_shuffle_input)

    monkeypatch.setattr(toxicity, "_BROADCAST_BIGRAMS", limit)
    monkeypatch.setattr(toxicity, "_counted", count_ngrams_spy)
    assert to_multiset(
        toxicity._count_candidate_bigrams(df, tokens_df, association)
    ) == to_multiset(expected_df)
    assert set(rows_of(expected_df, "leaning")) == {(-1,), (0,), (1,)}
    assert [
        input_df.count() < bigrams_df.count() / 20 for input_df in shuffle_inputs[1:]
    ] == screened


@pytest.mark.parametrize(
    "fit, score, column",
    [
        (fit_quality, score_quality, "quality_score"),
        (fit_toxicity, score_toxicity, "toxicity_score"),
    ],
)
def test_handles_empty_inputs_and_single_class_training_data(spark, fit, score, column):
    docs_df = documents(spark, [(1, "a text"), (2, None)])
    empty_model = fit(create_df(spark, EXAMPLE_SCHEMA, []))
    assert rows_of(score(docs_df, empty_model), column) == [(0.5,), (0.5,)]
    assert_added_columns(score(documents(spark, []), empty_model), [], [])
    single_class_model = fit(
        create_df(spark, EXAMPLE_SCHEMA, [("a text", 0), ("another", 0)])
    )
    assert all(
        value < 0.5 for (value,) in rows_of(score(docs_df, single_class_model), column)
    )
