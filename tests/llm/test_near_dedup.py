"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from shelfline.llm import near_dedup
from shelfline.llm.links import components
from shelfline.llm.near_dedup import ChosenPathConfig, group_near_duplicates
from tests.frames import create_df, rows_of
from tests.llm.samples import (
    assert_added_columns,
    documents,
    generate_words,
    build_docs_with_edge_cases,
)


def brute_force(docs):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and 4 * overlap >= 3 * (len(left) + len(right) - overlap) > 0
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        dict(
            n_shingles=len(shingles),
            component_id=min(groups[doc_id]),
            kept=min(groups[doc_id]) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def check(spark, texts, config=ChosenPathConfig()):
    docs = build_docs_with_edge_cases(texts)
    result_df = group_near_duplicates(documents(spark, docs, "kept"), config)
    assert_added_columns(result_df, docs, brute_force(docs))


def apply_random_edits(rng, words, edit_count):
    words = list(words)
    for i in rng.sample(range(len(words)), edit_count):
        words[i] = generate_words(rng, 1)[0]
    return " ".join(words)


def test_handles_threshold_boundary_transitive_matches_and_extreme_lengths(spark):
    rng = random.Random(1)
    texts = ["One two", "one\nTWO ", "É a", "é a", "one two three"]
    for _ in range(20):
        words = generate_words(rng, 104)
        # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
        texts += [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    chain_words = generate_words(rng, 400)
    long_doc_words = generate_words(rng, 150_000)
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    check(
        spark,
        [
            *texts,
            " ".join(long_doc_words),
            apply_random_edits(rng, long_doc_words, 900),
        ],
    )


@pytest.mark.parametrize(
    "max_depth, task_size", [(2, 1), (16, 45)], ids=["shallow", "deep"]
)
def test_handles_clusters_larger_than_leaf_size(spark, max_depth, task_size):
    rng = random.Random(2)
    base = generate_words(rng, 120)
    passage = generate_words(rng, 40)
    variant = apply_random_edits(rng, base, 6).split()
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(120)]
    texts += [apply_random_edits(rng, variant, 1) for _ in range(40)]
    texts += [
        " ".join(passage + generate_words(rng, rng.randrange(4, 40))) for _ in range(70)
    ]
    check(
        spark,
        texts,
        ChosenPathConfig(leaf_size=16, max_depth=max_depth, task_size=task_size),
    )


def test_finds_near_duplicates_without_branching_despite_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(3)
    passage = generate_words(rng, 24)
    originals = [passage + generate_words(rng, 400) for _ in range(300)]
    texts = [
        *map(" ".join, originals),
        *(apply_random_edits(rng, words, 10) for words in originals[:40]),
    ]
    monkeypatch.setattr(
        near_dedup, "_descend", lambda *_: pytest.fail("a node was branched")
    )
    check(spark, texts, ChosenPathConfig(leaf_size=8))


def test_handles_empty_input(spark):
    assert_added_columns(group_near_duplicates(documents(spark, [])), [], [])


def test_higher_recall_or_lower_similarity_requires_more_trees():
    assert ChosenPathConfig(recall=0.999, max_depth=1).trees() == 5
    assert ChosenPathConfig(recall=0.9).trees() < ChosenPathConfig().trees()
    assert ChosenPathConfig().trees() < ChosenPathConfig(similarity=0.5).trees()


@pytest.mark.parametrize(
    "similarity, recall", [(0.75, 0.9999), (0.75, 0.9), (0.5, 0.99), (1, 0.9)]
)
def test_shared_root_threshold_preserves_recall(similarity, recall):
    config = ChosenPathConfig(similarity, recall=recall)
    rng = np.random.default_rng(4)
    shared_roots = rng.binomial(config.trees(), similarity, 4_000_000)
    shared_leaves = rng.binomial(shared_roots, config.survival())
    detected = (shared_roots >= config.shared_roots()) & (shared_leaves > 0)
    assert detected.mean() >= recall - 3 * np.sqrt((1 - recall) / len(detected))


@pytest.mark.parametrize("task_links", [1000, 0], ids=["one step", "contraction"])
def test_connected_components_are_labeled_by_min_id(spark, task_links):
    edges_df = create_df(
        spark, "a long, b long", [(9, 4), (4, 7), (7, -1), (3, 3), (5, 6), (6, 5)]
    )
    labels = dict(rows_of(components(edges_df, task_links)))
    assert labels == {9: -1, 4: -1, 7: -1, -1: -1, 5: 5, 6: 5}
