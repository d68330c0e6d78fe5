"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from shelfline.llm.decontamination import find_contamination
from tests.frames import create_df, get_physical_plan
from tests.llm.samples import (
    assert_added_columns,
    documents,
    generate_words,
    positions_to_spans,
    build_docs_with_edge_cases,
)


def brute_force(docs, items, window):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)

    for _, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "hit_spans": positions_to_spans(hit_positions),
            "item_ids": sorted(matched_ids - {None}),
            "contaminated": bool(hit_positions),
        }


def check(spark, docs, items, window=10):
    benchmark_df = create_df(spark, "item_id long, text string", items)
    result_df = find_contamination(
        documents(spark, docs, "n_hit"), benchmark_df, window
    )
    assert_added_columns(result_df, docs, list(brute_force(docs, items, window)))
    return result_df


def test_matches_long_short_and_edge_case_items_without_python_udfs(
    spark, stored_plans
):
    rng = random.Random(1)
    item = generate_words(rng, 40)
    null_id_item = generate_words(rng, 12)
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[5:20])),
        (9, "Tiny Émile"),
        (3, "solo"),
    ]
    items += [
        (None, " ".join(null_id_item)),
        (4, None),
        (5, "?!"),
        (6, "a b c d e f g"),
        items[0],
    ]
    texts = [
        ", ".join(item).replace("w", "W"),
        " ".join(item[3:12]),
        "_".join(["x", *item[30:]]),
        "TINY\nÉmile, tiny émile",
        "solo",
        "a b c d e f a b c d e f g a b c d",
        " ".join(null_id_item),
        " ".join([*generate_words(rng, 100_000), *item[:15]]),
    ]
    result_df = check(spark, build_docs_with_edge_cases(texts), items)
    for plan in (*stored_plans, get_physical_plan(result_df)):
        assert not re.search("EvalPython|InPandas|InArrow|NestedLoop", plan)


@pytest.mark.parametrize("window", [3, 10])
def test_matches_brute_force_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(generate_words(rng, rng.randrange(60), 2)) for _ in range(80)]
    items = [
        (i, " ".join(generate_words(rng, window + i, 2))) for i in range(window - 1)
    ]
    check(
        spark,
        build_docs_with_edge_cases([*texts, "no " * 40]),
        [*items, (99, "no " * 11)],
        window,
    )


def test_empty_tables(spark):
    check(spark, [], [(1, "an item")])
    check(spark, [(1, "a text")], [])
