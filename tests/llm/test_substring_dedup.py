"""Tests for repeated passage removal against a brute-force index of all word n-grams."""

import random
import re

import pytest

from shelfline.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    assert_added_columns,
    documents,
    generate_words,
    positions_to_spans,
    build_docs_with_edge_cases,
)


def brute_force(docs, window):
    def get_ngrams(text):
        words = (text or "").encode().split()
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_id_by_ngram = {}
    for doc_id, text in docs:
        for words in get_ngrams(text) if doc_id is not None else ():
            min_id_by_ngram[words] = min(min_id_by_ngram.get(words, doc_id), doc_id)

    for doc_id, text in docs:
        indexed_ngrams = enumerate(get_ngrams(text) if doc_id is not None else ())
        duplicate_starts = [
            i for i, words in indexed_ngrams if min_id_by_ngram[words] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        leading_space, *words = re.split(r"(\S+\s*)", text or "", flags=re.ASCII)
        words = words[::2]
        yield {
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "removed_spans": positions_to_spans(removed_positions),
            "kept_text": leading_space
            + "".join(
                word for i, word in enumerate(words) if i not in removed_positions
            ),
        }


def check(spark, texts, window=50, **options):
    docs = build_docs_with_edge_cases(texts)
    result_df = remove_repeated_passages(
        documents(spark, docs, "n_words"), window, **options
    )
    expected = list(brute_force(docs, window))
    assert_added_columns(result_df, docs, expected)
    assert (
        0
        < sum(row["n_removed"] for row in expected)
        < sum(row["n_words"] for row in expected)
    )


def test_handles_overlapping_periodic_and_very_long_texts(spark):
    rng = random.Random(1)
    source = generate_words(rng, 300)
    long_doc_words = generate_words(rng, 200_000)
    texts = [
        " ".join(source),
        "\n\t".join(source[:120]),
        " ".join(source[251:]),
        "a\xa0b",
    ]
    for _ in range(25):
        start = rng.randrange(250)
        passage = source[start : start + rng.choice([49, 50, 51, 90])]
        texts.append(
            "  ".join(["", *generate_words(rng, 30), *passage, *generate_words(rng, 5)])
        )
    texts += [
        "la " * 400,
        "la " * 60 + "end",
        "x " + "la di da " * 90,
        "di da la " * 20,
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[32_700:32_900]),
        " ".join(generate_words(rng, 60) * 2),
    ]
    check(spark, texts)


@pytest.mark.parametrize("shard_rows", [25_000, 12], ids=["whole", "crowded"])
def test_handles_small_vocabulary(spark, shard_rows):
    rng = random.Random(2)
    texts = [
        " ".join(generate_words(rng, rng.randrange(50), vocabulary=3))
        for _ in range(50)
    ]
    check(spark, texts + texts[5:6] * 40, window=7, shard_rows=shard_rows)


def test_handles_empty_input(spark):
    assert_added_columns(remove_repeated_passages(documents(spark, [])), [], [])
