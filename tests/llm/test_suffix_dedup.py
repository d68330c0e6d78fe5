"""Tests for repeated byte sequence removal against a brute-force count of all byte n-grams."""

import random
from collections import Counter
from itertools import groupby

import pytest

from shelfline.llm.suffix_dedup import SuffixIndex, remove_repeated_bytes
from tests.frames import rows_of
from tests.llm.samples import (
    assert_added_columns,
    documents,
    generate_words,
    positions_to_spans,
    build_docs_with_edge_cases,
)


def brute_force(docs, length):
    def get_ngrams(doc_id, text):
        data = (text or "").encode() if doc_id is not None else b""
        return [data[i : i + length] for i in range(len(data) - length + 1)]

    counts = Counter(ngram for doc in docs for ngram in get_ngrams(*doc))
    expected = []
    for doc in docs:
        duplicate_starts = {
            i for i, ngram in enumerate(get_ngrams(*doc)) if counts[ngram] > 1
        }
        runs = positions_to_spans(duplicate_starts)
        removed_positions = {
            i for run in runs for i in range(run["start"], run["end"] + length - 1)
        }
        data = (doc[1] or "").encode()
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        sizes = dict(n_bytes=len(data), n_removed=len(removed_positions))
        expected.append(
            dict(
                **sizes,
                removed_spans=positions_to_spans(removed_positions),
                kept_bytes=kept_bytes,
            )
        )
    return expected


def generate_small_alphabet_texts(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("a\0é", k=rng.randrange(70))) for _ in range(count)]


def test_handles_overlapping_periodic_and_very_long_texts(spark):
    rng = random.Random(1)
    source, long_text = (" ".join(generate_words(rng, size)) for size in (400, 30_000))
    ascii_text = "".join(rng.choices("abcdefgh", k=1200))
    texts = [
        source,
        source[:900],
        ascii_text,
        ascii_text[:399] + "!" + ascii_text[400:800],
    ]
    for _ in range(20):
        start = rng.randrange(2000)
        passage = source[start : start + rng.randrange(330, 600)]
        texts.append(
            " ".join([*generate_words(rng, 40), passage, *generate_words(rng, 3)])
        )
    texts += [
        "z" * 400,
        "y" * 401,
        "la di da " * 300,
        "da la di " * 45,
        long_text,
        long_text[28_000:28_500],
    ]
    docs = build_docs_with_edge_cases([*texts, " ".join(generate_words(rng, 70) * 2)])
    result_df = remove_repeated_bytes(documents(spark, docs, "n_bytes"))
    assert_added_columns(result_df, docs, brute_force(docs, 400))


@pytest.mark.parametrize("shard_rows", [25_000, 9], ids=["whole", "crowded"])
def test_handles_small_alphabet(spark, shard_rows):
    texts = generate_small_alphabet_texts(2, 60)
    docs = build_docs_with_edge_cases(texts + texts[5:6] * 30)
    result_df = remove_repeated_bytes(documents(spark, docs), 11, 2, shard_rows)
    assert_added_columns(result_df, docs, brute_force(docs, 11))


def test_index_merges_equal_sized_levels_and_preserves_sort_order(spark):
    docs = list(enumerate(generate_small_alphabet_texts(3, 150)))
    index, level_sizes = SuffixIndex(length=13, shard_rows=40), []
    for start in range(0, 150, 30):
        index = index.add(documents(spark, docs[start : start + 30]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert index.shards > 8
    assert_added_columns(
        index.remove_from(documents(spark, docs)), docs, brute_force(docs, 13)
    )

    suffix_rows = rows_of(index.levels[0].suffixes, "seed", "rank", "lead", "excerpt")
    ranked = sorted(
        (seed % index.shards, rank, text[offset:])
        for seed, rank, offset, text in suffix_rows
    )
    for _, shard in groupby(ranked, lambda row: row[0]):
        suffixes = [row[2] for row in shard]
        assert suffixes == sorted(suffixes)


def test_handles_empty_input(spark):
    assert_added_columns(remove_repeated_bytes(documents(spark, []), batches=2), [], [])
