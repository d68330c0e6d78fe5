"""Tests for the corpus pipeline: each stage on synthetic cases, and an end-to-end run."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm.queries import read
from shelfline.workspace import materialize_to_parquet
from tests.frames import to_multiset, create_df, rows_of
from tests.llm.samples import generate_words

SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, is_toxic int, row int"


def create_documents_df(spark, docs):
    rows = [
        (doc_id, text, None, text and len(text) or None, "own", 7, 8)
        for doc_id, text in docs
    ]
    return create_df(spark, SCHEMA, rows)


def test_each_stage_affects_only_targeted_documents(spark, sample_tables):
    rng = random.Random(1)
    first, second, third, fourth, fifth = (
        " ".join(generate_words(rng, 80)) for _ in range(5)
    )
    long_text = "\n".join(" ".join(generate_words(rng, 50)) for _ in range(2000))
    benchmark_text = read(spark, sample_tables, "benchmark").first().text
    # Synthetic text built from words that the sample labels mark as toxic.
    toxic_text = "you stupid worthless idiot and pathetic loser"
    unchanged = [
        (1, first),
        (2, None),
        (3, ""),
        (4, long_text),
        (None, first),
        (5, third),
    ]
    partial_duplicate = (6, f"{first}\n{second}")
    near_duplicates = [(7, f"{first} again"), (5, third), (5, f"z {fifth}")]
    exact_duplicate = (8, first)
    contaminated = (9, f"{fourth} {benchmark_text}")
    expected_by_stage = [
        [
            *unchanged,
            partial_duplicate,
            *near_duplicates,
            contaminated,
            exact_duplicate,
        ],
        [*unchanged, (6, second), *near_duplicates, contaminated],
        [*unchanged, (6, second), contaminated],
        [*unchanged, (6, second)],
    ]

    docs_df = create_documents_df(
        spark, [*expected_by_stage[0], (10, toxic_text), (None, toxic_text)]
    )
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize_to_parquet(stage(spark, docs_df, sample_tables), name)
        assert docs_df.schema == create_documents_df(spark, []).schema
        assert to_multiset(docs_df) == to_multiset(
            create_documents_df(spark, expected)
        ), name

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_tables)
    expected = [(doc_id, bool(text), True) for doc_id, text in expected_by_stage[-1]]
    assert to_multiset(
        tokens_df.select("doc_id", F.col("n_tokens") > 0, "round_trip")
    ) == to_multiset(expected)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_empty_input(spark, small_tables, stage):
    assert stage(spark, create_documents_df(spark, []), small_tables).collect() == []


def test_pipeline_retains_most_documents_without_duplicates(spark, small_tables):
    rows = rows_of(corpus_pipeline.run(spark, small_tables), "token_ids", "round_trip")
    assert 0.6 < len(rows) / read(spark, small_tables).count() < 0.95
    assert len({tuple(ids) for ids, _ in rows}) == len(rows) and all(
        round_trip for _, round_trip in rows
    )
