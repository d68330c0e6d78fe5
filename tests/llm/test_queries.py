"""Tests for the named queries on sample tables against reference SQL, brute force and held-out labels."""

import hashlib

import duckdb
import numpy as np
import pytest

from shelfline.llm import queries
from shelfline.plans import get_reference_sql
from tests.comparison import assert_same_table
from tests.frames import to_multiset, rows_of
from tests.llm import test_bpe, test_suffix_dedup

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.exact_dedup,
    queries.near_dedup,
    queries.substring_dedup,
]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, small_tables):
    return rows_of(queries.read(spark, small_tables), "doc_id", "text")


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_tables}/{table}.parquet").create(table)
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert_same_table(query(spark, sample_tables).toArrow(), expected)


def test_token_digests_match_reference_encoder(spark, small_tables, docs):
    encoded = test_bpe.build_reference_encoder().encode_ordinary_batch(
        [text for _, text in docs]
    )
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
        for (doc_id, text), ids in zip(docs, encoded)
    ]
    assert to_multiset(queries.bpe_round_trip(spark, small_tables)) == to_multiset(
        expected
    )


def test_suffix_dedup_matches_brute_force(spark, small_tables, docs):
    reference_rows = (row.values() for row in test_suffix_dedup.brute_force(docs, 400))
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes))
        for (doc_id, _), (n_bytes, n_removed, spans, kept_bytes) in zip(
            docs, reference_rows
        )
    ]
    assert to_multiset(queries.suffix_dedup(spark, small_tables)) == to_multiset(
        expected
    )


def test_line_dedup_keeps_first_occurrences_and_empties_duplicate_documents(
    spark, small_tables, docs
):
    kept_text_by_id = dict(
        rows_of(queries.line_dedup(spark, small_tables), "doc_id", "kept_text")
    )
    seen_lines, seen_texts = set(), set()
    for doc_id, text in sorted(docs):
        assert set(text.split("\n")) - seen_lines <= set(
            kept_text_by_id[doc_id].split("\n")
        )
        assert text not in seen_texts or len(text) < 120 or not kept_text_by_id[doc_id]
        seen_lines.update(text.split("\n"))
        seen_texts.add(text)


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.5), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_held_out_balanced_accuracy(spark, sample_tables, query, label, threshold):
    labels_df = queries.read(spark, sample_tables, "labels")
    scores_pdf = (
        query(spark, sample_tables).join(labels_df, "doc_id", "left").toPandas()
    )
    assert len(scores_pdf) == queries.read(spark, sample_tables).count()
    assert (scores_pdf.predicted == (scores_pdf.score >= threshold)).all()
    recall = (
        (scores_pdf.predicted == scores_pdf[label])[scores_pdf.held_out]
        .groupby(scores_pdf[label])
        .mean()
    )
    assert len(recall) == 2 and recall.mean() > 0.85
