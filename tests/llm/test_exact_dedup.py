"""Tests for the cuckoo filter and the exact deduplication index built on it."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfline.llm import exact_dedup
from shelfline.llm.cuckoo import CuckooFilter
from shelfline.llm.exact_dedup import ExactIndex, mark_duplicates
from tests.frames import rows_of
from tests.llm.samples import (
    assert_added_columns,
    documents,
    build_docs_with_edge_cases,
)


def brute_force(docs):
    normalized_texts = [
        re.sub(r"\s+", " ", text or "", flags=re.ASCII) for _, text in docs
    ]
    for (doc_id, _), normalized in zip(docs, normalized_texts):
        matching_ids = [
            doc[0] for doc, other in zip(docs, normalized_texts) if other == normalized
        ]
        group = (
            [None]
            if doc_id is None
            else [other for other in matching_ids if other is not None]
        )
        yield {
            "keep_id": min(group),
            "group_size": len(group),
            "kept": min(group) == doc_id,
            "text_sha256": hashlib.sha256(normalized.encode()).hexdigest(),
        }


def keys(seed, count):
    rng = random.Random(seed)
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


def test_filter_has_no_false_negatives_and_few_false_positives():
    inserted_keys = keys(1, 5000)
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(inserted_keys)))
    for key in inserted_keys[:2000]:
        cuckoo_filter.remove(key)
    assert all(key in cuckoo_filter for key in inserted_keys[2000:])
    assert (
        sum(key in cuckoo_filter for key in inserted_keys[:2000] + keys(2, 20_000)) < 10
    )


def test_filter_overflows_only_near_capacity():
    cuckoo_filter = CuckooFilter.sized_for(1000)
    capacity = len(bytes(cuckoo_filter)) // 2
    added_count = list(map(cuckoo_filter.add, keys(3, capacity + 1))).index(False)
    assert 0.9 * capacity < added_count <= capacity
    with pytest.raises(ValueError):
        CuckooFilter.of([7] * 9)


def test_marks_duplicates_in_edge_case_rows(spark):
    long_text = "very long " * 200_000
    texts = [
        "a b",
        "a \r\n\x0b b",
        "A b",
        "c",
        " a b",
        "a\xa0b",
        long_text,
        long_text.replace(" ", "\t"),
    ]
    docs = build_docs_with_edge_cases([*texts, *["hot"] * 100, *map(str, range(200))])
    assert_added_columns(
        mark_duplicates(documents(spark, docs, "kept")), docs, list(brute_force(docs))
    )


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: F.left(text, F.lit(1)).cast("binary")
    )
    marked_df = mark_duplicates(
        documents(spark, [(1, "ab"), (2, "ac"), (3, "ac"), (4, "b")])
    )
    assert dict(rows_of(marked_df, "doc_id", "keep_id")) == {1: 1, 2: 2, 3: 2, 4: 4}


def test_index_supports_resize_delete_and_reload(spark, tmp_path):
    def count_filter_bytes(index):
        return sum(len(slots) for (slots,) in rows_of(index.filters, "slots"))

    small_index, _ = ExactIndex.empty(spark, 2).insert(
        documents(spark, [(900, "0"), (901, "1")])
    )
    large_index, marked_df = small_index.insert(
        documents(spark, [(i, str(i)) for i in range(300)])
    )
    assert sorted(rows_of(marked_df.filter("NOT kept"), "doc_id", "keep_id")) == [
        (0, 900),
        (1, 901),
    ]
    assert count_filter_bytes(small_index) < 2 * 300 < count_filter_bytes(large_index)

    large_index.delete(documents(spark, [(1, "1"), (7, "7"), (8, "absent")])).save(
        str(tmp_path)
    )
    loaded_index = ExactIndex.load(spark, str(tmp_path))
    fingerprints = memoryview(
        b"".join(slots for (slots,) in rows_of(loaded_index.filters, "slots"))
    ).cast("H")
    assert (
        sum(map(bool, fingerprints))
        == loaded_index.keys.count()
        == loaded_index.contents.count()
        == 298
    )

    _, marked_df = loaded_index.insert(
        documents(spark, [(1000 + i, str(i)) for i in range(301)])
    )
    assert sorted(rows_of(marked_df.filter("kept"), "text")) == [
        ("1",),
        ("300",),
        ("7",),
    ]


def test_handles_empty_input(spark):
    assert_added_columns(mark_duplicates(documents(spark, [])), [], [])
