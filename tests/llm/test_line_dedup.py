"""Tests for patience diff and removal of the duplicate line blocks it matches."""

import random
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from shelfline.llm.line_dedup import remove_duplicate_blocks
from shelfline.llm.patience import find_matching_blocks
from tests.llm.samples import (
    assert_added_columns,
    documents,
    positions_to_spans,
    slow_test_settings,
)


def lcs_length(old, new):
    lengths = [0] * (len(new) + 1)
    for item in old:
        prev_lengths, lengths = lengths, [0]
        for i, other in enumerate(new):
            lengths.append(
                max(prev_lengths[i] + (item == other), prev_lengths[i + 1], lengths[-1])
            )
    return lengths[-1]


@slow_test_settings
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_finds_ordered_matching_blocks_when_inputs_overlap(old, new):
    blocks = find_matching_blocks(old, new)
    prev_ends = (0, 0)
    for old_start, new_start, length in blocks:
        assert (
            old[old_start : old_start + length] == new[new_start : new_start + length]
        )
        assert old_start >= prev_ends[0] and new_start >= prev_ends[1]
        prev_ends = old_start + length, new_start + length
    assert bool(blocks) == bool(set(old) & set(new))


@slow_test_settings
@given(
    st.lists(st.integers(0, 30), unique=True), st.lists(st.integers(0, 30), unique=True)
)
def test_unique_lines_align_as_a_longest_common_subsequence(old, new):
    assert sum(length for *_, length in find_matching_blocks(old, new)) == lcs_length(
        old, new
    )


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert find_matching_blocks("a---", "---a") == [(0, 3, 1)]


def letters_to_lines(letters):
    """Expand each letter to a line of 120 bytes if uppercase, else 40. Spaces become blank lines."""
    return "\n".join(
        letter.strip() * (120 if letter.isupper() else 40) for letter in letters
    )


def check(spark, cases, **options):
    docs, expected = [], []
    for doc_id, text, removed_positions in cases:
        lines = text.split("\n") if text else []
        kept_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_positions
        )
        docs.append((doc_id, text))
        counts = dict(n_lines=len(lines), n_removed=len(removed_positions))
        expected.append(
            dict(
                **counts,
                removed_spans=positions_to_spans(removed_positions),
                kept_text=kept_text,
            )
        )
    result_df = remove_duplicate_blocks(documents(spark, docs, "kept_text"), **options)
    assert_added_columns(result_df, docs, expected)


def test_removes_duplicate_blocks_from_later_documents(spark):
    long_doc_lines = [f"line {number} of a very long text" for number in range(40_000)]
    cases = [
        (1, letters_to_lines("abcDefg"), set()),
        (2, letters_to_lines("xabcyDzef"), {1, 2, 3, 5}),
        (3, letters_to_lines(" ab c "), {1, 2, 3, 4}),
        (4, letters_to_lines("efg").replace("\n", " \r\n"), {0, 1, 2}),
        (5, letters_to_lines("HqH"), set()),
        (6, letters_to_lines("DH"), {0, 1}),
        (7, letters_to_lines("J"), set()),
        (7, letters_to_lines("J"), set()),
        (7, letters_to_lines("JD"), {1}),
        (None, letters_to_lines("DK"), set()),
        (8, letters_to_lines("K"), set()),
        (9, None, set()),
        (10, "", set()),
        (11, "\n".join(long_doc_lines), set()),
        (
            12,
            "\n".join([*long_doc_lines[:9], "new", *long_doc_lines[10:]]),
            set(range(40_000)) - {9},
        ),
    ]
    check(spark, cases)


def test_keeps_short_boilerplate_and_removes_frequent_blocks(spark):
    footers = [(i, f"text {i}\n" + letters_to_lines("f"), set()) for i in range(20)]
    duplicates = [
        (i, f"text {i}\n" + letters_to_lines("abc"), {1, 2, 3}) for i in range(21, 60)
    ]
    check(
        spark,
        [*footers, (20, letters_to_lines("abc"), set()), *duplicates],
        rare_count=3,
    )


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    earlier_cases = [
        (i, letters_to_lines(letters), set())
        for i, letters in enumerate(["ax", "by", "cz", "pabc"])
    ]
    for rare_count in (100, 1):
        check(
            spark,
            [*earlier_cases, (9, letters_to_lines("qabcr"), {1, 2, 3})],
            rare_count=rare_count,
        )


def test_removes_reordered_and_repeated_blocks(spark):
    cases = [
        (1, letters_to_lines("abcdef"), set()),
        (2, letters_to_lines("defabc"), set(range(6))),
        (3, letters_to_lines("abcxabc"), {0, 1, 2, 4, 5, 6}),
        (4, letters_to_lines("fedcba"), set()),
        (5, letters_to_lines("fedcba"), set(range(6))),
    ]
    check(spark, cases)


def test_removed_blocks_match_brute_force(spark):
    rng, seen, cases = random.Random(1), set(), []
    line_pool = [
        letter * size
        for letter, size in zip("abcdefgh", (1, 9, 20, 30, 50, 50, 99, 100))
    ]
    for doc_id in range(300):
        lines = [f"text {doc_id}", *rng.choices(line_pool, k=rng.randrange(12))]
        spans = combinations(range(len(lines) + 1), 2)
        blocks = {(start, end): tuple(lines[start:end]) for start, end in spans}
        removed_positions = {
            i for span, block in blocks.items() if block in seen for i in range(*span)
        }
        seen.update(block for block in blocks.values() if sum(map(len, block)) >= 100)
        cases.append((doc_id, "\n".join(lines), removed_positions))
    check(spark, cases)


def test_removes_short_block_only_when_entire_documents_match(spark):
    cases = [
        (1, letters_to_lines("abx"), set()),
        (2, letters_to_lines("ab"), set()),
        (3, letters_to_lines("ab"), {0, 1}),
        (4, letters_to_lines(" a b"), {1, 2, 3}),
        (5, letters_to_lines("aby"), set()),
        (6, letters_to_lines("a"), set()),
        (7, "\n", set()),
        (8, "\n", set()),
    ]
    check(spark, cases, rare_count=1)


def test_handles_empty_input(spark):
    check(spark, [])
