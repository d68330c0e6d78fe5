"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Sequence

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from tests.frames import to_multiset, create_df, rows_of

Doc = tuple[int | None, str | None]

# Column names that operators use internally, plus one that requires backtick quoting.
CONFLICTING_COLUMNS = ("variant", "found", "label", "seed", "count", "row", "a.b")

# Disable timing checks, since Spark may load the machine while a property test runs.
slow_test_settings = settings(
    deadline=None, suppress_health_check=[HealthCheck.too_slow]
)


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(num_words)]


def build_docs_with_edge_cases(texts: Sequence[str]) -> list[Doc]:
    """Assign random ids to the texts and add nulls, blanks, duplicate rows and duplicate ids."""
    ids = random.Random(0).sample(range(-5, 3 * len(texts)), len(texts))
    docs: list[Doc] = list(zip(ids, texts))
    big_id = 2**62
    blank = [
        (big_id, None),
        (big_id + 1, ""),
        (big_id + 2, " \t\n"),
        (big_id + 3, None),
        (None, None),
    ]
    return [
        *docs,
        *blank,
        docs[1],
        (ids[2], texts[3]),
        (None, texts[0]),
        (None, texts[0]),
    ]


def documents(
    spark: SparkSession, docs: Sequence[Doc], *output_columns: str
) -> DataFrame:
    """Create a documents DataFrame with passthrough columns and stale ``output_columns``."""
    extra_cols = [*CONFLICTING_COLUMNS, *output_columns]
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_cols)]
    )
    rows = [
        (*doc, *[None if doc[0] is None else f"x{doc[0]}"] * len(extra_cols))
        for doc in docs
    ]
    return create_df(spark, schema, rows).repartition(3)


def assert_added_columns(
    df: DataFrame, docs: Sequence[Doc], expected: Sequence[dict]
) -> None:
    """Assert that all input rows and columns are preserved and the expected columns are added."""
    assert len(df.columns) == len(set(df.columns))
    added_cols = list(expected[0]) if expected else []
    actual_rows = rows_of(
        df,
        "doc_id",
        "text",
        *(f"`{name}`" for name in CONFLICTING_COLUMNS),
        *added_cols,
    )
    expected_rows = [
        (
            *doc,
            *[None if doc[0] is None else f"x{doc[0]}"] * len(CONFLICTING_COLUMNS),
            *outputs.values(),
        )
        for doc, outputs in zip(docs, expected, strict=True)
    ]
    assert to_multiset(actual_rows) == to_multiset(expected_rows)


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into half-open ``[start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
