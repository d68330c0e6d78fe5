"""Column functions on arrays of spans. A span is the half-open interval ``[start, end)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.llm.corpus import let

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty span array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans.

    With starts and ends sorted independently, a gap lies wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: start > F.nvl(F.get(ends, i - 1), F.lit(-1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: end < F.nvl(F.get(starts, i + 1), end + 1)
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge(starts, ends)
        ),
    )


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the gaps in ``[0, size)`` not covered by sorted, disjoint spans. Gaps may be empty."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(size)), span)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])
