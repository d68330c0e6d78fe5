"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluated_once(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so that columns are computed before any downstream filter.

    Spark pushes a filter below a projection by inlining the projection's expressions into every
    predicate, so a parsed column used in three predicates is parsed four times. Filters are not
    pushed below a generator. This leaves the rows unchanged, needs no shuffle and also works on
    streaming DataFrames.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))
