"""Rolling minimum over a trailing range, in time linear in the number of rows.

A range join pairs each row with every row in its range, and a sliding window frame rescans the
range for each row; both are quadratic on a hot key. If the axis is split into blocks no wider than
the range, any interval covering a position either starts earlier in the same block, or starts
before the block and ends at or after that position. Each case reduces to a running minimum
(van Herk 1992; Gil and Werman 1993).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.running import after, before, with_running

# Markers at the same position sort as query, start, end, which makes each interval left-open and
# right-closed.
_ASKS, _STARTS, _ENDS = range(3)


def with_trailing_minimum(
    df: DataFrame,
    output_col: str,
    *,
    keys: Sequence[str],
    row_id: str,
    value: Column,
    position: Column,
    reach: Column,
    block_of: Callable[[Column], Column],
    wanted: Column | None = None,
) -> DataFrame:
    """Add the minimum ``value`` of the group's rows whose interval covers the current position.

    Each row covers the interval ``(position, reach]``. The result is null if no interval applies.
    ``block_of`` maps a position to a block number. It must be non-decreasing, and no block may
    extend beyond the ``reach`` of a position inside it. ``wanted`` optionally filters the output;
    all input rows still contribute to the minimum.
    """

    def make_marker(kind: int, block: Column, pos: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("_kind"), block.alias("_block"), pos.alias("_at")
        )

    start = F.col("_start")
    end = F.col("_end")
    first_block = F.col("_first_block")
    later_blocks = F.sequence(
        first_block + 1, F.greatest(block_of(end), first_block + 1)
    )
    markers = F.concat(
        F.array(
            make_marker(_ASKS, first_block, start),
            make_marker(_STARTS, first_block, start),
        ),
        F.transform(later_blocks, lambda block: make_marker(_ENDS, block, end)),
    )
    kind = F.col("_kind")
    exploded = df.withColumns(
        {"_start": position, "_end": reach, "_first_block": block_of(position)}
    ).select(*df.columns, F.inline(markers))
    if wanted is not None:
        exploded = exploded.filter((kind != _ASKS) | wanted)

    payload_cols = [column for column in df.columns if column not in (*keys, row_id)]
    running_minima = with_running(
        exploded.select(
            *keys,
            row_id,
            "_block",
            "_at",
            "_kind",
            F.when(kind != _ASKS, value).alias("_offer"),
            *(
                F.when(kind == _ASKS, F.col(column)).alias(column)
                for column in payload_cols
            ),
        ),
        [*keys, "_block"],
        ["_at", "_kind", row_id],
        _started=before(F.min, F.when(kind == _STARTS, F.col("_offer"))),
        _not_ended=after(F.min, F.when(kind == _ENDS, F.col("_offer"))),
    )
    trailing_min = F.least("_started", "_not_ended")
    return running_minima.filter(kind == _ASKS).select(
        *df.columns, trailing_min.alias(output_col)
    )
