"""Join helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BROADCAST_THRESHOLD_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 32


def attach(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``other`` to ``rows`` on ``keys`` in a way that allows skew join optimisation.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits
    skewed partitions, but only if no other operator relies on the join's shuffles. A plain join to
    an aggregate on the same keys reuses that aggregate's shuffle and would send all rows of a hot
    key to one task. The null-safe comparison forces separate shuffles for the join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys match each other.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = _BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Scan ``rows`` to estimate its size, and add a broadcast hint if within ``limit_bytes``.

    AQE would also detect a small input, but only after shuffling the large side of the join.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    estimated_bytes = rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(rows) if estimated_bytes <= limit_bytes else rows
