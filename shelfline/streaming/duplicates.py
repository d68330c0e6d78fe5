"""Deduplication of redelivered messages in any arrival order, without a state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.times import DAY, period_index
from shelfline.sources.folders import list_child_names
from shelfline.workspace import checkpoint_dataframe


def deduplicate_messages(
    batch: DataFrame, batch_id: int, id_cols: Sequence[str], state_dir: str
) -> DataFrame:
    """Drop duplicates within a batch, along with messages seen in earlier batches.

    A redelivery matches the original in every column, including ``received_at``. Each batch writes
    its ids to a subdirectory named ``<batch>_<first arrival>_<last arrival>``. Only those whose
    time range overlaps the new batch are read: none for an ordered feed, more for a lagging
    partition. Retrying a batch after a failure gives the same result.
    """
    spark = batch.sparkSession
    received_micros = F.unix_micros("received_at")
    day = period_index("received_at", DAY).alias("day")
    deduped = checkpoint_dataframe(batch.distinct())
    day_ranges = (
        deduped.groupBy(day)
        .agg(F.min(received_micros), F.max(received_micros))
        .collect()
    )
    if not day_ranges:
        return deduped

    def overlaps_batch(name: str) -> bool:
        other_id, start, end = map(int, name.split("_"))
        return other_id < batch_id and any(
            start <= high and low <= end for _, low, high in day_ranges
        )

    day_indices, min_times, max_times = zip(*day_ranges)
    if paths := [
        f"{state_dir}/{name}"
        for name in filter(overlaps_batch, list_child_names(spark, state_dir))
    ]:
        seen_ids = spark.read.schema(deduped.select(*id_cols, day).schema).parquet(
            *paths
        )
        seen_ids = seen_ids.filter(F.col("day").isin(*day_indices))
        new_messages = deduped.join(seen_ids, list(id_cols), "left_anti")
        deduped = checkpoint_dataframe(new_messages.select(*batch.columns))
    output_path = f"{state_dir}/{batch_id}_{min(min_times)}_{max(max_times)}"
    deduped.select(*id_cols, day).write.parquet(output_path, "overwrite")
    return deduped
