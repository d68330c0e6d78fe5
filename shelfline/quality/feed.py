"""Feed completeness checks: offset gaps, redeliveries and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.times import to_micros, micros_between, period_index
from shelfline.operators.joins import attach, broadcast_if_small
from shelfline.operators.running import before, with_running


def find_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return contiguous offset ranges per partition, with redelivery counts and preceding gaps.

    Uses gaps and islands: within a range, an offset minus the count of earlier offsets is constant.
    """
    offsets = messages.groupBy("partition_id", "msg_offset").agg(
        (F.count("*") - 1).alias("redeliveries"),
        F.max("received_at").alias("received_at"),
    )
    ordered = with_running(
        offsets,
        ["partition_id"],
        ["msg_offset"],
        earlier=before(F.sum, F.lit(1)),
        previous=before(F.max, "msg_offset"),
    )
    offset = F.col("msg_offset")
    return (
        ordered.groupBy("partition_id", (offset - F.zeroifnull("earlier")).alias("run"))
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.sum("redeliveries").alias("redeliveries"),
            F.min_by(offset - F.col("previous") - 1, offset).alias("missing_before"),
            F.max("received_at").alias("last_received_at"),
        )
        .drop("run")
    )


def find_outages(
    events: DataFrame, min_duration: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return the intervals longer than ``min_duration`` in which no events arrived.

    ``held_up_events`` counts the events sent during an outage. A high count indicates a transport
    failure rather than a producer failure.
    """
    # No outage fits inside a min_duration bucket, so only its first and last arrivals matter.
    sent = events.select(
        "event_id", "sent_at", period_index("sent_at", min_duration).alias("slot")
    )
    buckets = with_running(
        events.select(
            "received_at", period_index("received_at", min_duration).alias("slot")
        )
        .unionByName(sent.select("slot"), allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.min("received_at").alias("resumed_at"), F.max("received_at").alias("last")
        ),
        [],
        ["slot"],
        quiet_from=before(F.max, "last"),
    )
    gap_micros = micros_between("quiet_from", "resumed_at")
    outages = buckets.filter(gap_micros > to_micros(min_duration)).select(
        "quiet_from", "resumed_at", (gap_micros / 1e6).alias("quiet_seconds")
    )
    # A bucket overlaps at most two outages: one starting before it and one starting within it.
    candidates = buckets.select(
        "slot", F.explode(F.array("quiet_from", "last")).alias("quiet_from")
    )
    delayed_counts = (
        attach(
            sent, broadcast_if_small(candidates.join(outages, "quiet_from")), ["slot"]
        )
        .filter(
            (F.col("quiet_from") < F.col("sent_at"))
            & (F.col("sent_at") < F.col("resumed_at"))
        )
        .groupBy("quiet_from")
        .agg(F.count_distinct("event_id").alias("held_up_events"))
    )
    return outages.join(delayed_counts, "quiet_from", "left").fillna(
        0, "held_up_events"
    )
