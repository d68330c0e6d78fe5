"""Publish a change feed by diffing consecutive snapshots."""

import logging
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.messages import encode_row
from shelfline.history.downloads import (
    join_previous_snapshot,
    deduplicate_snapshots,
    get_snapshot_dates,
    snapshot_date_in,
)
from shelfline.history.progress import DateCheckpoint
from shelfline.operators.events import add_send_timestamp
from shelfline.schema import PRODUCT_COLUMNS
from shelfline.sources.topic import Topic

log = logging.getLogger(__name__)

CHANGE_SCHEMA = (
    "snapshot_date date, product_id string, change_type string, changed_columns string, "
    "old_price double, new_price double"
)


def changes(snapshots: DataFrame, date_pairs: list[tuple[date, date]]) -> DataFrame:
    """Return the products ``added``, ``removed`` or ``changed`` between each pair of dates."""
    snapshot_date = F.col("snapshot_date")
    filtered_df = snapshots.filter(
        snapshot_date_in(day for pair in date_pairs for day in pair)
    )
    current, previous = F.col("now"), F.col("then")
    changed_columns = (
        F.when(current[name] != previous[name], name) for name in PRODUCT_COLUMNS[1:]
    )
    change_type = (
        F.when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_previous_snapshot(
            deduplicate_snapshots(filtered_df.select(snapshot_date, *PRODUCT_COLUMNS)),
            date_pairs,
        )
        .filter(
            snapshot_date_in(end_date for _, end_date in date_pairs)
            & ~current.eqNullSafe(previous)
        )
        .select(
            snapshot_date,
            "product_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            previous["discounted_price"].alias("old_price"),
            current["discounted_price"].alias("new_price"),
        )
    )


def publish_changes(
    snapshots: DataFrame, topic: Topic, checkpoint_dir: str
) -> list[date]:
    """Send one message per change in the unpublished snapshots and return their dates.

    Published dates are tracked in ``checkpoint_dir``. If the job stops between sending and
    checkpointing, a rerun overwrites those dates' messages in a folder topic but sends duplicates
    to Kafka.
    """
    checkpoint = DateCheckpoint(snapshots.sparkSession, checkpoint_dir)
    published_dates = checkpoint.finished()
    date_pairs = [
        pair
        for pair in pairwise(get_snapshot_dates(snapshots))
        if pair[1] not in published_dates
    ]
    dates = [end_date for _, end_date in date_pairs]
    if dates:
        changes_df = add_send_timestamp(changes(snapshots, date_pairs))
        value = encode_row(changes_df.schema, keep_empty_text=True).alias("value")
        topic.send(
            changes_df.select(value, "snapshot_date"), batch_column="snapshot_date"
        )
        checkpoint.mark(dates, finished=True)
    log.info("published the changes of %d downloads", len(dates))
    return dates
