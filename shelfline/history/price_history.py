"""An SCD Type 2 price history whose validity intervals are corrected by late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.cleaning import filter_priced_events
from shelfline.operators.joins import attach
from shelfline.operators.running import after, before, with_running
from shelfline.operators.unique import get_first_per_key
from shelfline.schema import to_struct_type
from shelfline.sources.versioned import TOMBSTONE_COLUMN, VersionedTable, earliest
from shelfline.workspace import checkpoint_dataframe

_POINT_SCHEMA = (
    "product_id string, sent_at timestamp, event_id bigint, discounted_price double"
)
_INTERVAL_SCHEMA = (
    "product_id string, version_no bigint, discounted_price double, valid_from timestamp, "
    "valid_to timestamp, event_count bigint"
)


def get_price_points(events: DataFrame) -> DataFrame:
    """Return one price per product and timestamp, from the priced event with the highest id."""
    return (
        filter_priced_events(events)
        .groupBy("product_id", "sent_at")
        .agg(
            F.max("event_id").alias("event_id"),
            F.max_by("discounted_price", "event_id").alias("discounted_price"),
        )
    )


def build_price_intervals(points: DataFrame) -> DataFrame:
    """Collapse each product's consecutive equal prices into validity intervals, numbered from 1.

    ``points`` comes from :func:`get_price_points`. An optional ``weight`` column gives the number
    of consecutive points that a row represents. An optional ``standing`` value on a product's first
    point gives the number of preceding intervals and offsets the version numbers.
    """
    weight = F.col("weight") if "weight" in points.columns else F.lit(1)
    version_offset = (
        F.zeroifnull("standing") if "standing" in points.columns else F.lit(0)
    )
    point = F.struct("sent_at", "discounted_price").alias("point")
    sequenced_points = with_running(
        points.select(
            "product_id",
            point,
            weight.alias("weight"),
            version_offset.alias("standing"),
        ),
        ["product_id"],
        ["point"],
        previous=before(F.max, "point"),
        later_points=after(F.sum, "weight"),
    )
    interval_starts = sequenced_points.filter(
        ~F.col("point.discounted_price").eqNullSafe(F.col("previous.discounted_price"))
    ).select(
        "product_id",
        "point.discounted_price",
        F.col("point.sent_at").alias("valid_from"),
        (F.col("standing") + 1).alias("runs"),
        (F.zeroifnull("later_points") + F.col("weight")).alias("points_left"),
    )
    intervals = with_running(
        interval_starts,
        ["product_id"],
        ["valid_from"],
        earlier_runs=before(F.sum, "runs"),
        valid_to=after(F.min, "valid_from"),
        points_after=after(F.max, "points_left"),
    )
    return intervals.select(
        "product_id",
        (F.zeroifnull("earlier_runs") + F.col("runs")).alias("version_no"),
        "discounted_price",
        "valid_from",
        "valid_to",
        (F.col("points_left") - F.zeroifnull("points_after")).alias("event_count"),
    )


class PriceHistory:
    """The history table under ``base_path``, with the price points needed to split its intervals.

    Merges are idempotent, and batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._points = VersionedTable(
            spark,
            f"{base_path}/points",
            _POINT_SCHEMA,
            ["product_id", "sent_at"],
            "sent_at",
        )
        self._intervals = VersionedTable(
            spark,
            f"{base_path}/intervals",
            _INTERVAL_SCHEMA,
            ["product_id", "version_no"],
            "valid_to",
        )

    def read(self) -> DataFrame:
        """Return all intervals. ``valid_to`` is exclusive, and null for a product's current price."""
        return self._intervals.read()

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events, reading only its products from its earliest ``sent_at`` onward."""
        # Intervals are written last, so points left by an interrupted merge are overwritten.
        version = self._intervals.next_version()
        if version == 0:
            points = checkpoint_dataframe(get_price_points(events))
            self._points.replace(points, version)
            self._intervals.replace(build_price_intervals(points), version)
            return

        # Checkpointing discards partitioning information. Checkpoint before aggregating into
        # points so that the join with the stored points can reuse the aggregation's shuffle.
        batch = checkpoint_dataframe(
            filter_priced_events(events).select(*to_struct_type(_POINT_SCHEMA).names)
        )
        since = earliest(batch, "sent_at")
        stored_points = checkpoint_dataframe(
            self._points.read(before=version, matching=batch, since=since)
        )
        new_points = checkpoint_dataframe(
            _unseen(get_price_points(batch), stored_points)
        )
        rebuild_starts = new_points.groupBy("product_id").agg(
            F.min("sent_at").alias("first_fresh")
        )
        rebuild_starts = checkpoint_dataframe(rebuild_starts)
        stored_intervals = self._intervals.read(
            before=version, matching=rebuild_starts, since=since
        )
        interval_changes = _build_interval_changes(
            stored_intervals, stored_points, new_points, rebuild_starts
        )
        self._points.upsert(new_points, version)
        self._intervals.upsert(interval_changes, version)


def _unseen(incoming_points: DataFrame, stored_points: DataFrame) -> DataFrame:
    """Return the points with a new key or a higher event id than the stored one (``known_id``)."""
    stored_ids = stored_points.select(
        "product_id", "sent_at", F.col("event_id").alias("known_id")
    )
    return incoming_points.join(stored_ids, ["product_id", "sent_at"], "left").filter(
        F.col("known_id").isNull() | (F.col("event_id") > F.col("known_id"))
    )


def _build_interval_changes(
    stored_intervals: DataFrame,
    stored_points: DataFrame,
    new_points: DataFrame,
    rebuild_starts: DataFrame,
) -> DataFrame:
    """Return the rebuilt intervals, plus tombstones for version numbers no longer in use.

    Each product is rebuilt from its earliest new point, whose timestamp is in ``rebuild_starts``.
    Earlier points in the enclosing interval collapse into one seed point, weighted by their count.
    The seed also carries the number of preceding intervals; without a seed there are none.
    """
    product_keys = ["product_id"]
    replay_points = (
        attach(stored_points, rebuild_starts, product_keys)
        .filter("sent_at >= first_fresh")
        .drop("first_fresh")
    )
    stale_intervals = attach(stored_intervals, rebuild_starts, product_keys).filter(
        "valid_to IS NULL OR valid_to >= first_fresh"
    )
    replay_points = checkpoint_dataframe(replay_points)
    stale_intervals = checkpoint_dataframe(
        stale_intervals.drop("valid_to", "first_fresh")
    )
    seed_points = checkpoint_dataframe(
        stale_intervals.groupBy(*product_keys)
        .agg(
            (F.min("version_no") - 1).alias("standing"),
            F.min("valid_from").alias("sent_at"),
            F.min_by("discounted_price", "version_no").alias("discounted_price"),
            F.sum("event_count").alias("events"),
        )
        .join(replay_points.groupBy(*product_keys).count(), product_keys, "left")
        .withColumn("weight", F.col("events") - F.zeroifnull("count"))
    )
    points = (
        replay_points.join(
            new_points.filter("known_id IS NOT NULL"),
            [*product_keys, "sent_at"],
            "left_anti",
        )
        .unionByName(new_points.drop("known_id"))
        .withColumn("weight", F.lit(1))
        .unionByName(seed_points.filter("weight > 0"), allowMissingColumns=True)
    )
    rebuilt_intervals = checkpoint_dataframe(build_price_intervals(points)).withColumn(
        TOMBSTONE_COLUMN, F.lit(False)
    )
    interval_keys = [*product_keys, "version_no"]
    versions = rebuilt_intervals.select(*interval_keys, TOMBSTONE_COLUMN).union(
        stale_intervals.select(*interval_keys, F.lit(True))
    )
    tombstones = get_first_per_key(versions, interval_keys, [TOMBSTONE_COLUMN]).filter(
        F.col(TOMBSTONE_COLUMN)
    )
    return rebuilt_intervals.unionByName(tombstones, allowMissingColumns=True)
