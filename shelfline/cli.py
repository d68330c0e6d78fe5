"""The command line. Master, memory and other settings come from Spark's own configuration."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.history.backfill import backfill_reports
from shelfline.history.change_feed import publish_changes
from shelfline.history.compaction import compact_archive
from shelfline.history.warehouse import Warehouse
from shelfline.ingest.deliveries import load_with_quarantine
from shelfline.ingest.listings import rewrite_export
from shelfline.plans import discover_queries
from shelfline.quality.deliveries import audit_deliveries
from shelfline.reports.batch_job import write_reports
from shelfline.reports.leaders import DEFAULT_TOP_RATED_RULE, TopRatedRule
from shelfline.sources.parquet import write_parquet
from shelfline.sources.records import read_records
from shelfline.sources.tables import stream_paths, stream_table
from shelfline.sources.topic import FolderTopic, KafkaTopic, Topic
from shelfline.streaming.activity import SilentProducts, UpdateSessions
from shelfline.streaming.alerts import CataloguePriceCheck, PriceDropAlerts
from shelfline.streaming.archive import CleanArchive, LateEventRouter
from shelfline.streaming.deliveries import DeliveryLoader
from shelfline.streaming.live_reports import LiveCategoryReport, LiveTopRated
from shelfline.streaming.monitoring import BusiestProducts, FeedHealth, WindowMetrics
from shelfline.streaming.publish import Pace, publish_files
from shelfline.streaming.topic_feed import FeedCategoryReport, FeedDecoder

# Each streaming job, with the table in whose layout it takes its input.
_STREAM_JOBS = {
    "load-deliveries": (DeliveryLoader, "product_csv"),
    "decode": (FeedDecoder, "feed_messages"),
    "feed-report": (FeedCategoryReport, "feed_messages"),
    "archive": (CleanArchive, "product_events"),
    "late-events": (LateEventRouter, "product_events"),
    "price-check": (CataloguePriceCheck, "product_events"),
    "price-drops": (PriceDropAlerts, "product_events"),
    "health": (FeedHealth, "product_events"),
    "windows": (WindowMetrics, "product_events"),
    "busiest": (BusiestProducts, "product_events"),
    "live-report": (LiveCategoryReport, "product_events"),
    "live-top-rated": (LiveTopRated, "product_events"),
    "sessions": (UpdateSessions, "product_events"),
    "silences": (SilentProducts, "product_events"),
}


def _get_spark_session() -> SparkSession:
    # Without this, a long-running stream would pile up the checkpoints of all its batches.
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    return SparkSession.getActiveSession() or builder.appName("shelfline").getOrCreate()


def _create_topic(args: argparse.Namespace) -> Topic:
    if args.servers:
        return KafkaTopic(args.servers, args.topic)
    return FolderTopic(args.topic_folder, args.topic)


def _reports(args: argparse.Namespace) -> None:
    """Clean CSV files and store the category report and the top-rated report."""
    rule = TopRatedRule(args.top, args.rating_above, args.count_above)
    write_reports(
        _get_spark_session(), args.source, args.target, rule, args.partition_by
    )


def _rewrite(args: argparse.Namespace) -> None:
    """Preview a downloaded CSV export and rewrite it without loss."""
    rewrite_export(_get_spark_session(), args.source, args.target)


def _validate(args: argparse.Namespace) -> None:
    """Audit CSV files, load their valid records and quarantine the others with a reason."""
    records = read_records(_get_spark_session(), args.source)
    paths = records.select("file_id", "file_path").distinct()
    write_parquet(
        paths.join(audit_deliveries(records), "file_id"), f"{args.target}/audit"
    )
    load_with_quarantine(records, args.target)


def _publish(args: argparse.Namespace) -> None:
    """Publish every row of some CSV files as a time-stamped JSON message."""
    pace = Pace(args.rows_per_step, args.every, args.in_order, args.watch)
    publish_files(
        _get_spark_session(), args.source, _create_topic(args), args.checkpoint, pace
    )


def _backfill(args: argparse.Namespace) -> None:
    """Write the category report of each weekly download into a history table."""
    snapshots = _get_spark_session().read.parquet(args.source)
    backfill_reports(snapshots, args.target, args.first, args.last, args.resume)


def _changes(args: argparse.Namespace) -> None:
    """Publish what changed in the weekly downloads that have not been published yet."""
    publish_changes(
        _get_spark_session().read.parquet(args.source),
        _create_topic(args),
        args.checkpoint,
    )


def _warehouse(args: argparse.Namespace) -> None:
    """Load the weekly downloads that are new into the dashboard's star schema."""
    spark = _get_spark_session()
    Warehouse(spark, args.target).load(spark.read.parquet(args.source))


def _compact(args: argparse.Namespace) -> None:
    """Compact the daily folders of a Parquet archive into few files ordered by product."""
    compact_archive(
        _get_spark_session(), args.archive, args.rows_per_file, args.first, args.last
    )


def _read_input_stream(
    spark: SparkSession, table: str, args: argparse.Namespace
) -> DataFrame:
    if args.servers:
        if table != "feed_messages":
            raise SystemExit(f"{args.job} reads files, not a topic")
        return KafkaTopic(args.servers, args.source).consume(spark)
    if table == "product_csv":
        return stream_paths(spark, args.source)
    return stream_table(spark, args.source, table)


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a folder of arriving files, or on a topic."""
    spark = _get_spark_session()
    job_type, table = _STREAM_JOBS[args.job]
    job = job_type(spark, args.target, args.every)
    if isinstance(job, CataloguePriceCheck) and args.catalogue:
        job.load_catalogue(spark.read.parquet(args.catalogue))
    job.catch_up([_read_input_stream(spark, table, args)]).show()


def _query(args: argparse.Namespace) -> None:
    """Run a named query over a folder of stored tables."""
    result = discover_queries()[args.name](_get_spark_session(), args.tables)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__}")


def _add_topic_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="folder that records what was sent"
    )
    sink = command.add_mutually_exclusive_group(required=True)
    sink.add_argument("--servers", help="Kafka bootstrap servers")
    sink.add_argument("--topic-folder", help="folder that stands in for a broker")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[[argparse.Namespace], None], *names: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for positional in names:
            command.add_argument(positional)
        return command

    reports = add(_reports, "source", "target")
    reports.add_argument(
        "--top",
        type=int,
        default=DEFAULT_TOP_RATED_RULE.size,
        help="length of the list",
    )
    reports.add_argument(
        "--rating-above", type=float, default=DEFAULT_TOP_RATED_RULE.rating_above
    )
    reports.add_argument(
        "--count-above", type=int, default=DEFAULT_TOP_RATED_RULE.count_above
    )
    reports.add_argument(
        "--partition-by", choices=["category"], help="one folder per value"
    )

    add(_rewrite, "source", "target")
    add(_validate, "source", "target")

    publish = add(_publish, "source", "topic")
    _add_topic_options(publish)
    publish.add_argument("--rows-per-step", type=int, default=Pace.rows_per_step)
    publish.add_argument("--every", help="time between steps, such as '10 seconds'")
    publish.add_argument(
        "--in-order", action="store_true", help="sort the rows of each step"
    )
    publish.add_argument(
        "--watch", action="store_true", help="keep waiting for further files"
    )

    backfill = add(_backfill, "source", "target")
    backfill.add_argument(
        "--resume", action="store_true", help="skip the finished dates"
    )

    compact = add(_compact, "archive")
    compact.add_argument("--rows-per-file", type=int, default=2_000_000)
    for dated in (backfill, compact):
        dated.add_argument("--first", type=date.fromisoformat, default=date.min)
        dated.add_argument("--last", type=date.fromisoformat, default=date.max)

    add(_warehouse, "source", "target")
    _add_topic_options(add(_changes, "source", "topic"))

    stream = add(_stream)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("source", help="a folder or, with --servers, a topic")
    stream.add_argument("target", help="folder for the job's tables and checkpoint")
    stream.add_argument("--servers", help="Kafka bootstrap servers")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--catalogue", help="for price-check: Parquet products to load first"
    )

    query = add(_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "tables", help="folder that holds products.parquet and the other tables"
    )
    query.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )

    add(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with an error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    args.run(args)
