"""The streaming jobs, replayed over the archived feeds with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import sql
from shelfline.schema import DOUBLE_COLUMNS, PRODUCT_COLUMNS, TEXT_COLUMNS
from shelfline.sources.replay import replay_feed
from shelfline.sources.tables import read_table
from shelfline.streaming.activity import SilentProducts, UpdateSessions
from shelfline.streaming.alerts import CataloguePriceCheck, PriceDropAlerts
from shelfline.streaming.archive import CleanArchive, LateEventRouter
from shelfline.streaming.job import StreamJob
from shelfline.streaming.live_reports import LiveCategoryReport, LiveTopRated
from shelfline.streaming.monitoring import BusiestProducts, FeedHealth, WindowMetrics
from shelfline.streaming.topic_feed import FeedCategoryReport, FeedDecoder
from shelfline.workspace import new_folder

_PRICE_COLUMNS = ("event_id", "product_id", "discounted_price", "sent_at")


def _replay_messages(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(replay_feed(read_table(job.spark, data_dir, "feed_messages")))


def _replay_events(job: StreamJob, data_dir: str, *columns: str) -> DataFrame:
    """Replay the product events through a job, pruning to ``columns`` if any are given."""
    events = read_table(job.spark, data_dir, "product_events")
    return job.catch_up(
        replay_feed(events.select(*columns, "received_at") if columns else events)
    )


def _json_field(name: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST(body ->> '{name}' AS {sql_type})"
    return f"if(json_type(body, '{name}') IN ({json_types}), {value}, NULL)"


def _json_number(name: str) -> str:
    number = _json_field(name, "'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")
    return f"if(isfinite({number}), {number}, NULL)"


def _json_text(name: str) -> str:
    return _json_field(name, "'VARCHAR'", "VARCHAR")


_SEND_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?"

_DECODED_MESSAGES = f"""(
    WITH texts AS (
        SELECT DISTINCT partition_id, msg_offset, try(decode(payload)) AS text FROM feed_messages),
    bodies AS (
        SELECT *, if(json_valid(text) AND regexp_matches(text, '^[[:space:]]*[{{]'), text, NULL)
            AS body
        FROM texts)
    SELECT partition_id, msg_offset, body,
        {", ".join(f"{_json_text(name)} AS {name}" for name in TEXT_COLUMNS)},
        {", ".join(f"{_json_number(name)} AS {name}" for name in DOUBLE_COLUMNS)},
        {_json_number("rating_count")} AS count_value,
        if(count_value = floor(count_value), TRY_CAST(count_value AS BIGINT), NULL) AS rating_count,
        {sql.cast_if_matches(_json_text("timestamp"), _SEND_TIME_PATTERN, "TIMESTAMP")} AT TIME ZONE 'UTC'
            AS sent_at
    FROM bodies)"""


def stream_decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode the topic's messages, quarantining malformed ones."""
    job = FeedDecoder(spark, new_folder(spark, "decoder"))
    return _replay_messages(job, data_dir)


STREAM_DECODE_FEED_SQL = f"""
SELECT partition_id, msg_offset,
    CASE WHEN body IS NULL THEN 'bad_payload' WHEN sent_at IS NULL THEN 'bad_time'
        ELSE 'ok' END AS status,
    {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in PRODUCT_COLUMNS)}, sent_at
FROM {_DECODED_MESSAGES}"""


def stream_feed_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the category report directly from the raw topic."""
    job = FeedCategoryReport(spark, new_folder(spark, "feed-report"))
    return _replay_messages(job, data_dir)


STREAM_FEED_CATEGORY_REPORT_SQL = f"""
SELECT category, {sql.REPORT_METRICS} FROM {_DECODED_MESSAGES} WHERE {sql.IS_CLEAN} GROUP BY category"""


def stream_clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the clean events by date, deduplicating retries and redeliveries."""
    return _replay_events(CleanArchive(spark, new_folder(spark, "archive")), data_dir)


STREAM_CLEAN_ARCHIVE_SQL = f"""
SELECT DISTINCT {sql.COLUMNS}, sent_at, {sql.utc_date("sent_at")} AS sent_date
FROM product_events WHERE {sql.IS_CLEAN}"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events that arrive more than ten minutes out of order to a side output."""
    job = LateEventRouter(spark, new_folder(spark, "router"))
    return _replay_events(job, data_dir).select(
        "event_id", "product_id", "sent_at", "newest_sent_at", "behind_micros"
    )


STREAM_LATE_EVENTS_SQL = """
SELECT event_id, product_id, sent_at,
    max(sent_at) OVER (ORDER BY received_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_sent_at,
    epoch_us(newest_sent_at) - epoch_us(sent_at) AS behind_micros
FROM (SELECT DISTINCT * FROM product_events) QUALIFY behind_micros > 600000000"""


def stream_catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events with an unknown product or a price more than 20% off the catalogue price."""
    job = CataloguePriceCheck(spark, new_folder(spark, "price-check"))
    job.load_catalogue(read_table(spark, data_dir, "products"))
    return _replay_events(job, data_dir, *_PRICE_COLUMNS)


STREAM_CATALOG_PRICE_CHECK_SQL = f"""
SELECT event_id, product_id, e.discounted_price, c.discounted_price AS catalog_price,
    CASE WHEN catalog_price IS NULL THEN 'unknown'
        WHEN {sql.to_decimal("e.discounted_price")} < 0.8 * {sql.to_decimal("catalog_price")} THEN 'cheaper'
        WHEN {sql.to_decimal("e.discounted_price")} > 1.2 * {sql.to_decimal("catalog_price")} THEN 'dearer'
    END AS finding
FROM {sql.PRICED_EVENTS} e LEFT JOIN {sql.CATALOGUE} c USING (product_id)
WHERE finding IS NOT NULL"""


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a product's price drops by 10% or more."""
    job = PriceDropAlerts(spark, new_folder(spark, "price-drops"))
    return _replay_events(job, data_dir, *_PRICE_COLUMNS)


STREAM_PRICE_DROP_ALERTS_SQL = f"""
WITH accepted AS (
    SELECT * FROM {sql.PRICED_EVENTS}
    QUALIFY coalesce(sent_at > max(sent_at) OVER (PARTITION BY product_id
        ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT event_id, product_id, sent_at,
    lag(discounted_price) OVER (PARTITION BY product_id ORDER BY sent_at) AS old_price,
    discounted_price AS new_price, 100 * (1 - new_price / old_price) AS drop_percentage
FROM accepted QUALIFY {sql.to_decimal("new_price")} <= 0.9 * {sql.to_decimal("old_price")}"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feed health metrics: volume, redeliveries, invalid events and lag."""
    job = FeedHealth(spark, new_folder(spark, "health"))
    return _replay_events(job, data_dir)


STREAM_FEED_HEALTH_SQL = f"""
WITH events AS (
    SELECT *, greatest(epoch_us(received_at) - epoch_us(sent_at), 0) / 1e6 AS delay,
        count(*) AS copies
    FROM product_events GROUP BY ALL)
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS event_count,
    count(*) FILTER (NOT ({sql.IS_CLEAN})) AS unclean_events,
    avg(delay) AS mean_lag, max(delay) AS max_lag
FROM events GROUP BY hour_start"""


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and prices per department in 1-hour windows sliding every 15 minutes."""
    job = WindowMetrics(spark, new_folder(spark, "windows"))
    return _replay_events(job, data_dir)


STREAM_WINDOW_METRICS_SQL = f"""
WITH events AS (SELECT DISTINCT * FROM product_events WHERE {sql.IS_CLEAN_AND_FINITE})
SELECT to_timestamp((floor(epoch(sent_at) / 900) - back) * 900) AS window_start,
    {sql.DEPARTMENT} AS department, count(*) AS event_count,
    count(DISTINCT product_id) AS distinct_products, avg(discounted_price) AS avg_price,
    min(discounted_price) AS min_price, max(discounted_price) AS max_price
FROM (SELECT *, unnest(range(4)) AS back FROM events) GROUP BY window_start, department"""


def approx_busiest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's heavy hitters without keeping a counter for every product."""
    job = BusiestProducts(spark, new_folder(spark, "busiest"))
    return _replay_events(job, data_dir, "product_id")


def stream_live_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a category report over the latest record for each product."""
    return _replay_events(
        LiveCategoryReport(spark, new_folder(spark, "live-report")), data_dir
    )


STREAM_LIVE_CATEGORY_SUMMARY_SQL = f"""
SELECT category, {sql.REPORT_METRICS} FROM {sql.LATEST_EVENTS} GROUP BY category"""


def stream_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top-rated list over the latest record for each product."""
    return _replay_events(
        LiveTopRated(spark, new_folder(spark, "live-top-rated")), data_dir
    )


STREAM_TOP_RATED_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_count DESC, product_id) AS place, {sql.COLUMNS}, sent_at
FROM {sql.LATEST_EVENTS} WHERE {sql.IS_TOP_RATED} QUALIFY place <= 20"""


def stream_update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each product's updates to detect automated repricing."""
    job = UpdateSessions(spark, new_folder(spark, "sessions"))
    return _replay_events(job, data_dir, *_PRICE_COLUMNS)


STREAM_UPDATE_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (
        PARTITION BY product_id ORDER BY sent_at)) > 1800000000 AS after_pause
    FROM {sql.PRICED_EVENTS}),
sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY product_id ORDER BY sent_at) AS n
    FROM pauses)
SELECT product_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS event_count, min(discounted_price) AS low_price, max(discounted_price) AS high_price
FROM sessions GROUP BY product_id, n"""


def stream_silent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that had no events for more than a week."""
    job = SilentProducts(spark, new_folder(spark, "silences"))
    return _replay_events(job, data_dir, "product_id", "sent_at")


STREAM_SILENT_PRODUCTS_SQL = f"""
SELECT product_id, sent_at AS silent_from,
    lead(sent_at) OVER (PARTITION BY product_id ORDER BY sent_at) AS resumed_at
FROM (SELECT DISTINCT product_id, sent_at FROM product_events WHERE product_id IS NOT NULL)
QUALIFY epoch_us(coalesce(resumed_at, (SELECT max(sent_at) FROM product_events)))
    - epoch_us(silent_from) > {168 * 3600 * 10**6}"""
