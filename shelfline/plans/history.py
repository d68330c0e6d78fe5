"""Catalogue history queries over the weekly snapshots and the archived event feed."""

import math

from pyspark.sql import DataFrame, SparkSession

from shelfline.history import feed_prices, trends
from shelfline.history.backfill import backfill_reports, read_history
from shelfline.history.change_feed import CHANGE_SCHEMA, publish_changes
from shelfline.history.compaction import compact_archive
from shelfline.history.current import CurrentCatalogue
from shelfline.history.downloads import get_snapshot_dates, snapshot_date_in
from shelfline.history.gap_fill import forward_fill_snapshots
from shelfline.history.price_history import PriceHistory
from shelfline.history.warehouse import Warehouse
from shelfline.operators.events import decode
from shelfline.plans import sql
from shelfline.schema import PRODUCT_COLUMNS
from shelfline.settings import get_file_listing_settings, preferring
from shelfline.sources.replay import iter_arrival_batches, restore_archive
from shelfline.sources.tables import read_table
from shelfline.sources.topic import FolderTopic
from shelfline.workspace import new_folder

_CALENDAR = """(
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM catalog_snapshots GROUP BY snapshot_date)"""


def snapshot_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the category report for every snapshot into a history table."""
    output_dir = new_folder(spark, "report-history")
    backfill_reports(read_table(spark, data_dir, "catalog_snapshots"), output_dir)
    return read_history(spark, output_dir)


SNAPSHOT_SUMMARY_BACKFILL_SQL = f"""
SELECT snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, category) AS place,
    category, {sql.REPORT_METRICS}
FROM catalog_snapshots WHERE {sql.IS_CLEAN} GROUP BY snapshot_date, category"""


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products added, removed or changed in each snapshot, and read the topic back."""
    output_dir = new_folder(spark, "change-feed")
    topic = FolderTopic(output_dir, "changes")
    publish_changes(
        read_table(spark, data_dir, "catalog_snapshots"),
        topic,
        f"{output_dir}/progress",
    )
    return decode(topic.read(spark), CHANGE_SCHEMA)


SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH kept AS {sql.SNAPSHOT_CATALOGUE}, calendar AS {_CALENDAR},
later AS (SELECT * FROM kept JOIN calendar USING (snapshot_date) WHERE previous_date IS NOT NULL),
earlier AS (
    SELECT kept.* REPLACE (calendar.snapshot_date AS snapshot_date)
    FROM kept JOIN calendar ON kept.snapshot_date = previous_date)
SELECT snapshot_date, product_id,
    CASE WHEN b.rating IS NULL THEN 'added' WHEN a.rating IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    nullif(concat_ws(',',
        {", ".join(f"if(a.{name} <> b.{name}, '{name}', NULL)" for name in PRODUCT_COLUMNS)}
    ), '') AS changed_columns,
    b.discounted_price AS old_price, a.discounted_price AS new_price
FROM later a FULL JOIN earlier b USING (snapshot_date, product_id)
WHERE change_type <> 'changed' OR changed_columns IS NOT NULL"""


def top_rated_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that enter, stay in or leave the top-rated list each week."""
    return trends.get_top_rated_changes(
        read_table(spark, data_dir, "catalog_snapshots")
    )


TOP_RATED_CHURN_SQL = f"""
WITH lists AS (
    SELECT snapshot_date, product_id, row_number() OVER (
        PARTITION BY snapshot_date ORDER BY rating_count DESC, product_id) AS place
    FROM {sql.SNAPSHOT_CATALOGUE} WHERE {sql.IS_TOP_RATED} QUALIFY place <= 20),
earlier AS (
    SELECT calendar.snapshot_date, product_id, place AS previous_place
    FROM lists JOIN {_CALENDAR} calendar ON lists.snapshot_date = previous_date)
SELECT snapshot_date, product_id, place, previous_place,
    CASE WHEN previous_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'left'
        ELSE 'stayed' END AS movement
FROM lists FULL JOIN earlier USING (snapshot_date, product_id)"""


def rating_count_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per week and category, ranked by new ratings per day."""
    return trends.get_fastest_growing_products(
        read_table(spark, data_dir, "catalog_snapshots")
    )


RATING_COUNT_MOVERS_SQL = f"""
WITH rises AS (
    SELECT *, rating_count - lag(rating_count) OVER product AS new_ratings,
        new_ratings / (snapshot_date - lag(snapshot_date) OVER product) AS ratings_per_day
    FROM {sql.SNAPSHOT_CATALOGUE} WINDOW product AS (PARTITION BY product_id ORDER BY snapshot_date))
SELECT snapshot_date, category, row_number() OVER (
        PARTITION BY snapshot_date, category ORDER BY ratings_per_day DESC, product_id) AS place,
    product_id, new_ratings, ratings_per_day
FROM rises WHERE new_ratings > 0 QUALIFY place <= 5"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained price index per category, controlling for product mix changes."""
    return trends.price_index(read_table(spark, data_dir, "catalog_snapshots"))


CATEGORY_PRICE_INDEX_SQL = f"""
WITH kept AS {sql.SNAPSHOT_CATALOGUE}, calendar AS {_CALENDAR},
links AS (
    SELECT a.category, a.snapshot_date, count(*) AS matched,
        geomean(a.discounted_price / b.discounted_price) AS link
    FROM kept a JOIN calendar USING (snapshot_date) JOIN kept b
        ON (b.snapshot_date, b.product_id, b.category) = (previous_date, a.product_id, a.category)
    GROUP BY 1, 2),
grid AS (
    SELECT category, unnest((SELECT list(snapshot_date) FROM calendar)) AS snapshot_date
    FROM (SELECT DISTINCT category FROM kept))
SELECT category, snapshot_date, coalesce(matched, 0) AS matched_products,
    coalesce(link, 1) AS price_link,
    100 * product(price_link) OVER (PARTITION BY category ORDER BY snapshot_date) AS price_index
FROM grid LEFT JOIN links USING (category, snapshot_date)"""


def department_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-product price elasticity of new ratings per day for each department."""
    return trends.estimate_price_elasticity(
        read_table(spark, data_dir, "catalog_snapshots")
    )


DEPARTMENT_PRICE_SENSITIVITY_SQL = f"""
WITH spans AS (
    SELECT {sql.DEPARTMENT} AS department, product_id, discounted_price AS price,
        (lead(rating_count) OVER product - rating_count)
            / (lead(snapshot_date) OVER product - snapshot_date) AS pace
    FROM {sql.SNAPSHOT_CATALOGUE} WINDOW product AS (PARTITION BY product_id ORDER BY snapshot_date)),
centred AS (
    SELECT *, ln(price) - avg(ln(price)) OVER own AS x, ln(pace) - avg(ln(pace)) OVER own AS y
    FROM spans WHERE pace > 0 WINDOW own AS (PARTITION BY department, product_id)
    QUALIFY min(price) OVER own < max(price) OVER own)
SELECT department, count(DISTINCT product_id) AS repriced_products, count(*) AS observations,
    regr_slope(y, x) AS elasticity
FROM centred GROUP BY department"""


def snapshot_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot price with the latest feed price as of the snapshot time."""
    snapshots = read_table(spark, data_dir, "catalog_snapshots")
    return feed_prices.reconcile_snapshots(
        snapshots, read_table(spark, data_dir, "product_events")
    )


SNAPSHOT_FEED_RECONCILE_SQL = f"""
SELECT snapshot_date, s.product_id, s.discounted_price AS snapshot_price,
    e.discounted_price AS feed_price, sent_at AS feed_sent_at,
    CASE WHEN feed_price IS NULL THEN 'no_event' WHEN feed_price = snapshot_price THEN 'same'
        ELSE 'differs' END AS status
FROM {sql.SNAPSHOT_CATALOGUE} s LEFT JOIN {sql.PRICED_EVENTS} e
    ON e.product_id = s.product_id AND epoch_us(sent_at) <= epoch_us(snapshot_date)
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, s.product_id ORDER BY sent_at DESC, event_id DESC) = 1"""


def discount_against_recent_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised discounts against the product's lowest price in the preceding 30 days."""
    return feed_prices.compute_effective_discounts(
        read_table(spark, data_dir, "product_events")
    )


DISCOUNT_AGAINST_RECENT_LOW_SQL = f"""
WITH lows AS (
    SELECT event_id, product_id, discounted_price, discount_percentage,
        min(discounted_price) OVER (PARTITION BY product_id ORDER BY epoch_us(sent_at)
            RANGE BETWEEN {720 * 3600 * 10**6} PRECEDING AND 1 PRECEDING) AS prior_low
    FROM {sql.PRICED_EVENTS})
SELECT *, 100 * (1 - discounted_price / prior_low) AS real_discount
FROM lows WHERE isfinite(discount_percentage) AND discount_percentage > 0"""


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low, close (OHLC) and time-weighted average prices per product."""
    return feed_prices.compute_daily_ohlc(read_table(spark, data_dir, "product_events"))


DAILY_PRICE_BARS_SQL = f"""
WITH timed AS (
    SELECT product_id, discounted_price AS price, {sql.utc_date("sent_at")} AS sent_date,
        row_number() OVER product AS n, lag(discounted_price) OVER product AS previous_price,
        epoch_us(sent_at) - epoch_us(sent_date) AS since_midnight,
        least(epoch_us(lead(sent_at) OVER product), epoch_us(sent_date + 1))
            - epoch_us(sent_at) AS held
    FROM {sql.PRICED_EVENTS}
    WINDOW product AS (PARTITION BY product_id ORDER BY sent_at, event_id)),
carried AS (
    SELECT *, if(n > 1 AND n = min(n) OVER (PARTITION BY product_id, sent_date),
        since_midnight, 0) AS overnight
    FROM timed)
SELECT product_id, sent_date, count(*) AS event_count, arg_min(price, n) AS open_price,
    arg_max(price, n) AS close_price, min(price) AS low_price, max(price) AS high_price,
    sum(price * held + coalesce(previous_price, 0) * overnight) / sum(held + overnight)
        AS weighted_price
FROM carried GROUP BY product_id, sent_date"""


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 price history from the feed in arrival order, handling late events."""
    history = PriceHistory(spark, new_folder(spark, "price-history"))
    for batch in iter_arrival_batches(read_table(spark, data_dir, "product_events")):
        history.merge(batch)
    return history.read()


PRICE_HISTORY_INTERVALS_SQL = f"""
WITH points AS (
    SELECT product_id, sent_at, arg_max(discounted_price, event_id) AS price
    FROM {sql.PRICED_EVENTS} GROUP BY ALL),
marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY product_id ORDER BY sent_at) AS opens
    FROM points),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY sent_at) AS version_no
    FROM marked)
SELECT product_id, version_no, min(price) AS discounted_price, min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
    count(*) AS event_count
FROM runs GROUP BY product_id, version_no"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed events into the stored catalogue, keeping one current row per product."""
    catalogue = CurrentCatalogue(spark, new_folder(spark, "catalogue"))
    baseline = catalogue.load(read_table(spark, data_dir, "products"))
    for batch in iter_arrival_batches(read_table(spark, data_dir, "product_events")):
        catalogue.merge(batch)
    return catalogue.compared_with(baseline)


CATALOG_UPSERT_SQL = f"""
WITH stored AS {sql.CLEAN_CATALOGUE}, latest AS {sql.LATEST_EVENTS}
SELECT {", ".join(f"coalesce(e.{name}, s.{name}) AS {name}" for name in PRODUCT_COLUMNS)},
    sent_at AS updated_at,
    CASE WHEN s.product_id IS NULL THEN 'inserted' WHEN e.product_id IS NULL THEN 'untouched'
        WHEN {" AND ".join(f"e.{name} = s.{name}" for name in PRODUCT_COLUMNS)} THEN 'confirmed'
        ELSE 'updated' END AS outcome
FROM stored s FULL JOIN latest e ON e.product_id = s.product_id"""


def snapshot_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values and missing weeks in the snapshots."""
    return forward_fill_snapshots(read_table(spark, data_dir, "catalog_snapshots"))


_NON_NULL_COUNT = " + ".join(
    f"CAST({name} IS NOT NULL AS INT)" for name in PRODUCT_COLUMNS[1:]
)
_FORWARD_FILLED_COLUMNS = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER so_far AS {name}"
    for name in PRODUCT_COLUMNS[1:]
)

SNAPSHOT_GAP_FILL_SQL = f"""
WITH plausible AS (
    SELECT * REPLACE (
        if(isfinite(discounted_price) AND discounted_price > 0, discounted_price, NULL)
            AS discounted_price,
        if(isfinite(actual_price), actual_price, NULL) AS actual_price,
        if(isfinite(discount_percentage), discount_percentage, NULL) AS discount_percentage,
        if(isfinite(rating) AND rating > 0, rating, NULL) AS rating)
    FROM catalog_snapshots WHERE product_id IS NOT NULL),
kept AS (
    SELECT *, {_NON_NULL_COUNT} AS own_cells FROM plausible
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, product_id
        ORDER BY own_cells DESC, rating_count DESC, {sql.TIE_BREAK_ORDER}) = 1),
spans AS (
    SELECT product_id, min(snapshot_date) AS low, max(snapshot_date) AS high FROM kept GROUP BY 1),
grid AS (SELECT * FROM spans JOIN {_CALENDAR} ON snapshot_date BETWEEN low AND high),
filled AS (
    SELECT snapshot_date, product_id, {_FORWARD_FILLED_COLUMNS}, own_cells
    FROM grid LEFT JOIN kept USING (snapshot_date, product_id)
    WINDOW so_far AS (PARTITION BY product_id ORDER BY snapshot_date))
SELECT snapshot_date, {sql.COLUMNS}, own_cells IS NOT NULL AS listed,
    {_NON_NULL_COUNT} - coalesce(own_cells, 0) AS filled_cells
FROM filled"""


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots into a star schema in two runs; return each fact with its dimensions."""
    snapshots = read_table(spark, data_dir, "catalog_snapshots")
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    dates = get_snapshot_dates(snapshots)
    warehouse.load(snapshots.filter(snapshot_date_in(dates[: len(dates) // 2])))
    warehouse.load(snapshots)
    return warehouse.read()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed's daily partitions into fewer files sorted by product and read them back."""
    events = read_table(spark, data_dir, "product_events")
    archive_dir = restore_archive(events)
    compact_archive(
        spark, archive_dir, rows_per_file=max(math.ceil(events.count() / 50), 1)
    )
    with preferring(spark, get_file_listing_settings(spark)):
        compacted = spark.read.schema(
            f"{events.schema.toDDL()}, sent_date date"
        ).parquet(archive_dir)
    return compacted.select("*", "_metadata.file_name")
