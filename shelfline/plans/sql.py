"""DuckDB SQL fragments shared by the queries in this package."""

from shelfline.schema import DOUBLE_COLUMNS, PRODUCT_COLUMNS, TEXT_COLUMNS

COLUMNS = ", ".join(PRODUCT_COLUMNS)
TIE_BREAK_ORDER = "product_name, category, discounted_price, actual_price, discount_percentage, rating"
POPULARITY_ORDER = f"rating_count DESC, product_id, {TIE_BREAK_ORDER}"
DEPARTMENT = "split_part(category, '|', 1)"
EMPTY_TEXT_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)

IS_POSITIVE = "discounted_price > 0 AND rating > 0"
IS_COMPLETE = " AND ".join(
    [f"{name} IS NOT NULL" for name in PRODUCT_COLUMNS]
    + [f"NOT isnan({name})" for name in DOUBLE_COLUMNS]
)
IS_FINITE = " AND ".join(f"isfinite({name})" for name in DOUBLE_COLUMNS)
IS_CLEAN = f"{IS_COMPLETE} AND {IS_POSITIVE}"
IS_CLEAN_AND_FINITE = f"{IS_CLEAN} AND {IS_FINITE}"
IS_TOP_RATED = "rating > 4.5 AND rating_count > 35000"


def to_decimal(expr: str) -> str:
    """Build SQL that casts a double to a fixed-precision decimal."""
    return f"CAST({expr} AS DECIMAL(19, 6))"


def rounded_mean(column: str) -> str:
    """Build SQL for the mean of a positive column's finite values.

    The mean is rounded half up to two decimal places using integer arithmetic.
    """
    finite_expr = f"CASE WHEN isfinite({column}) THEN {column} END"
    scaled_sum = f"sum(CAST({to_decimal(finite_expr)} * 1000000 AS HUGEINT))"
    return (
        f"CAST(({scaled_sum} // count({finite_expr}) + 5000) // 10000 AS DOUBLE) / 100"
    )


def utc_date(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def deduplicate_by(keys: str, table: str, condition: str) -> str:
    """Build a subquery that filters by ``condition`` and keeps the most-rated row per key."""
    return f"""(
    SELECT * FROM {table} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY rating_count DESC, {TIE_BREAK_ORDER}) = 1)"""


def links(list_column: str, alias: str) -> str:
    """Build a subquery that explodes a comma-separated column into distinct product-item pairs."""
    return f"""(
    SELECT DISTINCT product_id, trim(item, ' ') AS {alias}
    FROM (SELECT product_id, unnest(string_split({list_column}, ',')) AS item FROM source_listings)
    WHERE product_id IS NOT NULL AND trim(item, ' ') <> '')"""


REPORT_METRICS = f"""count(*) AS total_products,
    {rounded_mean("discounted_price")} AS avg_discounted_price,
    {rounded_mean("rating")} AS avg_rating,
    CAST(sum(rating_count) AS BIGINT) AS total_rating_count"""

CATALOGUE = deduplicate_by("product_id", "products", IS_CLEAN_AND_FINITE)
RATED_CATALOGUE = deduplicate_by(
    "product_id", "products", f"{IS_CLEAN_AND_FINITE} AND rating_count > 0"
)
CLEAN_CATALOGUE = deduplicate_by("product_id", "products", IS_CLEAN)
SNAPSHOT_CATALOGUE = deduplicate_by(
    "snapshot_date, product_id", "catalog_snapshots", IS_CLEAN_AND_FINITE
)

PRICED_EVENTS = """(
    SELECT DISTINCT * FROM product_events
    WHERE product_id IS NOT NULL AND isfinite(discounted_price) AND discounted_price > 0)"""

LATEST_EVENTS = f"""(
    SELECT * FROM product_events WHERE {IS_CLEAN}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sent_at DESC, event_id DESC) = 1)"""

CSV_RECORDS = """(
    SELECT *,
        record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM product_csv)"""

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    """Build SQL that casts ``expr`` to ``sql_type`` if it fully matches ``pattern``, else null."""
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {sql_type}), NULL)"


_DOUBLE_CASTS = ", ".join(
    f"{cast_if_matches(f'cells[{index}]', DECIMAL_PATTERN + '|NaN|[+-]?Inf(inity)?', 'DOUBLE')} AS {name}"
    for index, name in enumerate(DOUBLE_COLUMNS, start=4)
)

TYPED_RECORDS = f"""(
    SELECT *, cells[1] AS product_id, cells[2] AS product_name, cells[3] AS category,
        {_DOUBLE_CASTS}, {cast_if_matches("cells[8]", INTEGER_PATTERN, "BIGINT")} AS rating_count
    FROM {CSV_RECORDS} WHERE NOT is_header)"""
