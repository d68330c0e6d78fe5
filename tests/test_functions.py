"""Tests comparing column expressions with plain Python. Malformed input is synthetic."""

import csv
import io
import json
import math
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from shelfline.functions import cells, numbers, text, times
from shelfline.operators.events import encode, add_send_timestamp
from shelfline.streaming.topic_feed import decode_messages
from tests.frames import create_df, product, rows_of

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
amounts = st.decimals(min_value=-(10**7), max_value=10**7, places=3)


def apply(spark, sql_type, values, expression):
    df = create_df(spark, f"value {sql_type}", [(value,) for value in values])
    return [result for (result,) in rows_of(df, expression(F.col("value")))]


@few_examples
@given(values=st.lists(amounts, min_size=1, max_size=30))
def test_rounded_mean_matches_decimal_mean(spark, values):
    expected = (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert apply(spark, "double", map(float, values), numbers.rounded_mean) == [
        float(expected)
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "values, expected",
    [
        ([10.0, 10.01], 10.01),
        ([1.005], 1.01),
        ([1.005, 1.005, 1.004999999999], 1.0),
        ([2.0, math.inf, math.nan, None], 2.0),
        ([math.inf], None),
        ([1e300, 3e300, 2.0, 2.0], 1e300),
    ],
)
def test_rounded_mean_edge_cases(spark, configure, ansi, values, expected):
    configure("spark.sql.ansi.enabled", ansi)
    assert apply(spark, "double", values, numbers.rounded_mean) == [expected]


@pytest.mark.parametrize("ratio", [Fraction(4, 5), Fraction(9, 10), Fraction(10, 7)])
def test_multiply_as_decimal_returns_nearest_double(spark, ratio):
    values = [Fraction(cents, 100) for cents in range(1, 3000)] + [Fraction(7, 10**9)]
    scaled = apply(
        spark,
        "double",
        map(float, values),
        lambda value: numbers.multiply_as_decimal(value, ratio),
    )
    assert scaled == [float(value * ratio) for value in values]


def test_floor_div_rounds_down_exactly(spark):
    values = [-11, -10, -1, 0, 9, 2**63 - 1, -(2**63)]
    quotients = apply(
        spark, "bigint", values, lambda value: numbers.floor_div(value, 10)
    )
    assert quotients == [value // 10 for value in values]


def test_date_conversions_use_utc(spark):
    midnight = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [midnight - timedelta(microseconds=1), midnight]
    dates = [date(1969, 12, 31), date(1970, 1, 1)]
    assert apply(spark, "timestamp", timestamps, times.utc_date) == dates
    assert apply(spark, "date", dates[1:], times.utc_midnight) == [midnight]


def test_text_extraction_and_normalization(spark):
    ancestors = apply(spark, "string", ["a||c", ""], text.category_ancestors)
    assert ancestors == [["a", "a|", "a||c"], [""]]
    assert apply(spark, "string", ["  ÉLA x", "a\tb c"], text.brand) == ["éla", "a\tb"]
    assert (
        apply(spark, "string", ["Crème", "Cre\u0300me"], text.without_accents)
        == ["Creme"] * 2
    )


@few_examples
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\\n\r\0é'), min_size=1), min_size=1, max_size=20
    )
)
def test_csv_records_round_trip(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def parse_record(record):
        return F.transform(cells.split_csv_record(record), cells.field_text)

    expected = [[field or None for field in fields] for fields in records]
    assert apply(spark, "string", map(to_csv_record, records), parse_record) == expected


def test_split_csv_record_handles_long_quoted_field(spark):
    record = '"' + 'a""' * 200_000 + '",b'
    assert apply(
        spark, "string", [record], lambda value: F.size(cells.split_csv_record(value))
    ) == [2]


@pytest.mark.parametrize(
    "parse, data_type, parsed, rejected",
    [
        (
            cells.parse_cell,
            DoubleType(),
            {"+1e2": 100, "Inf": math.inf},
            ["5d", "$5", "5\n", "٣"],
        ),
        (cells.parse_cell, LongType(), {"-7": -7}, ["12.0", "1,099", "9" * 19, ""]),
        (cells.parse_displayed, DoubleType(), {" $1,099.50": 1099.5}, ["$5 - $9"]),
        (cells.parse_displayed, DoubleType(), {"-$5": -5}, ["NaN"]),
        (cells.parse_displayed, LongType(), {f"{2**63 - 1}.0": 2**63 - 1}, ["9" * 19]),
        (cells.parse_displayed, LongType(), {"24,310": 24310}, ["12.5", "1.2k"]),
    ],
)
def test_number_formats(spark, parse, data_type, parsed, rejected):
    results = apply(
        spark, "string", [*parsed, *rejected], lambda cell: parse(cell, data_type)
    )
    assert results == [*parsed.values(), *[None] * len(rejected)]


def test_encode_emits_strict_json_with_explicit_nulls_and_utc_timestamp(spark):
    df = create_df(
        spark, "products", [product("", rating=math.nan, actual_price=math.inf)]
    )
    clock = F.timestamp_seconds(F.lit(0))
    expected_timestamp = "1970-01-01T00:00:00.000000"
    timestamped_df = add_send_timestamp(
        df.select(F.lit("old").alias("timestamp"), "*"), clock
    )
    [(payload,)] = rows_of(encode(timestamped_df))
    expected_fields = zip(df.columns, product(None, rating=None, actual_price=None))
    assert [*json.loads(payload).items()] == [
        *expected_fields,
        ("timestamp", expected_timestamp),
    ]


def test_decode_preserves_64_bit_counts(spark):
    counts = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e3": 1000,
    }
    counts |= {
        "12.0": 12,
        "12.5": None,
        '"12"': None,
        "true": None,
        "NaN": None,
        "1e-30": None,
    }
    payloads = [(f'{{"rating_count": {count}}}'.encode(),) for count in counts]
    decoded_df = decode_messages(create_df(spark, "payload binary", payloads))
    assert rows_of(decoded_df, "rating_count") == [
        (count,) for count in counts.values()
    ]


def test_decode_requires_single_complete_json_object(spark):
    invalid = [
        b"{} {}",
        b"{},{}",
        b"{}]",
        b"[{}]",
        b"{'a':1}",
        b'{"a":1,}',
        b"null",
        b" ",
        b"\xff",
    ]
    invalid += [b'{},{"_end":true}]', b'{"a":+INF}']
    valid = [
        b" {} \n",
        b'{"a":-Infinity,"a":NaN}',
        b'{"rating":{"a":1,"a":2}}',
        b'{"_end":1}',
    ]
    valid += [b'{"a":"\\" +INF","b":1e+3}']
    decoded_df = decode_messages(
        create_df(spark, "payload binary", zip(invalid + valid))
    )
    expected = dict.fromkeys(invalid, "bad_payload") | dict.fromkeys(valid, "bad_time")
    assert dict(rows_of(decoded_df, "payload", "status")) == expected
