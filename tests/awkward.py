"""Small synthetic test tables that include deliberately malformed data.

Values are drawn from short lists, so ties, duplicates and boundary values are common.
"""

import csv
import io
import json
import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.schema import PRODUCT_COLUMNS, TABLE_SCHEMAS, to_struct_type

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_IDS = [f"P{number}" for number in range(70)] + ["", " P1", "p1", "P\U0001f600", "P～"]
_NAMES = [
    "Acme pan",
    "ACME  pot",
    " Éla cup ",
    'Bo 6", "x"',
    "a\\b\nc\r\nd",
    "NA",
    "",
    " ",
    "#1",
]
_CATEGORIES = [
    "A|B|C",
    "A|B|C",
    "A|B|C",
    "A|B",
    "A||C",
    "a|b ",
    "|",
    "",
    "007",
    "é/%:" * 75,
]
_PRICES = [
    0.56,
    0.63,
    0.7,
    0.84,
    1.005,
    8.0,
    8.04,
    9.0,
    10.0,
    10.01,
    10.05,
    12.0,
    12.06,
    900.0,
]
_RATINGS = [1.0, 4.5, 4.55, 4.6, 4.6, 4.9, 5.0, 7.0]
_COUNTS = [-1, 0, 1, 40, 35_000, 35_001, 50_000, 50_000, 90_000]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0]
_EDGE_CASE_CELLS = [
    "",
    "$1,099.50",
    "64%",
    "n/a",
    "NaN",
    "Inf",
    "12.0",
    "12.5",
    "1e2",
    "5d",
    "-$5",
    " ",
]


def _generate_product(rng: Random) -> tuple:
    def sample_value(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.04 else common_values)

    return (
        "P0" if rng.random() < 0.3 else sample_value(_IDS, [None]),
        sample_value(_NAMES, [None]),
        sample_value(_CATEGORIES, [None]),
        sample_value(_PRICES, _EDGE_CASE_NUMBERS),
        sample_value([0.7, 10.0, 10.05, 20.0], _EDGE_CASE_NUMBERS),
        sample_value(
            [-5.0, 0.0, 9.0, 11.0, 19.0, 20.0, 21.0, 100.0, 150.0], _EDGE_CASE_NUMBERS
        ),
        sample_value(_RATINGS, _EDGE_CASE_NUMBERS),
        sample_value(_COUNTS, [None]),
    )


def _cells(rng: Random) -> list:
    def generate_cell(value, *extra_cases: str) -> str | None:
        is_edge_case = rng.random() < 0.05
        return (
            rng.choice([*_EDGE_CASE_CELLS, *extra_cases, None])
            if is_edge_case
            else str(value)
        )

    row = _generate_product(rng)
    return [*row[:3], *map(generate_cell, row[3:7]), generate_cell(row[7], "9" * 20)]


def _format_csv_record(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_deliveries(rng: Random) -> list[tuple]:
    names = list(PRODUCT_COLUMNS)
    headers = [
        names,
        [f" {name.title()} " for name in names],
        [*names, "note", "rating"],
        [*names[:3], names[4], names[3], *names[5:]],
        names[:5] + names[6:],
        [],
    ]
    files = [[_format_csv_record(names)], [_format_csv_record(names)]]
    for header in headers * 2:
        lengths = rng.choices([8] * 12 + [0, 1, 7, 10], k=rng.randint(1, 40))
        records = [
            _format_csv_record([*_cells(rng), "x", "1"][:length]) for length in lengths
        ]
        files.append([_format_csv_record(header), *records])
    files += [files[2], [files[2][0], *reversed(files[2][1:])]]
    rng.shuffle(files)

    rows = []
    for file_id, records in enumerate(files, start=-1):
        delivered_at = START + timedelta(days=rng.randrange(4))
        numbers = sorted(rng.sample(range(-5, 1_200_000), len(records)))
        rows += [
            (file_id, number, delivered_at, text)
            for number, text in zip(numbers, records)
        ]
    return rows


def _generate_listing(rng: Random) -> tuple:
    def generate_id_list(prefix: str, cardinality: int, length: int) -> str | None:
        items = [
            f"{prefix}{int(cardinality * rng.random() ** 2)}" for _ in range(length)
        ]
        padded = [rng.choice([item] * 8 + [f" {item} ", ""]) for item in items]
        return None if rng.random() < 0.1 else ",".join(padded)

    length = rng.randint(1, 4)
    return (
        *_cells(rng),
        "a|b\nc",
        generate_id_list("R", 3000, length),
        generate_id_list("U", 90, length + (rng.random() < 0.1)),
        rng.choice(["The lid is poor. The size is great.", "", None]),
        rng.choice(["12", "-3", "", None]),
        rng.choice(["1.5", "2", None]),
        None,
    )


def _message(rng: Random) -> bytes | None:
    fields = dict(
        zip(PRODUCT_COLUMNS, _generate_product(rng)),
        timestamp="2025-03-09T02:30:00.000001",
    )
    if rng.random() < 0.3:
        edge_cases = [12.0, 12.5, "12", "NaN", True, None, math.nan, [1], {"a": "b"}, 7]
        fields[rng.choice([*fields, "Rating", "extra"])] = rng.choice(edge_cases)
    if rng.random() < 0.2:
        times = ["T00:00:00", "T24:00:00", "T00:00:00.123", "T00:00:00Z", " 00:00:00"]
        fields["timestamp"] = rng.choice(["2025-02-28", "2025-02-29"]) + rng.choice(
            times
        )
    if rng.random() < 0.05:
        del fields[rng.choice(list(fields))]
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    malformed = [
        None,
        b"",
        b"42",
        b"null",
        payload[:-1],
        payload * 2,
        b"[" + payload + b"]",
    ]
    malformed += [
        payload + b" x",
        payload + b"," + payload,
        payload.replace(b"_name", b"\xe9"),
    ]
    return rng.choice(malformed) if rng.random() < 0.2 else payload


def _generate_event(rng: Random, event_id: int) -> tuple:
    sent_at = START + timedelta(
        days=rng.choice([0, 1, 7, 8, 9, 16, 30, 31, 38, 61]),
        minutes=rng.choice([0, 0, 10, 15, 30, 60, 90]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    delay = timedelta(minutes=rng.choice([-1, 0, 0, 0, 10, 30, 60 * 24 * 20]))
    return event_id, *_generate_product(rng), sent_at, sent_at + delay


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate unordered rows for all six tables, with duplicates where a table allows them."""
    rng = Random(seed)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    days = [date(2025, 3, day) for day in (1, 8, 9, 17, 31)]
    snapshots = [(rng.choice(days), *_generate_product(rng)) for _ in range(500)]
    snapshots += [(days[2], *row[1:]) for row in snapshots[:200] if row[0] == days[1]]
    snapshots.append((date(2025, 3, 20), *[None] * 8))
    messages = [
        (partition, offset, START + timedelta(hours=rng.randrange(9)), _message(rng))
        for partition in range(3)
        for offset in rng.sample(range(-3, 140), 120)
    ]
    return {
        "products": add_duplicates([_generate_product(rng) for _ in range(250)]),
        "product_csv": _generate_deliveries(rng),
        "source_listings": add_duplicates([_generate_listing(rng) for _ in range(120)]),
        "catalog_snapshots": add_duplicates(snapshots),
        "feed_messages": add_duplicates(messages),
        "product_events": add_duplicates(
            [_generate_event(rng, event_id) for event_id in range(-5, 600)]
        ),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all six tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(to_struct_type(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
