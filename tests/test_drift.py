"""Tests for schema drift: compare the fields and types of topic messages against Python's JSON parser."""

import json
from collections import Counter

import pytest

from shelfline.plans.quality import feed_schema_drift
from shelfline.sources.tables import read_table
from tests.frames import to_multiset, rows_of

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}
JSON_TYPES |= {int: "integer", float: "decimal", bytes: "non_finite"}


def infer_json_types(payload):
    try:
        message = json.loads((payload or b"").decode(), parse_constant=str.encode)
    except ValueError:
        return None
    if isinstance(message, dict):
        return {name: JSON_TYPES[type(value)] for name, value in message.items()}
    return None


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_counts_each_parseable_message_once_per_field(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    messages = set(rows_of(read_table(spark, tables_dir, "feed_messages")))
    parsed = [
        (received_at.date(), infer_json_types(payload))
        for *_, received_at, payload in messages
    ]
    valid_messages = [
        (day, field_types) for day, field_types in parsed if field_types is not None
    ]
    fields = {name for _, field_types in valid_messages for name in field_types}
    counts = Counter(
        (day, name, field_types.get(name, "absent"))
        for day, field_types in valid_messages
        for name in fields
    )
    result_df = feed_schema_drift(spark, tables_dir).drop("message_share", "first_seen")
    assert to_multiset(result_df) == to_multiset(
        (*key, count) for key, count in counts.items()
    )
