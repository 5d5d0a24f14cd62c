"""Types of payload fields; the payloads are made up for the test."""

import pytest

from event_tiers.operators.payload_types import payload_field_types
from tests.helpers import messages


def found(spark, texts, **how):
    rows = messages(spark, [(t.encode(), 0, i, 0) for i, t in enumerate(texts)] * 2)
    return {(r["field"], r["type"], r["messages"], r["conflict"]) for r in payload_field_types(rows, **how).collect()}


def test_types_of_nested_and_repeated_fields(spark):
    texts = ['{"a": 1, "b": {"c": "x", "d": {"e": [{"f": 1}]}}}', '{"a": "1", "b": null}', '{"a": 2.0, "a": 1.5, " a": true}', "[1]", "{", '{"b": {}} x']
    assert found(spark, texts) == {
        ("a", "integer", 1, True), ("a", "string", 1, True), ("a", "fraction", 1, True), (" a", "boolean", 1, False),
        ("b", "object", 1, False), ("b", "null", 1, False), ("b.c", "string", 1, False), ("b.d", "object", 1, False), ("b.d.e", "array", 1, False),
    }
    assert found(spark, ['{"n": 1e3}', '{"n": 12345678901234567890123}']) == {("n", "integer", 2, False)}


def test_too_deep_and_empty(spark):
    with pytest.raises(ValueError):
        found(spark, ['{"a": {"b": {"c": 1}}}'], deepest=2)
    assert found(spark, ["{}"]) == set()
