"""Edge-case tests for column functions. The malformed inputs are synthetic."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quotelake.functions import text_values, times
from quotelake.functions.digests import object_digest
from quotelake.functions.json_schema import JsonSchemaValidator
from quotelake.functions.json_values import (
    as_text,
    is_json,
    parse_json_object,
    parse_json_value,
    same_json,
)
from quotelake.functions.numbers import utilization
from quotelake.functions.retries import RetryPolicy, is_transient
from quotelake.sources.rows import from_records
from tests.support import START, at, records


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each input and return the results keyed by input."""

    def apply(column_fn, inputs, data_type="string"):
        inputs = list(inputs)
        df = from_records(
            spark, [{"x": x} for x in inputs], f"x {data_type}", first_seq=0
        )
        results = records(df.select("seq", column_fn(col("x")).alias("y")))
        return {inputs[row["seq"]]: row["y"] for row in results}

    return apply


def test_timestamp_parsing_is_strict_iso_8601_and_defaults_to_utc(evaluate):
    expected = {
        "2025-01-02": START,
        "2025-01-02T01:02": at(hours=1, minutes=2),
        "2025-01-02T01:02Z": at(hours=1, minutes=2),
        "2025-01-02 00:00:01": at(seconds=1),
        "2025-01-02T05:30+05:30": START,
        "2025-01-01T19:00:00.000001-0500": at(microseconds=1),
    }
    invalid = ["2025", "2025-1-2", " 2025-01-02", "2025-01-02\n", "now"]
    invalid += ["2025-02-30", "2025-01-02T25:00"]
    expected |= dict.fromkeys(invalid)
    assert evaluate(text_values.read_timestamp, expected) == expected


def test_detects_integer_strings_without_precision_loss(evaluate):
    integers = ["7", "-7", "7.0", "7.", "0.7e1", "700e-2", "1e26", "0.000", "0e-9"]
    non_integers = ["7.5", "7.0000000000000000000001", "75e-1", "1e-400"]
    non_integers += [".", "", " 7", "7f", "NaN", "0x7"]
    expected = dict.fromkeys(integers, True) | dict.fromkeys(non_integers, False)
    assert evaluate(text_values.spells_whole_number, expected) == expected


def test_is_json_requires_exactly_one_valid_value(evaluate):
    valid = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}', "null", "7", '""', "[]"]
    invalid = ["", "{} x", "{}{}", "1, 2", "{}]}", "[1"]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '"\t"']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(is_json, expected) == expected


def test_parse_json_object_preserves_precision_and_keeps_last_duplicate_key(evaluate):
    expected = {
        '{"a": 123456789012.123456785}': "123456789012.123456785",
        '{"a": 1, "a": 2}': "2",
        '{"A": 1}': None,
        '[{"a": 1}]': None,
    }
    actual = evaluate(lambda text: as_text(parse_json_object(text, ["a"]).a), expected)
    assert actual == expected


def test_digest_hashes_ascii_json_with_sorted_keys(evaluate):
    digest = hashlib.sha256(
        b'{"a": {"x": 1.5, "y": 100.0}, "b": ["\\u00e9", 1]}'
    ).hexdigest()
    expected = {
        '{"b":["é",1],\n"a":{"y":1e2,"x":1.50}}': digest,
        '{"a": {"x": 1.5, "y": 100.0}, "b": ["\\u00E9", 1]}': digest,
        **dict.fromkeys(["[]", '{"a": NaN}', "{", None]),
    }
    assert evaluate(object_digest, expected) == expected


def test_json_strings_are_compared_by_value(evaluate):
    expected = {
        ('{"a": 1, "b": 2}', '{"b":2.0,"a":10e-1}'): True,
        (None, None): True,
        ("not json", "not json"): True,
        ("not json", "not  json"): False,
        (None, "null"): False,
        ("[1]", "[true]"): False,
        ("[1]", '["1"]'): False,
        ("[1, 2]", "[2, 1]"): False,
        ("9007199254740993", "9007199254740992"): False,
        ("9007199254740993e0", "9007199254740992e0"): False,
        ("1" * 50, "1" * 49 + "2"): False,
        ("[1e400, -0.0]", "[10E+399, 0e5]"): True,
        ('["1e2"]', '["100"]'): False,
        ('{"\\"é": 1e2}', '{"\\"\\u00e9":100}'): True,
        ("[1e2]", "[0100]"): False,
    }
    actual = evaluate(
        lambda pair: same_json(pair[0], pair[1]), expected, "array<string>"
    )
    assert actual == expected


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-45, 45)), min_size=40, max_size=40
    )
)
def test_json_number_comparison_matches_decimal_equality(spark, numbers):
    literals = [
        literal
        for mantissa, exponent in numbers
        for literal in (
            f"{mantissa}.0e{exponent}",
            f"{Decimal(mantissa).scaleb(exponent):f}",
        )
    ]
    pairs = [{"a": a, "b": b} for a, b in zip(literals, literals[1:])]
    df = from_records(spark, pairs, "a string, b string")
    for pair in records(df.withColumn("same", same_json(col("a"), col("b")))):
        assert pair["same"] == (Decimal(pair["a"]) == Decimal(pair["b"]))


def test_chunk_start_aligns_timestamps_before_and_after_epoch(evaluate):
    expected = {
        "1970-01-01T00:00": date(1970, 1, 1),
        "1969-12-31T23:59:59.999999": date(1969, 12, 25),
        "2025-01-08T23:59:59.999999": date(2025, 1, 2),
        "9999-12-31T23:59:59.999999": date(9999, 12, 30),
    }
    assert (
        evaluate(lambda ts: times.chunk_start(ts, 7), expected, "timestamp") == expected
    )


def test_elapsed_time_is_rounded_half_away_from_zero(evaluate):
    micros_to_ms = {1499: 1, 2500: 3, -2500: -3}
    expected = {
        START + timedelta(microseconds=micros): ms
        for micros, ms in micros_to_ms.items()
    }
    actual = evaluate(
        lambda end: times.elapsed_ms(lit(START), end), expected, "timestamp"
    )
    assert actual == expected


def test_utilization_is_zero_when_capacity_is_zero(evaluate):
    expected = {100: 0.75, 0: 0.0}
    assert (
        evaluate(lambda capacity: utilization(lit(75), capacity), expected, "int")
        == expected
    )


def test_exponential_backoff_is_capped_at_max_delay(evaluate):
    policy = RetryPolicy(max_attempts=5, longest_wait_ms=200)
    assert policy.waits_ms == [50, 100, 200, 200]
    assert evaluate(policy.wait_after, [1, 4, 5], "int") == {1: 50, 4: 200, 5: None}


def test_transient_errors_are_detected_by_type_or_message():
    assert is_transient(TimeoutError()) and is_transient(OSError("Device BUSY"))
    assert not is_transient(ValueError("bad row"))


def test_schema_validator_reports_each_violation(evaluate):
    validator = JsonSchemaValidator(
        {
            "title": "Report",
            "type": "object",
            "required": ["size"],
            "additionalProperties": False,
            "properties": {
                "size": {"type": "integer", "exclusiveMinimum": 0, "maximum": 9},
                "note": {
                    "anyOf": [{"type": "string", "maxLength": 2}, {"type": "null"}]
                },
                "parts": {
                    "type": "array",
                    "maxItems": 2,
                    "items": {"$ref": "#/$defs/part"},
                },
            },
            "$defs": {
                "part": {
                    "properties": {"state": {"enum": ["up", 1]}},
                    "required": ["state"],
                },
            },
        }
    )
    expected = {
        '{"size": 7.0, "note": null, "parts": [{"state": "up"}, {"state": 1.0}]}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$.other: forbidden", "$.size: required"],
        '{"size": "7", "note": "long"}': ["$.note: anyOf", "$.size: type"],
        '{"size": 0, "parts": [{}, {"state": "1"}, 5]}': [
            "$.parts: maxItems",
            "$.parts[0].state: required",
            "$.parts[1].state: enum",
            "$.size: exclusiveMinimum",
        ],
    }
    assert (
        evaluate(lambda text: validator.violations(parse_json_value(text)), expected)
        == expected
    )
    assert not validator.unchecked


def test_schema_validator_skips_and_reports_unsupported_keywords(evaluate):
    validator = JsonSchemaValidator(
        {
            "uniqueItems": True,
            "type": "decimal",
            "pattern": "(",
            "required": [1],
            "properties": {"next": {"$ref": "#"}},
        }
    )
    actual = evaluate(
        lambda text: validator.violations(parse_json_value(text)),
        ['{"next": 1}', '"a"'],
    )
    assert list(actual.values()) == [[], []]
    assert validator.unchecked == {"uniqueItems", "type", "pattern", "required", "$ref"}
