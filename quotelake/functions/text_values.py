"""Strict parsing of numbers, dates and timestamps from strings.

Spark's casts trim whitespace and accept many values that a feed should not send, such as `2025`
for a timestamp, so each parser validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    rtrim,
    when,
    zeroifnull,
)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def spells_integer(text: Column) -> Column:
    """Check whether `text` consists of digits with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def spells_number(text: Column) -> Column:
    """Check whether `text` is a decimal number with an optional exponent."""
    return text.rlike(_NUMBER_PATTERN)


def spells_whole_number(text: Column) -> Column:
    """Check whether `text` is a whole number in any notation, such as 7, 7.0 or 0.7e1."""
    significand, exponent = _significand_and_exponent(text)
    return spells_integer(text) | (
        spells_number(text) & ((significand == "") | (exponent >= 0))
    )


def normalize_number(number: Column) -> Column:
    """Convert a numeric string to canonical form, so equal values like 1.50 and 0.15e1 match."""
    significand, exponent = _significand_and_exponent(number)
    sign = when(number.startswith("-"), "-").otherwise("")
    return when(significand == "", "0").otherwise(
        concat(sign, significand, lit("e"), exponent)
    )


def _significand_and_exponent(number: Column) -> tuple[Column, Column]:
    """Split a number into its significand (no leading or trailing zeros) and base-10 exponent."""
    integer_part, fraction, raw_exponent = (
        regexp_extract(number, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    exponent = (
        length(integer_part)
        - length(digits)
        + zeroifnull(raw_exponent.try_cast("double"))
    )
    return ltrim(digits, lit("0")), exponent


def try_parse_as(text: Column, data_type: str) -> Column:
    """Cast well-formed text to `data_type`, rounding half away from zero; null on overflow."""
    if data_type in ("int", "bigint"):
        text = text.try_cast("decimal(38,0)")
    return text.try_cast(data_type)


def read_date(text: Column) -> Column:
    """Parse an ISO-8601 calendar date; return null for anything else."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def read_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC; return null for anything else."""
    with_timezone = (
        when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            concat(text, lit(":00Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def is_blank_or_comment(line: Column) -> Column:
    """Match lines that NDJSON readers skip: blank, or starting with `#` after any whitespace."""
    return line.rlike(r"(?U)\A\s*+(?:#|\z)")
