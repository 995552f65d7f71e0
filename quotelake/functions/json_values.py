"""Strict JSON parsing and lossless serialization using native Spark expressions.

Fields are parsed as variants, which preserve decimal precision and distinguish a quoted number
from a number, and a null from a missing field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from quotelake.functions.text_values import normalize_number, spells_number
from quotelake.functions.times import LOSSLESS_TIMESTAMP_OPTIONS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_PRECISION_LOSS_PATTERN = r"\d[eE][+-]?\d|[\d.]{38}"
# Matches a string literal, a number, or a run of any other characters.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|[^-"\d]++'


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Parse `text` into a single-element array, or null unless it is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. Wrapping the text in an
    object exposes it: trailing content either causes a syntax error, adds an array element or
    prevents the final sentinel field from being parsed.
    """
    wrapped = concat(lit('{"found":['), text, lit('],"closed":true}'))
    schema = f"found array<{data_type}>, closed boolean, broken string"
    well_formed = F.filter(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: parsed.broken.isNull()
        & parsed.closed
        & (size(parsed.found) == 1),
    )
    return get(well_formed, 0).found


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value."""
    return _parse_single_value(text, "string").isNotNull()


def parse_json_value(text: Column) -> Column:
    """Parse `text` as a variant, or return null unless it is exactly one JSON value."""
    return get(_parse_single_value(text, "variant"), 0)


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse `field_names` into a struct of variants; null unless `text` is one JSON object."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    return get(_parse_single_value(text, f"struct<{fields_ddl}>"), 0)


def extract_raw_elements(text: Column, field_name: str) -> Column:
    """Extract the elements of the array field `field_name` as raw text, with strings unquoted.

    Returns null unless `text` is a single JSON object containing that array.
    """
    return get(_parse_single_value(text, f"struct<`{field_name}`: array<string>>"), 0)[
        field_name
    ]


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_text(value: Column) -> Column:
    """Return a string's content, or any other value serialized as JSON. Null stays null."""
    return value.try_cast("string")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return when(is_string(value), as_text(value))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is an unquoted number, else null."""
    return when(is_number(value), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Return the value if it is an unquoted integer (no decimal point or exponent), else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_array(value: Column) -> Column:
    """Return the value as an array of variants if it is a JSON array, else null."""
    return value.try_cast("array<variant>")


def as_map(value: Column) -> Column:
    """Return the value as a map of variants if it is a JSON object, else null."""
    return value.try_cast("map<string, variant>")


def same_json(left: Column, right: Column) -> Column:
    """Check whether two strings are identical, both null, or semantically equal JSON.

    Only strings that differ are parsed. Variants sort keys and normalize escapes and decimals;
    numbers that they would round to a double are first converted to canonical strings.
    """

    def parsed_equal(*texts: Column) -> Column:
        left_json, right_json = (to_json(parse_json_value(text)) for text in texts)
        return left_json == right_json

    lossless_equal = parsed_equal(_numbers_as_strings(left), _numbers_as_strings(right))
    values_equal = when(
        concat(left, right).rlike(_PRECISION_LOSS_PATTERN),
        is_json(left) & is_json(right) & lossless_equal,
    ).otherwise(parsed_equal(left, right))
    return when(left == right, True).otherwise(
        coalesce(values_equal, left.eqNullSafe(right))
    )


def _numbers_as_strings(text: Column) -> Column:
    """Rewrite JSON numbers as canonical strings, using prefixes to tell them from real strings."""

    def encode_token(token: Column) -> Column:
        return (
            when(token.startswith('"'), overlay(token, lit("s"), 2, 0))
            .when(spells_number(token), format_string('"n%s"', normalize_number(token)))
            .otherwise(token)
        )

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), encode_token), ""
    )


def to_json_line(*columns: Column | str) -> Column:
    """Serialize `columns` as one JSON object, keeping null fields and full precision."""
    return to_json(
        struct(*columns), {**LOSSLESS_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    )


def deterministic_id(*columns: Column | str) -> Column:
    """Hash the names and values of `columns` into a deterministic, UUID-formatted ID."""
    digest = sha2(to_json_line(*columns), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
