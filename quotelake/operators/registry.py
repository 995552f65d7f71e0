"""Validate landed events against their JSON schemas in the schema registry."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    inline_outer,
    lit,
    map_from_arrays,
    struct,
    when,
)

from quotelake.functions.json_schema import JsonSchemaValidator
from quotelake.functions.json_values import parse_json_object, parse_json_value
from quotelake.operators.drift import with_folder_and_schema_name
from quotelake.operators.telemetry import FEEDBACK_SCHEMA, HEALTH_SCHEMA
from quotelake.session import with_parsed_column_once

SCHEMA_BY_KIND = {"feedback": FEEDBACK_SCHEMA, "health": HEALTH_SCHEMA}

_VALIDATION_RESULTS_TYPE = (
    "array<struct<track: string, violations: array<string>, unchecked: array<string>>>"
)


def validate_events(
    lines: DataFrame,
    registry: DataFrame,
    schema_by_kind: Mapping[str, str] = SCHEMA_BY_KIND,
) -> DataFrame:
    """Return a validation result for each event and each track that has a schema for its kind.

    `violations` lists the path and keyword of every failed constraint, and `unchecked` lists the
    schema's unsupported keywords. If there are unsupported keywords, `is_valid` is false or null,
    never true. An event with no schema in any track gets one row with null `track` and `is_valid`.

    Only the requested schemas are collected, one per kind and track. They are compiled to column
    expressions, so the events are parsed once and never shuffled.
    """
    schemas = with_folder_and_schema_name(registry).filter(
        col("schema_name").isin(*schema_by_kind.values())
        & parse_json_object(col("line_text"), []).isNotNull()
    )
    event = col("event")
    results = []
    for track, schema_name, schema_json in sorted(schemas.collect()):
        validator = JsonSchemaValidator(json.loads(schema_json))
        malformed = when(event.isNull(), lit(["$: malformed"]))
        violations = coalesce(malformed, validator.violations(event))
        result = struct(
            lit(track).alias("track"),
            violations.alias("violations"),
            lit(sorted(validator.unchecked)).cast("array<string>").alias("unchecked"),
        )
        results.append(when(col("schema_name") == schema_name, result))

    schema_names = map_from_arrays(
        lit(list(schema_by_kind)), lit(list(schema_by_kind.values()))
    )
    events = lines.filter(col("kind").isin(*schema_by_kind))
    is_invalid = array_size("violations") > 0
    return (
        with_parsed_column_once(events, "event", parse_json_value(col("line_text")))
        .withColumn("schema_name", schema_names[col("kind")])
        .select(
            "*",
            inline_outer(array_compact(array(*results).cast(_VALIDATION_RESULTS_TYPE))),
        )
        .withColumn(
            "is_valid", when(is_invalid, False).when(array_size("unchecked") == 0, True)
        )
        .select(
            "line_id",
            "kind",
            "schema_name",
            "track",
            "is_valid",
            "violations",
            "unchecked",
        )
    )
