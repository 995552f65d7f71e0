"""Back-pressure feedback events, health reports and message envelopes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    exists,
    format_string,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    struct,
    try_variant_get,
    when,
)

from quotelake.functions.json_values import (
    as_array,
    as_number,
    as_string,
    as_text,
    is_number,
    is_string,
    to_json_line,
    parse_json_object,
    deterministic_id,
)
from quotelake.functions.numbers import utilization
from quotelake.functions.text_values import spells_whole_number
from quotelake.operators.validation import collect_faults, is_valid
from quotelake.session import with_parsed_column_once

LEVELS = ("ok", "soft", "hard")
FEEDBACK_SCHEMA = "telemetry.FeedbackEvent"
HEALTH_SCHEMA = "telemetry.HealthStatus"
DEFAULT_TRACK = "v1"


def validate_feedback(lines: DataFrame) -> DataFrame:
    """Parse feedback lines into `event` and list the fields that fail validation in `faults`."""

    def is_integer_at_least(minimum: int, value: Column) -> Column:
        return (as_number(value) >= minimum) & spells_whole_number(as_text(value))

    event = col("event")
    rules = {
        "capacity": is_integer_at_least(1, event.capacity),
        "coordinator_id": is_string(event.coordinator_id),
        "level": as_text(event.level).isin(*LEVELS),
        "queue_size": is_integer_at_least(0, event.queue_size),
        "source": event.source.isNull() | is_string(event.source),
        "ts": is_number(event.ts),
    }
    violations = [when(rule, None).otherwise(field) for field, rule in rules.items()]
    faults = when(event.isNull(), array(lit("malformed"))).otherwise(
        collect_faults(*violations)
    )
    parsed = with_parsed_column_once(
        lines, "event", parse_json_object(col("line_text"), [*rules, "reason"])
    )
    return parsed.withColumn("faults", faults)


def extract_feedback_events(validated: DataFrame) -> DataFrame:
    """Return the valid events from the output of `validate_feedback` as typed columns."""
    event = col("event")
    return validated.filter(is_valid()).select(
        "line_id",
        as_text(event.coordinator_id).alias("coordinator_id"),
        event.queue_size.try_cast("bigint").alias("queue_size"),
        event.capacity.try_cast("bigint").alias("capacity"),
        as_text(event.level).alias("level"),
        event.ts.try_cast("double").alias("ts"),
        _reason(event),
    )


def envelope(
    event_id: Column,
    key: Column,
    sent_at: datetime,
    schema_id: str,
    track: Column,
    headers: dict[str, Column],
    payload: Column,
) -> Column:
    """Build the JSON message that subscribers receive. Null headers are omitted."""
    all_headers = map_from_arrays(lit(list(headers)), array(*headers.values()))
    meta = struct(
        lit(schema_id).alias("schema_id"),
        track.alias("track"),
        map_filter(all_headers, lambda _, value: value.isNotNull()).alias("headers"),
    )
    return to_json_line(
        event_id.alias("id"),
        key.alias("key"),
        lit(sent_at.timestamp()).alias("ts"),
        meta.alias("meta"),
        payload.alias("payload"),
    )


def build_feedback_messages(
    validated: DataFrame, sent_at: datetime, track: str = DEFAULT_TRACK
) -> DataFrame:
    """Wrap valid events in envelopes keyed by coordinator, with deterministic event ids."""
    event = col("event")
    queue_utilization = utilization(
        as_number(event.queue_size), as_number(event.capacity)
    )
    payload_fields = ("coordinator_id", "queue_size", "capacity", "level", "ts")
    message = envelope(
        event_id=deterministic_id("line_id", "message_key"),
        key=col("message_key"),
        sent_at=sent_at,
        schema_id=FEEDBACK_SCHEMA,
        track=lit(track),
        headers={"utilization": col("utilization"), "reason": col("reason")},
        payload=struct(
            *(event[name].alias(name) for name in payload_fields),
            lit("store").alias("source"),
        ),
    )
    enriched = validated.filter(is_valid()).select(
        "line_id",
        as_text(event.coordinator_id).alias("message_key"),
        as_text(event.level).alias("level"),
        format_string("%.6f", bround(queue_utilization, 6)).alias("utilization"),
        _reason(event),
        event,
    )
    return enriched.withColumn("envelope", message).drop("event")


def service_health(lines: DataFrame) -> DataFrame:
    """Return the latest state and report counts for each service.

    A report is degraded if any of its components is not healthy.
    """
    report = col("report")
    parsed = with_parsed_column_once(
        lines,
        "report",
        parse_json_object(col("line_text"), ["service", "ts", "components"]),
    )
    is_degraded = exists(
        as_array(report.components),
        lambda component: ~try_variant_get(component, "$.state", "string").eqNullSafe(
            "healthy"
        ),
    )
    reports = parsed.filter(is_string(report.service) & is_number(report.ts)).select(
        as_text(report.service).alias("service"),
        as_number(report.ts).alias("ts"),
        "line_id",
        when(is_degraded, "degraded").otherwise("healthy").alias("state"),
    )
    latest = F.max(struct("ts", "line_id", "state"))
    return reports.groupBy("service").agg(
        latest.state.alias("latest_state"),
        latest.line_id.alias("latest_line_id"),
        count("*").alias("report_count"),
        count_if(col("state") == "degraded").alias("degraded_count"),
    )


def _reason(event: Column) -> Column:
    return nullif(as_string(event.reason), lit("")).alias("reason")
