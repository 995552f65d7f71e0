"""Sinks for backpressure feedback events from the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from quotelake.catalog import FEEDBACK_LEVELS, to_ddl
from quotelake.functions.times import instant
from quotelake.jobs.rejects import route
from quotelake.jobs.writes import WriteReport, merge_aggregates
from quotelake.operators import telemetry
from quotelake.operators.ordered import last_by
from quotelake.sources.store import Store
from quotelake.sources.table import Mark
from quotelake.streaming.ingest import dead_letter

FEEDBACK_TOPIC = "telemetry.feedback"
ARCHIVE_TOPIC = "telemetry.feedback_archive"

_MESSAGE_SCHEMA = (
    "line_id bigint, message_key string, level string, utilization string, reason string, "
    "envelope string"
)


def publish(store: Store, lines: DataFrame, mark: Mark) -> WriteReport:
    """Publish valid events in message envelopes and dead-letter the invalid ones."""

    def write(valid_df: DataFrame) -> WriteReport:
        messages_df = telemetry.build_feedback_messages(valid_df, instant())
        store.topic(FEEDBACK_TOPIC).append(mark.name, messages_df)
        return WriteReport()

    report = _deliver(lines, write, partial(dead_letter, store, FEEDBACK_TOPIC, mark))
    return replace(report, inserted=report.accepted)


def published(store: Store) -> DataFrame:
    return store.topic(FEEDBACK_TOPIC).read(_MESSAGE_SCHEMA)


def archive(store: Store, lines: DataFrame, mark: Mark) -> WriteReport:
    """Append every valid event to the archive topic."""

    def write(valid_df: DataFrame) -> WriteReport:
        store.topic(ARCHIVE_TOPIC).append(
            mark.name, telemetry.extract_feedback_events(valid_df)
        )
        return WriteReport()

    report = _deliver(lines, write)
    return replace(report, inserted=report.accepted)


def read_feedback_archive(store: Store) -> DataFrame:
    return store.topic(ARCHIVE_TOPIC).read(
        f"{to_ddl(FEEDBACK_LEVELS.stored_fields)}, reason string"
    )


def keep_levels(store: Store, lines: DataFrame, mark: Mark) -> WriteReport:
    """Upsert the latest valid event for each coordinator."""
    value_columns = [*(field.name for field in FEEDBACK_LEVELS.value_fields), "line_id"]
    latest_aggs = last_by(value_columns, struct("ts", "line_id"))

    def write(valid_df: DataFrame) -> WriteReport:
        partials_df = (
            telemetry.extract_feedback_events(valid_df)
            .groupBy(*FEEDBACK_LEVELS.key)
            .agg(*latest_aggs)
        )
        return merge_aggregates(
            store.table(FEEDBACK_LEVELS), partials_df, latest_aggs, mark
        )

    return _deliver(lines, write)


def _deliver(
    lines: DataFrame,
    write: Callable[[DataFrame], WriteReport],
    on_rejects: Callable[[DataFrame], None] = lambda rejects: None,
) -> WriteReport:
    validated_df = telemetry.validate_feedback(lines.filter(col("kind") == "feedback"))
    return route(validated_df, write, on_rejects)
