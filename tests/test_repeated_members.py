"""Tests for parsing JSON objects with duplicate keys under Spark's default settings."""

import pytest

from quotelake.operators import landing, telemetry
from quotelake.operators.registry import validate_events
from quotelake.sources.schema_files import read_documents
from tests.support import landed, values, write_lines

FEEDBACK_TEMPLATE = (
    '{"coordinator_id":"c","queue_size":1,"capacity":2,"ts":1,"level":"ok",%s}'
)


@pytest.fixture
def session(spark):
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    return default_session


def test_health_report_with_duplicate_keys_is_not_dropped(session):
    line = (
        '{"service":"s","ts":1,"components":[{"name":"a","name":"b","state":"down"}]}'
    )
    health_df = telemetry.service_health(landed(session, [line], "health"))
    assert values(health_df, "latest_state", "degraded_count") == [("degraded", 1)]


def test_dead_letter_with_duplicate_keys_is_not_dropped(session):
    lines_df = landed(
        session, ['{"ts":1,"error":"busy","items":[{"a":1,"a":2}]}'], "dead_letter"
    )
    triage_df = landing.triage_dead_letters(landing.parse_dead_letter_records(lines_df))
    assert values(triage_df, "retryable", "item_count") == [(True, 1)]


def test_feedback_with_duplicate_keys_is_valid(session):
    lines_df = landed(
        session, [FEEDBACK_TEMPLATE % '"reason":{"a":1,"a":2}'], "feedback"
    )
    assert values(telemetry.validate_feedback(lines_df), "faults") == [[]]


def test_registry_validates_last_duplicate_key_and_reports_unchecked_rules(
    session, tmp_path
):
    level_rule = {"level": {"const": "soft"}}
    capacity_rule = {"capacity": {"multipleOf": 7}}
    for track, rules in ("v1", level_rule), ("v2", level_rule | capacity_rule):
        write_lines(
            tmp_path / track / "telemetry.FeedbackEvent.json", [{"properties": rules}]
        )
    lines_df = landed(
        session,
        [FEEDBACK_TEMPLATE % f'"level":"{v}"' for v in ("soft", "hard")],
        "feedback",
    )
    results_df = validate_events(lines_df, read_documents(session, tmp_path))
    assert values(results_df, "line_id", "track", "is_valid", "unchecked") == [
        (1, "v1", True, []),
        (1, "v2", None, ["multipleOf"]),
        (2, "v1", False, []),
        (2, "v2", False, ["multipleOf"]),
    ]
