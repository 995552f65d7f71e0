"""Tests for schema drift and registry validation. The truncated documents are synthetic."""

import json

import pytest

from quotelake.jobs import drift
from quotelake.operators.registry import validate_events
from quotelake.sources.event_log import EventLog
from quotelake.sources.folders import Folder
from quotelake.sources.schema_files import read_documents
from tests import brute_force
from tests.support import landed, read_part_lines, values, write_lines


@pytest.fixture
def folders(tmp_path):
    files = {
        "local/a b+c/_metadata.json": '{"track": "v2", "version": "1.0"}',
        "local/a b+c/Same.json": '{\n  "b": 1,\n  "a": [1, 2]\n}',
        "local/a b+c/Moved.json": '{"a": [2, 1]}',
        "local/plain/Same.json": "{}",
        "local/plain/Cut.json": "{",
        "registry/v2/_metadata.json": '{"version": "1.1"}',
        "registry/v2/Same.json": '{"a":[1,2],"b":1}',
        "registry/v2/Moved.json": '{"a": [1, 2]}',
    }
    for name, text in files.items():
        write_lines(tmp_path / name, [text])
    return tmp_path / "local", tmp_path / "registry"


def test_drift_check_writes_report_and_one_event_per_drifted_schema(
    spark, folders, tmp_path
):
    event_log = EventLog(spark, tmp_path / "events")
    report = drift.check_folder_drift(
        *folders, Folder(spark, tmp_path / "report"), event_log
    )
    assert not report.passed
    assert values(report.schemas, "service", "schema_name", "track", "status") == [
        ("a b+c", "Moved", "v2", "drift"),
        ("a b+c", "Same", "v2", "synced"),
        ("plain", "Cut", "v1", "unreadable"),
        ("plain", "Same", "v1", "missing_in_registry"),
    ]
    assert {len(digest or "") for digest in values(report.schemas, "digest")} == {0, 12}
    totals = json.loads((tmp_path / "report/totals.json").read_text())
    assert (totals["total_schemas"], totals["drifted"], totals["passed"]) == (
        4,
        1,
        False,
    )

    (envelope,) = values(event_log.read("envelope string"), "envelope")
    payload = json.loads(envelope)["payload"]
    assert payload["local_sha256"] == brute_force.digest('{"a": [2, 1]}')
    assert payload["registry_sha256"] == brute_force.digest('{"a": [1, 2]}')
    assert (payload["local_version"], payload["registry_version"]) == ("1.0", "1.1")


def test_drift_check_completes_when_event_log_is_unwritable(spark, folders, tmp_path):
    unwritable_log = EventLog(spark, f"{write_lines(tmp_path / 'file', [])}/events")
    report = drift.check_folder_drift(
        *folders, Folder(spark, tmp_path / "report"), unwritable_log
    )
    assert report.totals["drifted"] == 1


def test_unreadable_files_are_reported(spark, folders, tmp_path):
    report_folder = Folder(spark, tmp_path / "report")
    assert (
        drift.snapshot_schemas(read_documents(spark, folders[0]), report_folder).count()
        == 3
    )
    assert read_part_lines(tmp_path / "report") == [
        '{"service":"plain","schema_name":"Cut"}'
    ]


def test_events_are_validated_against_each_registry_track(spark, tmp_path):
    for track, schema in (
        ("v1", {}),
        ("v2", {"required": ["version"]}),
        ("v3", "{cut"),
    ):
        write_lines(tmp_path / track / "telemetry.HealthStatus.json", [schema])
    lines_df = landed(spark, [{"service": "s"}, "{"], "health").union(
        landed(spark, [{}], "feedback")
    )
    results_df = validate_events(lines_df, read_documents(spark, tmp_path))
    assert values(results_df, "kind", "line_id", "track", "is_valid", "violations") == [
        ("feedback", 1, None, None, None),
        ("health", 1, "v1", True, []),
        ("health", 1, "v2", False, ["$.version: required"]),
        ("health", 2, "v1", False, ["$: malformed"]),
        ("health", 2, "v2", False, ["$: malformed"]),
    ]
