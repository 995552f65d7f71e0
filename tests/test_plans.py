"""Compare each plan with its SQL or plain Python reference on sample and edge-case data."""

import bisect
import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from quotelake import plans
from quotelake.catalog import BARS
from quotelake.functions.times import instant
from quotelake.plans import sql
from quotelake.sources.dataset import SCHEMAS
from tests import brute_force
from tests.awkward_data import write_dataset
from tests.support import assert_records_equal, records


class QueryResults:
    """Spark plan and DuckDB query results for one dataset. Plans are prefetched in a thread pool."""

    def __init__(self, spark, data_dir, pool):
        self._run = lambda name: pool.submit(
            lambda: records(plans.get_plans_by_name()[name](spark, data_dir))
        )
        self._running = {}
        self._duckdb = duckdb.connect()
        self._duckdb.execute("SET timezone = 'UTC'")
        for table in SCHEMAS:
            self._duckdb.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def start(self, name):
        if name not in self._running:
            self._running[name] = self._run(name)
        return self._running[name]

    def plan(self, name):
        return self.start(name).result()

    def query(self, sql_text):
        return self._duckdb.sql(sql_text).to_arrow_table().to_pylist()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def results(request, spark, data_root, tmp_path_factory):
    session = spark.newSession()
    if request.param == "sample":
        data_dir = data_root / "sf0.01"
    else:
        data_dir = tmp_path_factory.mktemp("awkward")
        write_dataset(spark, data_dir, seed=1)
        # Results must not depend on the session time zone or on automatic broadcast joins.
        session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pool = ThreadPoolExecutor(4)
    query_results = QueryResults(session, str(data_dir), pool)
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if params.get("results") == request.param and "plan" in params:
            query_results.start(params["plan"])
    yield query_results
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", sql.names("partial"))
def test_deterministic_columns_match_reference_sql(results, plan):
    result_sets = results.plan(plan), results.query(sql.load_sql(plan))
    columns = [name for name in result_sets[1][0] if not name.startswith("true_")]
    assert_records_equal(
        *(
            [{name: row[name] for name in columns} for row in rows]
            for rows in result_sets
        )
    )


@pytest.mark.parametrize("plan", ["stream_bounded_queues"])
def test_bounded_queue_outcomes_match_sequential_simulation(results, plan):
    distinct_signals = results.query(
        "SELECT DISTINCT seq, provider, upper(symbol) AS symbol FROM signal_feed"
    )
    signals = results.query("FROM signal_feed")
    expected = []
    for strategy in "error", "drop_oldest":
        outcomes = brute_force.simulate_queue_outcomes(signals, 5, 2, strategy)
        for row in distinct_signals:
            outcome_fields = zip(
                ("outcome", "settled_at", "queue_size"), outcomes[row["seq"]]
            )
            expected.append({"strategy": strategy, **row, **dict(outcome_fields)})
    assert_records_equal(results.plan(plan), expected)


def test_error_message_is_set_only_for_failed_loads(results):
    for load in results.plan("tracked_provider_loads"):
        message = load["error_message"]
        assert message if load["status"] == "failure" else message is None


def test_gap_backfills_have_unique_idempotency_keys(results):
    keys = [gap["idempotency_key"] for gap in results.plan("plan_gap_backfills")]
    assert len(set(keys)) == len(keys)


def test_ndjson_export_of_bars_is_lossless(results):
    stored_bars = results.query(f"SELECT {', '.join(BARS.columns)} FROM bars")
    bars_by_key = {tuple(bar[name] for name in BARS.key): bar for bar in stored_bars}
    for line in results.plan("dump_ndjson_bars"):
        exported_bar = json.loads(line["line_text"], parse_float=Decimal)
        exported_bar["ts"] = datetime.fromisoformat(exported_bar["ts"])
        assert exported_bar == bars_by_key[tuple(line[name] for name in BARS.key)]


def test_only_empty_exports_have_zero_bytes(results):
    for export in results.plan("dump_ndjson_all_tables"):
        assert (export["byte_count"] > 0) == (export["row_count"] > 0)


def test_compaction_leaves_hot_partition_sizes_unchanged(results):
    for chunk in results.plan("compact_cold_chunks"):
        assert min(chunk["bytes_before"], chunk["bytes_after"]) > 0
        assert chunk["compacted"] or chunk["bytes_before"] == chunk["bytes_after"]


def test_approx_distinct_counts_are_within_tolerance(results):
    summary = results.plan("approx_signal_summary")
    estimates = {(row["provider"], row["signal_day"]): row for row in summary}
    for day in results.query(sql.load_sql("approx_signal_summary")):
        for metric in ("symbols", "signals"):
            estimate = estimates[day["provider"], day["signal_day"]][f"approx_{metric}"]
            assert estimate == pytest.approx(day[f"true_{metric}"], rel=0.05, abs=2)


def test_approx_percentiles_are_observed_latencies_within_rank_tolerance(results):
    estimates = {
        row["sink"]: row for row in results.plan("approx_write_latency_percentiles")
    }
    for sink in results.query(sql.load_sql("approx_write_latency_percentiles")):
        sorted_latencies = sink["true_latencies"]
        count = sink["write_count"]
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            value = estimates[sink["sink"]][name]
            tolerance = 0.002 * count + 1
            min_rank = sorted_latencies.index(value) + 1
            max_rank = bisect.bisect_right(sorted_latencies, value)
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_envelopes_match_source_events(results):
    lines = results.query("SELECT line_id, line_text FROM landing_lines")
    text_by_line_id = {line["line_id"]: line["line_text"] for line in lines}
    ids = []
    for message in results.plan("stream_publish_feedback"):
        event, envelope = json.loads(text_by_line_id[message["line_id"]]), json.loads(
            message["envelope"]
        )
        ids.append(envelope.pop("id"))
        assert envelope.pop("ts") == pytest.approx(instant().timestamp(), abs=3600)
        headers = {
            name: message[name] for name in ("utilization", "reason") if message[name]
        }
        payload_fields = ("coordinator_id", "queue_size", "capacity", "level", "ts")
        assert envelope == {
            "key": event["coordinator_id"],
            "meta": {
                "schema_id": "telemetry.FeedbackEvent",
                "track": "v1",
                "headers": headers,
            },
            "payload": {
                **{name: event[name] for name in payload_fields},
                "source": "store",
            },
        }
    assert len(set(ids)) == len(ids)


def test_schema_digests_match_canonical_json_digests(results):
    files = results.query(
        "FROM landing_lines WHERE kind = 'schema_local' ORDER BY line_id"
    )
    text_by_path = {file["file_path"]: file["line_text"] for file in files}
    for schema in results.plan("schema_snapshots"):
        text = text_by_path[f"{schema['service']}/{schema['schema_name']}.json"]
        assert schema["digest"] == brute_force.digest(text)


def test_runs_are_grouped_by_config_fingerprint(results):
    start_events = results.query("""SELECT DISTINCT ON (run_id) * FROM run_events
           WHERE kind = 'start' AND job_name IS NOT NULL AND run_mode IN ('live', 'backfill')
           ORDER BY event_id""")
    start_times = defaultdict(list)
    for event in start_events:
        digest = brute_force.digest(event["config"])
        start_times[event["job_name"], digest and digest[:16]].append(event["event_ts"])
    columns = ("job_name", "config_fingerprint", "run_count", "first_used", "last_used")
    expected = [
        dict(zip(columns, (*key, len(times), min(times), max(times))))
        for key, times in start_times.items()
    ]
    assert_records_equal(results.plan("config_fingerprints"), expected)


def test_registry_validation_matches_static_feedback_rules(results):
    registry_results = results.plan("validate_against_registry")
    events = results.query("FROM landing_lines WHERE kind IN ('feedback', 'health')")
    assert {row["line_id"] for row in registry_results} == {
        row["line_id"] for row in events
    }
    is_valid_by_line_id = {
        row["line_id"]: row["is_valid"]
        for row in results.plan("validate_feedback_events")
    }
    for result in registry_results:
        if result["track"] is None:
            assert result["is_valid"] is None
        elif result["kind"] == "feedback":
            assert result["is_valid"] == is_valid_by_line_id[result["line_id"]]
