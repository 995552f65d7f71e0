"""Aggregate tracker events into the job-run ledger and report on the resulting runs.

Each event is first converted to a partial ledger row. The same aggregates then merge those rows,
whether they come from individual events or the stored ledger, regardless of arrival order.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    map_concat,
    map_filter,
    nullif,
    parse_json,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)

from quotelake.catalog import (
    JOB_RUNS,
    RUN_EVENTS,
    RUN_MODES,
    RUN_OUTCOMES,
    RUN_START_FIELDS,
)
from quotelake.functions.digests import config_fingerprint
from quotelake.functions.json_values import as_map, to_json_line, parse_json_value
from quotelake.functions.times import DAY, MINUTE, Instant, elapsed_ms, instant
from quotelake.operators.histograms import compute_cumulative_counts
from quotelake.operators.ordered import first_by, top_n_per_group, last_by
from quotelake.operators.validation import validate_rows

# Upper bounds of the run duration histogram, in seconds.
DURATION_BOUNDS = (1, 5, 10, 30, 60, 300, 600, 1800, 3600)

_START_COLUMNS = [field.name for field in RUN_START_FIELDS]


def validate_run_events(events: DataFrame) -> DataFrame:
    """Add `faults` for events that cannot be applied: invalid starts and completions."""
    is_start = col("kind") == "start"
    is_completion = col("kind") == "complete"
    return validate_rows(
        events,
        RUN_EVENTS,
        when(is_start & col("job_name").isNull(), "required:job_name"),
        when(is_start & ~_is_one_of("run_mode", RUN_MODES), "domain:run_mode"),
        when(is_completion & ~_is_one_of("status", RUN_OUTCOMES), "domain:status"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(list(RUN_EVENTS.key))


def aggregate_events_by_run(events: DataFrame) -> DataFrame:
    """Aggregate distinct `events` to one partial ledger row per run, even without a start event."""
    kind = col("kind")
    event_id = col("event_id")
    event_ts = col("event_ts")
    is_start = (
        (kind == "start")
        & col("job_name").isNotNull()
        & _is_one_of("run_mode", RUN_MODES)
    )
    is_completion = (kind == "complete") & _is_one_of("status", RUN_OUTCOMES)
    is_progress = kind == "progress"
    progress_columns = ("rows_written", "rows_failed", "min_ts", "max_ts")
    partial_rows = events.withColumns(
        {
            "start_event_id": when(is_start, event_id),
            "started_at": event_ts,
            "complete_event_id": when(is_completion, event_id),
            "completed_at": event_ts,
            "symbols_event_id": when(
                is_progress & col("symbols").isNotNull(), event_id
            ),
            "last_heartbeat": when(is_progress & col("heartbeat"), event_ts),
            **{name: when(is_progress, col(name)) for name in progress_columns},
        }
    )
    per_run = partial_rows.groupBy("run_id").agg(*run_state_aggs(settings="config"))
    fingerprint = config_fingerprint(col("config"))
    return per_run.withColumn("config_fingerprint", fingerprint).drop("config")


def run_state_aggs(settings: str = "config_fingerprint") -> list[Column]:
    """Return aggregates that keep the first start, the last completion and the total progress."""
    start_columns = [*_START_COLUMNS, settings, "started_at", "start_event_id"]
    completion_columns = [
        "status",
        "error_message",
        "completed_at",
        "complete_event_id",
    ]
    return [
        *first_by(start_columns, "start_event_id"),
        *last_by(completion_columns, "complete_event_id"),
        *last_by(["symbols", "symbols_event_id"], "symbols_event_id"),
        zeroifnull(F.sum("rows_written")).alias("rows_written"),
        zeroifnull(F.sum("rows_failed")).alias("rows_failed"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        F.max("last_heartbeat").alias("last_heartbeat"),
    ]


def with_derived_columns(folded: DataFrame) -> DataFrame:
    """Mark unfinished runs as running, compute the duration and add the heartbeat to `metadata`."""
    return folded.withColumns(
        {
            "status": coalesce("status", lit("running")),
            "elapsed_ms": elapsed_ms("started_at", "completed_at"),
            "metadata": _metadata_with_heartbeat(),
        }
    )


def filter_started_runs(ledger_rows: DataFrame) -> DataFrame:
    """Keep only the runs that have a valid start event."""
    return ledger_rows.filter(col("start_event_id").isNotNull()).select(
        *JOB_RUNS.columns
    )


def build_runs_from_events(events: DataFrame) -> DataFrame:
    """Build runs from a complete history of tracker events."""
    return filter_started_runs(
        with_derived_columns(aggregate_events_by_run(deduplicate_events(events)))
    )


def find(runs: DataFrame, run_id: int) -> DataFrame:
    """Return the run with this id, or an empty DataFrame if there is none."""
    return runs.filter(col("run_id") == run_id)


def get_recent_runs(
    runs: DataFrame, limit: int = 50, job_name: str | None = None
) -> DataFrame:
    """Return the `limit` most recently started runs, newest first, optionally for one job."""
    filtered = runs if job_name is None else runs.filter(col("job_name") == job_name)
    return filtered.orderBy(*_newest_first()).limit(limit)


def get_recent_runs_per_job(runs: DataFrame, limit: int = 50) -> DataFrame:
    """Return each job's `limit` newest runs, ranking the overall top `limit` in `overall_place`."""
    per_job = top_n_per_group(runs, ["job_name"], _newest_first(), limit)
    overall = get_recent_runs(runs, limit).select(
        "run_id",
        row_number().over(Window.orderBy(*_newest_first())).alias("overall_place"),
    )
    return per_job.join(overall, "run_id", "left")


def find_stuck_runs(
    runs: DataFrame, as_of: Instant | None = None, timeout: timedelta = 15 * MINUTE
) -> DataFrame:
    """Return in-progress runs whose last heartbeat is missing or older than `timeout`."""
    heartbeat = col("last_heartbeat")
    is_unresponsive = heartbeat.isNull() | (heartbeat < instant(as_of) - timeout)
    return runs.filter((col("status") == "running") & is_unresponsive).select(
        "run_id", "job_name", "provider", "started_at", "last_heartbeat", "rows_written"
    )


def summary(
    runs: DataFrame, as_of: Instant | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Summarize runs started less than `lookback` ago by job, provider and status."""
    return (
        runs.filter(col("started_at") > instant(as_of) - lookback)
        .groupBy("job_name", "provider", "status")
        .agg(
            count("*").alias("run_count"),
            avg("elapsed_ms").alias("avg_duration_ms"),
            F.sum("rows_written").alias("total_rows"),
            F.max("started_at").alias("last_run_at"),
            count_if(col("status") == "failure").alias("failure_count"),
        )
    )


def get_latest_completions(runs: DataFrame) -> DataFrame:
    """Return the latest run per job and status, with its high-water mark for incremental loads."""
    output_columns = ["run_id", "completed_at", "max_ts", "symbol_list"]
    return (
        runs.withColumn("symbol_list", array_join("symbols", ", "))
        .groupBy("job_name", "status")
        .agg(*last_by(output_columns, struct("completed_at", "run_id")))
    )


def compute_duration_metrics(runs: DataFrame) -> DataFrame:
    """Compute the count of started runs and the duration histogram of finished runs, by label."""
    labels = ["job_name", "provider", "run_mode", "status"]
    status = col("status")
    status_labels = array_remove(array(lit("started"), status), "running")
    observations = runs.withColumns(
        {
            "provider": coalesce(nullif("provider", lit("")), lit("unknown")),
            "seconds": zeroifnull("elapsed_ms") / 1000,
        }
    ).withColumn("status", explode(status_labels))
    buckets = compute_cumulative_counts(
        observations, labels, "seconds", DURATION_BOUNDS, "run_count"
    )
    return buckets.filter((status != "started") | (col("le") == math.inf))


def summarize_config_usage(runs: DataFrame) -> DataFrame:
    """Return the run count and the first and last use of each configuration, per job."""
    return runs.groupBy("job_name", "config_fingerprint").agg(
        count("*").alias("run_count"),
        F.min("started_at").alias("first_used"),
        F.max("started_at").alias("last_used"),
    )


def _newest_first() -> list[Column]:
    return [desc("started_at"), desc("run_id")]


def _is_one_of(column: str, values: tuple[str, ...]) -> Column:
    return col(column).isNotNull() & col(column).isin(*values)


def _metadata_with_heartbeat() -> Column:
    """Set `last_heartbeat` in the metadata. Text that is not a JSON object moves to `original`."""
    metadata = coalesce("metadata", lit("{}"))
    wrapped = create_map(lit("original"), metadata.cast("variant"))
    entries = coalesce(as_map(parse_json_value(metadata)), wrapped)
    other_entries = map_filter(entries, lambda key, _: key != "last_heartbeat")
    heartbeat = as_map(parse_json(to_json_line("last_heartbeat")))
    updated = to_json(map_concat(other_entries, heartbeat))
    return when(col("last_heartbeat").isNull(), metadata).otherwise(updated)
