"""Maintain the job-run ledger.

Tracker events are first deduplicated into an event table. The ledger then merges the versions of
that table it has not yet processed, so a failure between the two steps is harmless.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotelake.catalog import JOB_RUNS, RUN_EVENTS
from quotelake.functions.json_values import to_json_line
from quotelake.functions.times import DAY, Instant, instant
from quotelake.jobs.rejects import quarantine, route
from quotelake.jobs.writes import (
    WriteReport,
    merge_aggregates,
    delete_where,
    insert_absent,
)
from quotelake.operators import runs
from quotelake.operators.validation import is_valid
from quotelake.sources.store import Store
from quotelake.sources.table import Mark


def job_runs(store: Store) -> DataFrame:
    """Return the started runs in the ledger, as input for the reports in `operators.runs`."""
    return runs.filter_started_runs(store.read(JOB_RUNS))


def record_events(store: Store, events: DataFrame) -> WriteReport:
    """Merge tracker events into the ledger, tolerating duplicates and out-of-order delivery.

    Invalid start and completion events are quarantined. Events for a run that has not started are
    stored in the ledger but stay hidden until its start event arrives.
    """
    write = partial(record_valid_events, store)
    return route(
        runs.validate_run_events(events), write, partial(quarantine, store, RUN_EVENTS)
    )


def record_valid_events(store: Store, events: DataFrame) -> WriteReport:
    """Like `record_events`, but skip validation for events known to be valid."""
    event_log = store.table(RUN_EVENTS)
    ledger = store.table(JOB_RUNS)
    report = insert_absent(event_log, runs.deduplicate_events(events))

    log_snapshot = event_log.snapshot()
    merged_version = ledger.snapshot().position_in(RUN_EVENTS.name)
    if files := log_snapshot.files_after(merged_version):
        partials = runs.aggregate_events_by_run(
            event_log.scan(files).filter(col("added_in") > merged_version)
        )
        mark = Mark(RUN_EVENTS.name, log_snapshot.number)
        merge_aggregates(
            ledger, partials, runs.run_state_aggs(), mark, runs.with_derived_columns
        )
    return report


def build_ledger(store: Store, history: DataFrame) -> WriteReport:
    """Record a complete event history and quarantine the events of runs that never started."""
    report = record_events(store, history)
    orphans = (
        runs.validate_run_events(history)
        .filter(is_valid())
        .join(job_runs(store), "run_id", "anti")
    )
    rejects = orphans.select(
        to_json_line(*RUN_EVENTS.columns).alias("line_text"),
        lit(["unknown_run:run_id"]).alias("faults"),
    )
    quarantine(store, RUN_EVENTS, rejects)
    return report


def delete_expired_runs(
    store: Store, days: int = 90, as_of: Instant | None = None
) -> int:
    """Delete runs that completed more than `days` ago and return the number deleted."""
    is_expired = col("completed_at") < instant(as_of) - days * DAY
    return delete_where(
        store.table(JOB_RUNS).snapshot(), is_expired & col("started_at").isNotNull()
    )
