"""Run the loads of a provider feed as tracked, atomic jobs.

Each `load_id` is one run in the ledger. All loads of a feed are processed in a single merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    format_string,
    get,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from quotelake import __version__
from quotelake.catalog import PROVIDER_BARS
from quotelake.functions.json_values import to_json_line
from quotelake.functions.times import DAY, shift_timestamp
from quotelake.jobs.feeds import apply_in_any_order, validate_feed
from quotelake.jobs.ledger import job_runs, record_valid_events
from quotelake.operators.validation import require_columns
from quotelake.session import cached
from quotelake.sources.store import Store

JOB_NAME = "provider_load"
# A load is a backfill if its latest bar is older than this on arrival.
MAX_LIVE_LAG = DAY

_RUN_EVENT_TYPES = ("start", "progress", "complete")


def run_loads(store: Store, feed: DataFrame) -> None:
    """Record each load's start, merge the loads with no invalid rows, and record the outcomes.

    Tracker events are derived deterministically from the feed, so reruns are idempotent. A failure
    before the last step leaves the runs in the `running` state.
    """
    require_columns(feed, ["load_id", "received_at"])
    validated = validate_feed(feed, PROVIDER_BARS)
    with cached(_summarise_loads(validated)) as loads:
        record_valid_events(store, _build_start_events(loads))
        valid_load_rows = validated.join(
            loads.filter(col("bad_rows") > 0), "load_id", "anti"
        )
        apply_in_any_order(store, PROVIDER_BARS, valid_load_rows)
        record_valid_events(store, _build_end_events(loads))


def get_load_outcomes(store: Store) -> DataFrame:
    """Return each load's ledger entry and the number of stored bars that still come from it."""
    bar_counts = (
        store.read(PROVIDER_BARS).groupBy(col("load_id").alias("run_id")).count()
    )
    loads = job_runs(store).filter(col("job_name") == JOB_NAME)
    return loads.join(bar_counts, "run_id", "left").select(
        col("run_id").alias("load_id"),
        "status",
        "rows_written",
        zeroifnull("count").alias("keys_held"),
        "symbols",
        "min_ts",
        "max_ts",
        "error_message",
    )


def _summarise_loads(validated: DataFrame) -> DataFrame:
    first_error = get("faults", 0).alias("fault")
    return (
        validated.select(
            "load_id", "seq", "received_at", "provider", "symbol", "ts", first_error
        )
        .distinct()
        .groupBy("load_id")
        .agg(
            count("*").alias("all_rows"),
            count("fault").alias("bad_rows"),
            F.min("fault").alias("fault"),
            F.min("provider").alias("provider"),
            sort_array(collect_set("symbol")).alias("symbols"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def _build_start_events(loads: DataFrame) -> DataFrame:
    is_backfill = shift_timestamp("max_ts", MAX_LIVE_LAG) < col("first_received")
    run_config = {
        "dataset_name": lit(PROVIDER_BARS.name),
        "provider": col("provider"),
        "run_mode": when(is_backfill, "backfill").otherwise("live"),
    }
    return _calls(
        loads,
        "start",
        job_name=lit(JOB_NAME),
        config=to_json_line(*(value.alias(name) for name, value in run_config.items())),
        code_version=lit(__version__),
        **run_config,
    )


def _build_end_events(loads: DataFrame) -> DataFrame:
    is_success = col("bad_rows") == 0
    progress_events = _calls(
        loads,
        "progress",
        rows_written=when(is_success, col("all_rows")),
        rows_failed=when(~is_success, col("all_rows")),
        heartbeat=lit(True),
        **{
            name: when(is_success, col(name))
            for name in ("symbols", "min_ts", "max_ts")
        },
    )
    error = format_string(
        "%d of %d rows break a rule (%s)", "bad_rows", "all_rows", "fault"
    )
    completion_events = _calls(
        loads,
        "complete",
        status=when(is_success, "success").otherwise("failure"),
        error_message=when(~is_success, error),
    )
    return progress_events.unionByName(completion_events, allowMissingColumns=True)


def _calls(loads: DataFrame, kind: str, **extra_columns: Column) -> DataFrame:
    return loads.select(
        lit(_RUN_EVENT_TYPES.index(kind)).cast("bigint").alias("event_id"),
        col("load_id").alias("run_id"),
        lit(kind).alias("kind"),
        col("first_received" if kind == "start" else "last_received").alias("event_ts"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )
