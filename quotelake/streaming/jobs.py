"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotelake.catalog import BARS
from quotelake.sources.store import Store
from quotelake.streaming import editions, feedback, ingest, stateful, views
from quotelake.streaming.runner import (
    Batching,
    RunningQuery,
    Sink,
    StatefulTransform,
    start,
)

_ORDER_COLUMNS = {
    "landing_lines": ("line_id",),
    "ohlcv_feed": ("received_at", "seq"),
    "signal_feed": ("seq",),
    "bars": ("updated_at", *BARS.key),
    "run_events": ("event_id", "run_id"),
    "coordinator_log": ("entry_id",),
}


class StreamJob(NamedTuple):
    """A job's named sinks and the `sources.dataset` table that defines its input schema.

    `needs_order` means that batches must follow that table's sort order, as they do when a row
    limit is set. If `stateful` is given, it transforms the stream before it reaches the sinks.
    """

    source: str
    sinks: Mapping[str, Sink]
    needs_order: bool = False
    stateful: StatefulTransform | None = None

    def start(
        self, store: Store, name: str, stream: DataFrame, batching: Batching
    ) -> RunningQuery:
        ordered_batching = replace(batching, order=_ORDER_COLUMNS[self.source])
        return start(
            store, name, stream, self.sinks, ordered_batching, stateful=self.stateful
        )


STREAM_JOBS = {
    "landed_lines": StreamJob("landing_lines", ingest.line_sinks()),
    "feedback": StreamJob("landing_lines", {"feedback": feedback.publish}),
    "provider_bars": StreamJob(
        "ohlcv_feed", {"provider_bars": ingest.store_provider_bars}
    ),
    "signals": StreamJob("signal_feed", {"signals": ingest.store_signals}),
    "signal_changes": StreamJob(
        "signal_feed", {"signals": ingest.store_and_pass_on_signals}, needs_order=True
    ),
    "current_signals": StreamJob(
        "signal_feed", {"current_signals": views.keep_current_signals}
    ),
    "latest_prices": StreamJob("bars", {"latest_prices": views.keep_latest_prices}),
    "hourly_bars": StreamJob("bars", {"hourly_bars": views.keep_hourly_bars}),
    "bar_editions": StreamJob(
        "ohlcv_feed", {"bar_editions": editions.publish}, needs_order=True
    ),
    "job_runs": StreamJob("run_events", {"job_runs": ingest.track_runs}),
    "backpressure": StreamJob(
        "coordinator_log", {"level_events": views.raise_backpressure}, needs_order=True
    ),
    "backpressure_from_state": StreamJob(
        "coordinator_log",
        {"level_events": stateful.store_level_changes},
        needs_order=True,
        stateful=stateful.level_changes,
    ),
    "hourly_bars_from_state": StreamJob(
        "bars", {"hourly_bars": stateful.store_hours}, stateful=stateful.with_open_hours
    ),
    "provider_bars_without_repeats": StreamJob(
        "ohlcv_feed",
        {"provider_bars": ingest.store_provider_bars},
        stateful=ingest.without_repeats,
    ),
    "signals_without_repeats": StreamJob(
        "signal_feed",
        {"signals": ingest.store_signals},
        stateful=ingest.without_repeats,
    ),
}
