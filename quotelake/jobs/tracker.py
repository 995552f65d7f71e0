"""Track the start, progress and outcome of a running job.

Each event is written to a topic as one small file without running a Spark job, so any number of
jobs can report concurrently. The ledger ingests events via `sync_ledger` or a stream on that topic.
"""

from __future__ import annotations

import json
import secrets
import time
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from datetime import datetime

from quotelake.catalog import RUN_EVENTS, RUN_MODES, RUN_OUTCOMES, to_ddl
from quotelake.functions.times import Instant, instant
from quotelake.jobs.ledger import record_events
from quotelake.jobs.writes import WriteReport
from quotelake.sources.store import Store


class Run:
    """A tracked run. As a context manager it completes on exit, as failed if the block raises."""

    def __init__(self, store: Store, run_id: int):
        self.run_id = run_id
        self._calls = store.topic(RUN_EVENTS.name)
        self._last_event_id = 0
        self._completed = False

    @classmethod
    def start(
        cls,
        store: Store,
        job_name: str,
        *,
        run_mode: str = "live",
        dataset_name: str | None = None,
        provider: str | None = None,
        config: Mapping | None = None,
        code_version: str | None = None,
        metadata: Mapping | None = None,
    ) -> Run:
        if run_mode not in RUN_MODES:
            raise ValueError(f"unknown mode {run_mode!r}; choose from {RUN_MODES}")
        # Epoch millis in the high bits, random low bits: time-ordered IDs without coordination.
        run = cls(store, time.time_ns() // 1_000_000 << 21 | secrets.randbits(21))
        run._report(
            "start",
            job_name=job_name,
            run_mode=run_mode,
            dataset_name=dataset_name,
            provider=provider,
            config=None if config is None else json.dumps(config),
            code_version=code_version,
            metadata=json.dumps(metadata or {}),
        )
        return run

    def progress(
        self,
        rows_written: int = 0,
        rows_failed: int = 0,
        *,
        symbols: Sequence[str] | None = None,
        min_ts: Instant | None = None,
        max_ts: Instant | None = None,
        heartbeat: bool = True,
    ) -> None:
        """Increment the run's counters, extend its time range and replace its symbols if given."""
        self._report(
            "progress",
            rows_written=rows_written,
            rows_failed=rows_failed,
            symbols=symbols,
            min_ts=min_ts and instant(min_ts),
            max_ts=max_ts and instant(max_ts),
            heartbeat=heartbeat,
        )

    def complete(
        self, status: str = "success", error_message: str | None = None
    ) -> None:
        if status not in RUN_OUTCOMES:
            raise ValueError(f"unknown status {status!r}; choose from {RUN_OUTCOMES}")
        self._report("complete", status=status, error_message=error_message)
        self._completed = True

    def __enter__(self) -> Run:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            self.complete("failure", f"{error_type.__name__}: {error}")
        elif not self._completed:
            self.complete()

    def _report(self, kind: str, **fields: object) -> None:
        event_id = self._last_event_id = max(time.time_ns(), self._last_event_id + 1)
        event = {
            "event_id": event_id,
            "run_id": self.run_id,
            "kind": kind,
            "event_ts": instant(),
        }
        payload = json.dumps(event | fields, default=datetime.isoformat)
        self._calls.add_text(f"{self.run_id}-{event_id}.json", payload)


def sync_ledger(store: Store) -> WriteReport:
    """Merge the tracker events emitted since the last sync into the ledger."""
    topic = store.topic(RUN_EVENTS.name)
    reports = [WriteReport()]
    if topic.exists():
        events = store.spark.readStream.schema(to_ddl(RUN_EVENTS.fields)).json(
            topic.path
        )
        (
            events.writeStream.foreachBatch(
                lambda batch, _: reports.append(record_events(store, batch))
            )
            .option("checkpointLocation", store.checkpoint("sync_ledger"))
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    return WriteReport(*map(sum, zip(*map(astuple, reports))))
