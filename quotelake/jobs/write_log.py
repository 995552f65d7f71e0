"""Log every attempt to write a batch, whether from a stream or a standalone call."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, zeroifnull

from quotelake.functions.times import instant
from quotelake.jobs.writes import WriteReport
from quotelake.sources.dataset import COORDINATOR_LOG_SCHEMA
from quotelake.sources.store import Store
from quotelake.sources.table import Mark

SINGLE_WRITES_SOURCE = "calls"

_COUNT_COLUMNS = tuple(asdict(WriteReport()))


def logged(
    store: Store,
    sink: str,
    write: Callable[[], WriteReport],
    stream: str = SINGLE_WRITES_SOURCE,
    mark: Mark | None = None,
    attempt: int = 1,
) -> WriteReport:
    """Call `write` and log its latency along with its row counts or error.

    Success is logged once per `mark`, so a batch that Spark replays is not double-counted.
    """
    start_time = time.monotonic()

    def log_attempt(file_prefix: str, **outcome: object) -> None:
        entry = {
            "entry_id": time.time_ns(),
            "coordinator_id": stream,
            "ts": instant().isoformat(),
            "op": "write",
            "sink": sink,
            "batch_id": mark and mark.position,
            "attempt": attempt,
            "latency_s": time.monotonic() - start_time,
        }
        store.write_log().add_text(
            f"{file_prefix}-{sink}.json", json.dumps(entry | outcome)
        )

    try:
        report = write()
    except Exception as error:
        error_fields = {"error_type": type(error).__name__, "error_message": str(error)}
        log_attempt(uuid.uuid4().hex, status="failure", **error_fields)
        raise
    log_attempt(
        mark.name if mark else uuid.uuid4().hex, status="success", **asdict(report)
    )
    return report


def read_write_attempts(store: Store) -> DataFrame:
    """Return all logged write attempts in the schema that `operators.write_attempts` expects."""
    counts_ddl = ", ".join(f"{name} bigint" for name in ("batch_id", *_COUNT_COLUMNS))
    attempts = store.write_log().read(f"{COORDINATOR_LOG_SCHEMA}, {counts_ddl}", "json")
    return attempts.withColumn("batch_rows", col("submitted") - col("rejected"))


def totals(store: Store) -> DataFrame:
    """Return batches written, failed attempts, mean latency and row counts per stream and sink."""
    return (
        read_write_attempts(store)
        .groupBy(col("coordinator_id").alias("stream"), "sink")
        .agg(
            count_if(col("status") == "success").alias("batches"),
            count_if(col("status") == "failure").alias("failures"),
            avg("latency_s").alias("avg_latency_s"),
            *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        )
    )
