"""Enqueue jobs in the outbox, exactly once per idempotency key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, from_json, inline, lit

from quotelake.catalog import OUTBOX, PROVIDER_BARS, TENANTS
from quotelake.functions.json_values import to_json_line, deterministic_id
from quotelake.functions.times import instant
from quotelake.jobs.rejects import quarantine, route
from quotelake.jobs.writes import WriteReport, insert_absent
from quotelake.operators.feeds import find_intraday_gaps
from quotelake.operators.outbox import validate_requests, deduplicate_requests
from quotelake.sources.store import Store

_GAP_KEY_PREFIX = "gap-"
_GAP_SCHEMA = (
    "provider string, symbol string, bar_interval string, "
    "gap_start timestamp, gap_end timestamp, missing_bars bigint"
)


def enqueue(store: Store, requests: DataFrame) -> WriteReport:
    """Create a job from the first valid request for each new key; later requests are ignored."""
    return route(
        validate_requests(requests, store.read(TENANTS)),
        lambda valid_df: insert_absent(
            store.table(OUTBOX), deduplicate_requests(valid_df)
        ),
        partial(quarantine, store, OUTBOX),
    )


def plan_backfills(store: Store, provider_bars: DataFrame) -> WriteReport:
    """Enqueue a backfill for each gap in intraday bars. Like the bars, the jobs have no tenant."""
    gaps = find_intraday_gaps(provider_bars)
    gap_id = deterministic_id(*PROVIDER_BARS.series, "gap_start", "gap_end")
    jobs = gaps.select(
        concat(lit(_GAP_KEY_PREFIX), gap_id).alias("idempotency_key"),
        lit("backfill").alias("job_type"),
        to_json_line(*gaps.columns).alias("payload"),
        lit(instant()).alias("created_at"),
        *(
            lit(field.default).alias(field.name)
            for field in OUTBOX.fields
            if field.default is not None
        ),
    )
    return insert_absent(store.table(OUTBOX), jobs)


def get_planned_backfills(store: Store) -> DataFrame:
    """Return the gaps for which `plan_backfills` has enqueued a job."""
    jobs = store.read(OUTBOX).filter(
        col("tenant_id").isNull() & col("idempotency_key").startswith(_GAP_KEY_PREFIX)
    )
    return jobs.select(
        inline(array(from_json("payload", _GAP_SCHEMA))), "idempotency_key"
    )
