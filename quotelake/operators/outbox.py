"""Validate and deduplicate background job requests so each idempotency key runs once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from quotelake.catalog import OUTBOX
from quotelake.functions.json_values import is_json
from quotelake.operators.ordered import first_by
from quotelake.operators.tenancy import with_known_tenant
from quotelake.operators.validation import validate_rows, is_valid, unknown_tenant_fault


def validate_requests(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Drop exact duplicates, fill in defaults and record validation errors in `faults`."""
    payload = col("payload")
    return validate_rows(
        with_known_tenant(requests.distinct(), tenants),
        OUTBOX,
        unknown_tenant_fault(),
        when(payload.isNotNull() & ~is_json(payload), "type:payload"),
    )


def deduplicate_requests(validated: DataFrame) -> DataFrame:
    """Keep the first valid request per key and count the valid duplicates that followed it."""
    value_columns = [field.name for field in OUTBOX.value_fields]
    return (
        validated.filter(is_valid())
        .groupBy(*OUTBOX.key)
        .agg(
            *first_by(value_columns, "request_id"),
            (count("*") - 1).alias("ignored_count"),
        )
    )


def summarize_queue_health(jobs: DataFrame) -> DataFrame:
    """Count jobs by tenant, status and priority."""
    return jobs.groupBy("tenant_id", "status", "priority").agg(
        count("*").alias("job_count")
    )
