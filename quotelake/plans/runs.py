"""Build and report on the job run ledger and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.catalog import OUTBOX, TENANTS
from quotelake.functions.times import Instant
from quotelake.jobs import ledger
from quotelake.jobs.outbox import enqueue
from quotelake.operators import outbox, runs
from quotelake.plans.defaults import AS_OF, create_store
from quotelake.sources.dataset import Dataset


def build_job_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job run ledger from all start, progress, heartbeat and completion events."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    ledger.build_ledger(store, dataset["run_events"])
    return ledger.job_runs(store).drop("metadata", "config_fingerprint")


def cleanup_job_runs(
    spark: SparkSession, data_dir: str, *, days: int = 90, as_of: Instant = AS_OF
) -> DataFrame:
    """Delete runs that completed more than `days` days ago and return the remaining runs."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    ledger.record_events(store, dataset["run_events"])
    ledger.delete_expired_runs(store, days, as_of)
    remaining_df = ledger.job_runs(store)
    return remaining_df.select(
        "run_id", "job_name", "status", "started_at", "completed_at"
    )


def job_runs_summary(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Summarize the last 24 hours of runs by job, provider and status."""
    return runs.summary(_load_runs(spark, data_dir), as_of)


def job_runs_recent(
    spark: SparkSession, data_dir: str, *, limit: int = 50
) -> DataFrame:
    """Return the most recent runs of each job, flagging those that are most recent overall."""
    columns = ["run_id", "job_name", "provider", "status", "started_at", "completed_at"]
    return runs.get_recent_runs_per_job(
        _load_runs(spark, data_dir).select(*columns), limit
    )


def job_last_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per job and status, with how far it got through the data."""
    return runs.get_latest_completions(_load_runs(spark, data_dir))


def job_runs_stuck(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Find running jobs that have not sent a heartbeat for 15 minutes."""
    return runs.find_stuck_runs(_load_runs(spark, data_dir), as_of)


def job_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started runs and compute the duration histogram of finished runs."""
    return runs.compute_duration_metrics(_load_runs(spark, data_dir))


def config_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's runs by config fingerprint."""
    return runs.summarize_config_usage(_load_runs(spark, data_dir))


def enqueue_outbox_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue all requests and return the outbox, which holds one job per idempotency key."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset, TENANTS)
    enqueue(store, dataset["outbox_requests"])
    return store.read(OUTBOX)


def job_queue_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tenant's outbox jobs by status and priority."""
    dataset = Dataset(spark, data_dir)
    validated_df = outbox.validate_requests(
        dataset["outbox_requests"], dataset.read(TENANTS)
    )
    return outbox.summarize_queue_health(outbox.deduplicate_requests(validated_df))


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.build_runs_from_events(Dataset(spark, data_dir)["run_events"])
