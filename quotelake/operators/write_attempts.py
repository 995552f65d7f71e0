"""Reports on the write attempts in a coordinator log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quotelake.catalog import TABLES_BY_KIND
from quotelake.functions.numbers import is_finite
from quotelake.functions.retries import RetryPolicy, is_transient_error
from quotelake.functions.times import MINUTE, shift_timestamp, utc_date
from quotelake.operators.histograms import QUANTILES, compute_cumulative_counts
from quotelake.operators.ordered import (
    top_n_per_group,
    with_preceding_aggregates,
    sequence_block_index,
)
from quotelake.session import checkpointed

# Upper bounds of the write latency histogram, in seconds.
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10)


def summarize_sinks(
    log: DataFrame, sinks: Sequence[str] = tuple(TABLES_BY_KIND)
) -> DataFrame:
    """Compute counts, success rate and mean latency per coordinator and sink, even if unused."""
    keys = ["coordinator_id", "sink"]
    status = col("status")
    completed = log.filter(col("sink").isin(*sinks) & status.isin("success", "failure"))
    metrics = (
        _deduplicate_attempts(completed, *keys, "status", "batch_rows", "latency_s")
        .groupBy(*keys)
        .agg(
            count_if(status == "success").alias("success_count"),
            count_if(status == "failure").alias("failure_count"),
            F.sum(when(status == "success", col("batch_rows"))).alias("rows_written"),
            avg((status == "success").cast("int")).alias("success_rate"),
            avg(when(is_finite("latency_s"), col("latency_s"))).alias("avg_latency_s"),
        )
    )
    coordinators = log.select("coordinator_id").distinct()
    coordinator_sinks = coordinators.withColumn("sink", explode(lit(list(sinks))))
    return (
        coordinator_sinks.join(metrics, keys, "left")
        .fillna({"success_rate": 1})
        .fillna(0)
    )


def compute_latency_histogram(
    log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute a cumulative latency histogram per sink and UTC day."""
    latencies = _deduplicate_attempts(
        log.filter(is_finite("latency_s")), "sink", "ts", "latency_s"
    )
    daily = latencies.withColumn("write_day", utc_date("ts"))
    return compute_cumulative_counts(
        daily, ["sink", "write_day"], "latency_s", bounds, "write_count"
    )


def compute_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles per sink, with a relative rank error of at most 1/`accuracy`."""
    percentiles = percentile_approx("latency_s", list(QUANTILES.values()), accuracy)
    return (
        _deduplicate_attempts(log.filter(is_finite("latency_s")), "sink", "latency_s")
        .groupBy("sink")
        .agg(
            count("*").alias("write_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("latency_s").alias("max_latency_s"),
        )
    )


def retry_schedule(log: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Determine whether and when each failed attempt should be retried."""
    failures = log.filter(col("status") == "failure").withColumns(
        {
            "attempt": greatest("attempt", lit(1)),
            "retryable": is_transient_error("error_type", "error_message"),
        }
    )
    backoff_ms = when(col("retryable"), policy.wait_after(col("attempt")))
    return (
        _deduplicate_attempts(failures, "coordinator_id", "attempt", "retryable", "ts")
        .withColumns(
            {
                "decision": when(backoff_ms.isNull(), "give_up").otherwise("retry"),
                "backoff_ms": backoff_ms,
                "retry_at": timestamp_micros(
                    unix_micros("ts") + backoff_ms.cast("bigint") * 1000
                ),
            }
        )
        .drop("ts")
    )


def find_circuit_breaker_trips(
    log: DataFrame, threshold: int = 5, cooldown: timedelta = MINUTE
) -> DataFrame:
    """Find outages that trip a circuit breaker: at least `threshold` consecutive failures.

    The circuit opens on reaching the threshold, becomes half-open `cooldown` after the last
    failure, and closes on the next success.
    """
    entry_id = col("entry_id")
    is_failure = col("status") == "failure"
    completed = log.filter(col("status").isin("success", "failure"))
    attempts = with_preceding_aggregates(
        _deduplicate_attempts(completed, "coordinator_id", "ts", "status"),
        ["coordinator_id"],
        [entry_id],
        sequence_block_index(completed, "entry_id"),
        last_success=(F.max, when(~is_failure, entry_id)),
        last_entry=(F.max, entry_id),
    )
    follows_failure = ~col("last_entry").eqNullSafe(col("last_success"))
    streak_key = struct("coordinator_id", "last_success")
    streaks = checkpointed(
        attempts.filter(is_failure | follows_failure).withColumn("streak", streak_key)
    )
    trips = (
        top_n_per_group(streaks.filter(is_failure), ["streak"], [entry_id], threshold)
        .filter(col("place") == threshold)
        .selectExpr("streak", "entry_id", "coordinator_id", "ts AS opened_at")
    )
    streak_stats = streaks.groupBy("streak").agg(
        count_if(is_failure).alias("failure_count"),
        shift_timestamp(max_by("ts", when(is_failure, entry_id)), cooldown).alias(
            "half_open_at"
        ),
        F.max(when(~is_failure, col("ts"))).alias("closed_at"),
    )
    return trips.join(streak_stats, "streak").drop("streak")


def _deduplicate_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate write entries, projecting to `entry_id` and `columns` before the shuffle."""
    return log.filter(col("op") == "write").select("entry_id", *columns).distinct()
