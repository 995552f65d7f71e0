"""Alerts on schema drift and schema registry health.

The six alert rules are defined once and evaluated at the sample timestamps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    unix_micros,
    when,
)

from quotelake.functions.times import (
    MINUTE,
    SECOND,
    Instant,
    bucket_start,
    instant,
    micros,
    micros_between,
    shift_timestamp,
)
from quotelake.operators import metrics
from quotelake.operators.metrics import SERIES_KEYS, SERIES_BLOCK_WIDTH
from quotelake.operators.ordered import with_preceding_aggregates, trailing_sum
from quotelake.session import checkpointed

# How long the last sample stays valid after a series stops reporting.
LOOKBACK = 5 * MINUTE

_LABELS = ("emitter", "track", "schema_name")
_LAST_DRIFT_METRIC = "schema_drift_last_detected_timestamp"


@dataclass(frozen=True)
class GaugeRule:
    """Fires when `holds(value, now)` stays true for a series for `wait`; `now` is epoch seconds."""

    alert: str
    wait: timedelta
    metric: str
    holds: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RateRule:
    """Fires when a counter's rate over `span`, summed `by` labels, stays above `per_second`."""

    alert: str
    wait: timedelta
    metric: str
    span: timedelta
    per_second: float
    by: tuple[str, ...] = SERIES_KEYS


Rule = GaugeRule | RateRule

# Alert rule names, pending periods and thresholds.
DRIFT_SUSTAINED = GaugeRule(
    "drift_sustained",
    5 * MINUTE,
    _LAST_DRIFT_METRIC,
    lambda value, now: (value > 0) & (now - value > 1800),
)
DRIFT_ACTIVE = GaugeRule(
    "drift_active",
    60 * MINUTE,
    "schema_drift_active_total",
    lambda value, now: value > 0,
)
HIGH_DRIFT_RATE = RateRule(
    "high_drift_rate",
    10 * MINUTE,
    "schema_drift_total",
    span=15 * MINUTE,
    per_second=0.1,
    by=("emitter", "track"),
)
DETECTION_STALE = GaugeRule(
    "detection_stale",
    30 * MINUTE,
    _LAST_DRIFT_METRIC,
    lambda value, now: now - value > 172800,
)
REGISTRY_UNREACHABLE = RateRule(
    "registry_unreachable",
    10 * MINUTE,
    "schema_registry_errors_total",
    span=5 * MINUTE,
    per_second=0,
)
REGISTRY_SYNC_STALE = GaugeRule(
    "registry_sync_stale",
    15 * MINUTE,
    "registry_sync_age_seconds",
    lambda value, now: value > 300,
)


def find_alert_episodes(
    checks_df: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule],
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Group consecutive checks whose condition is true into episodes, splitting at gaps over `max_gap`.

    `checks_df` has one row per alert, group and `ts`, with `holds` and `value` columns. `firing_at`
    is set only for episodes that last at least the rule's pending period (`wait`).
    """
    keys = ["alert", *keys]
    block = bucket_start("ts", SERIES_BLOCK_WIDTH)
    # Each pass reads its input twice, so checkpoint to avoid recomputing the upstream plan.
    with_previous_df = with_preceding_aggregates(
        checkpointed(checks_df),
        keys,
        ["ts"],
        block,
        last_check=(F.max, col("ts")),
        last_held=(F.max, when(col("holds"), col("ts"))),
    )
    is_continuation = col("last_held") == col("last_check")
    if max_gap is not None:
        is_continuation &= micros_between("last_check", "ts") <= micros(max_gap)
    active_df = with_previous_df.filter("holds").select(
        *keys,
        "ts",
        "value",
        when(is_continuation, None).otherwise(col("ts")).alias("onset"),
    )
    sessionized_df = with_preceding_aggregates(
        checkpointed(active_df), keys, ["ts"], block, last_onset=(F.max, col("onset"))
    ).withColumn("pending_at", coalesce("onset", "last_onset"))
    is_firing = micros_between("pending_at", "ts") >= _value_by_rule(
        rules, lambda rule: micros(rule.wait)
    )
    return sessionized_df.groupBy(*keys, "pending_at").agg(
        F.min(when(is_firing, col("ts"))).alias("firing_at"),
        F.max("ts").alias("last_at"),
        F.max("value").alias("peak_value"),
    )


def find_high_rate_periods(
    samples_df: DataFrame, rule: RateRule = HIGH_DRIFT_RATE
) -> DataFrame:
    """Find periods where the rate at each sample exceeded the threshold long enough to fire."""
    increases_df = (
        metrics.with_increases(samples_df, rule.metric)
        .groupBy(*rule.by, "ts")
        .agg(F.sum("increase").alias("increase"))
    )
    rate = col("trailing_sum") / rule.span.total_seconds()
    checks_df = trailing_sum(increases_df, rule.by, "ts", "increase", rule.span).select(
        *_check(rule, rate > rule.per_second, rate), *rule.by
    )
    fired_df = find_alert_episodes(checks_df, rule.by, [rule]).filter(
        col("firing_at").isNotNull()
    )
    return fired_df.drop("alert").withColumnRenamed("peak_value", "peak_rate")


def find_sustained_conditions(samples_df: DataFrame) -> DataFrame:
    """Find periods of sustained active drift, stale registry sync or registry errors."""
    gauge_rules = (DRIFT_ACTIVE, REGISTRY_SYNC_STALE)
    error_rule = REGISTRY_UNREACHABLE
    value = col("sample_value")
    check_dfs = [
        metrics.deduplicate_samples(samples_df, rule.metric).select(
            *_check(rule, rule.holds(value, _epoch_seconds("ts")), value), *SERIES_KEYS
        )
        for rule in gauge_rules
    ]
    errors_df = with_preceding_aggregates(
        metrics.with_increases(samples_df, error_rule.metric).withColumn(
            "failed_at", when((value > 0) & (value != col("previous")), col("ts"))
        ),
        SERIES_KEYS,
        ["ts"],
        bucket_start("ts", SERIES_BLOCK_WIDTH),
        failed_before=(F.max, col("failed_at")),
    )
    is_failing = coalesce("failed_at", "failed_before") > shift_timestamp(
        "ts", -error_rule.span
    )
    check_dfs.append(
        errors_df.select(*_check(error_rule, is_failing, value), *SERIES_KEYS)
    )
    return (
        find_alert_episodes(
            reduce(DataFrame.union, check_dfs),
            SERIES_KEYS,
            [*gauge_rules, error_rule],
            max_gap=LOOKBACK,
        )
        .filter(col("firing_at").isNotNull())
        .select("alert", *_LABELS, "pending_at", "firing_at", "last_at")
    )


def find_stale_drift(samples_df: DataFrame, as_of: Instant | None = None) -> DataFrame:
    """Find schemas whose last detected drift is old or whose detection appears to have stopped."""
    as_of_ts = instant(as_of)
    now = lit(as_of_ts.timestamp())
    value = col("value")
    rules = (DRIFT_SUSTAINED, DETECTION_STALE)
    triggered_alerts = array(
        *(when(rule.holds(value, now), rule.alert) for rule in rules)
    )
    return (
        metrics.filter_finite_samples(samples_df, _LAST_DRIFT_METRIC)
        .filter(col("ts") <= as_of_ts)
        .groupBy(*_LABELS)
        .agg(metrics.latest_value().alias("value"))
        .select(
            *_LABELS,
            explode(array_compact(triggered_alerts)).alias("alert"),
            (now - value).alias("age_s"),
        )
    )


def _check(rule: Rule, condition: Column, value: Column) -> list[Column]:
    alert = lit(rule.alert).alias("alert")
    return [alert, col("ts"), condition.alias("holds"), value.alias("value")]


def _value_by_rule(
    rules: Sequence[Rule], get_value: Callable[[Rule], object]
) -> Column:
    return coalesce(
        *(when(col("alert") == rule.alert, get_value(rule)) for rule in rules)
    )


def _epoch_seconds(time_col: str) -> Column:
    return unix_micros(time_col) / micros(SECOND)
