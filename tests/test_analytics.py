"""Test the analytics operators on small inputs whose results can be verified by hand."""

import math

import pytest
from pyspark.sql.functions import col, lit

from quotelake.catalog import PROVIDER_BARS, SIGNALS
from quotelake.operators import alerts, histograms, metrics, signal_prices, signals
from quotelake.sources.rows import from_records
from tests.support import START, at, delivery, make_df, records, signal, values


def make_metric_samples(spark, metric, readings):
    """Create a `metric_samples` DataFrame for one time series from (minute, value) pairs."""
    rows = [
        {
            "metric": metric,
            "emitter": "e",
            "ts": at(minutes=minute),
            "sample_value": value,
        }
        for minute, value in readings
    ]
    return make_df(spark, "metric_samples", rows)


def test_counter_decrease_is_treated_as_reset(spark):
    samples_df = make_metric_samples(
        spark, "m", [(0, 10), (1, 12), (1, 15), (2, math.nan), (300, 4)]
    )
    assert values(metrics.get_counter_increases(samples_df, "m"), "ts", "increase") == [
        (at(minutes=1), 5),
        (at(minutes=300), 4),
    ]


def test_quantiles_are_interpolated_and_capped_at_last_finite_bound(spark):
    rows = [
        {"le": le, "count": count} for le, count in ((1, 40), (3, 80), (math.inf, 100))
    ]
    buckets_df = from_records(spark, rows, "worker string, le double, count double")
    quantiles_df = histograms.interpolate_quantiles(
        buckets_df, ["worker"], {"low": 0.1, "mid": 0.5, "top": 0.9}
    )
    assert values(quantiles_df, "total", "low", "mid", "top") == [(100, 0.25, 1.5, 3)]


def test_alert_fires_exactly_after_pending_period_unless_reset_by_gap(spark):
    sustained = [(minute, 301) for minute in (1, 6, 11, 16, 20)]
    with_gap = [(minute, 301) for minute in (30, 35, 40.01, 45, 50)]
    readings = [(0, 300), *sustained, (6, 0), (7, math.nan), (21, 300), *with_gap]
    periods_df = alerts.find_sustained_conditions(
        make_metric_samples(spark, "registry_sync_age_seconds", readings)
    )
    assert values(
        periods_df, "alert", "track", "pending_at", "firing_at", "last_at"
    ) == [("registry_sync_stale", None, at(minutes=1), at(minutes=16), at(minutes=20))]


def test_drift_rate_must_exceed_threshold_in_half_open_15_minute_window(spark):
    readings = [(0, 0), (1, 90), (2, 91), (12, 9), (15, 9), (16, 9)]
    periods_df = alerts.find_high_rate_periods(
        make_metric_samples(spark, "schema_drift_total", readings)
    )
    assert values(periods_df, "pending_at", "firing_at", "last_at", "peak_rate") == [
        (at(minutes=2), at(minutes=12), at(minutes=15), 100 / 900)
    ]


@pytest.mark.parametrize(
    ("age", "raised"),
    [
        (1800, []),
        (172_800, ["drift_sustained"]),
        (172_801, ["detection_stale", "drift_sustained"]),
        (START.timestamp(), ["detection_stale"]),
    ],
)
def test_stale_drift_alerts_fire_only_above_age_thresholds(spark, age, raised):
    now = START.timestamp()
    readings = [(-1, now), (0, now - age), (0, -1), (1, now)]
    samples_df = make_metric_samples(
        spark, "schema_drift_last_detected_timestamp", readings
    )
    assert values(alerts.find_stale_drift(samples_df, START), "alert", "age_s") == [
        (alert, age) for alert in raised
    ]


def test_as_of_join_matches_signals_only_to_closed_bars(spark):
    bars = [
        delivery(0, close_price=1.0),
        delivery(0, ts=at(minutes=5), close_price=2.0),
    ]
    timestamps = [at(minutes=5, microseconds=-1), at(minutes=5), at(days=30)]
    signals_df = make_df(spark, SIGNALS, [signal(0, ts=ts) for ts in timestamps])
    priced_df = signal_prices.with_last_close(
        signals_df, make_df(spark, PROVIDER_BARS, bars)
    )
    assert values(priced_df, "ts", "close_price") == list(
        zip(timestamps, [None, 1.0, 2.0])
    )


def test_regression_recovers_known_coefficients_and_reports_holdout_rmse(spark):
    bars, signal_rows, close = [], [], 100.0
    for step in range(13):
        value, ts = float(step % 7), at(minutes=5 * step)
        bars.append(delivery(0, ts=ts, close_price=close))
        signal_rows.append(signal(0, ts=ts, signal_value=value))
        noise = 0 if step < 8 else 0.003 * (-1) ** step
        close *= 1 + 0.001 + 0.002 * value + noise
    inputs = make_df(spark, SIGNALS, signal_rows), make_df(spark, PROVIDER_BARS, bars)
    (fit,) = records(
        signal_prices.fit_return_regression(*inputs, test_from=at(minutes=40))
    )
    assert (fit["train_pairs"], fit["test_pairs"]) == (8, 4)
    actual = (fit["intercept"], fit["slope"], fit["test_rmse"])
    assert actual == pytest.approx((0.001, 0.002, 0.003))


def test_estimates_large_distinct_counts_despite_duplicates(spark):
    signals_df = spark.range(300_000).select(
        lit("p").alias("provider"),
        (col("id") % 20_000).cast("string").alias("symbol"),
        lit(START).alias("ts"),
        (col("id") % 100_000).cast("string").alias("signal_name"),
    )
    (daily_counts,) = values(
        signals.estimate_daily_distinct_counts(signals_df),
        "approx_symbols",
        "approx_signals",
    )
    assert daily_counts == pytest.approx((20_000, 100_000), rel=0.05)
