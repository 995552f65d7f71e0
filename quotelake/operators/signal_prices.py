"""Join signals to the price bars of the same provider and symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
    greatest,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    stack,
    struct,
    unix_micros,
    var_pop,
    when,
)

from quotelake.catalog import SIGNALS
from quotelake.functions.numbers import is_finite
from quotelake.functions.times import Instant, bucket_start, instant, shift_timestamp
from quotelake.operators.feeds import INTRADAY_STEPS
from quotelake.operators.ordered import block_index, quantile_boundaries

_INSTRUMENT_KEYS = ("provider", "symbol")


def with_last_close(
    signals: DataFrame,
    bars: DataFrame,
    interval: str = "5min",
    times: DataFrame | None = None,
) -> DataFrame:
    """As-of join each signal to the close of the last completed bar, with no lookback limit.

    Bars are unioned with the signals at their end time and forward-filled within time blocks.
    Each block's seed value is computed from the bars alone. Block boundaries are quantiles of the
    `ts` column of `times`, which can be any cheap approximation of both inputs.
    """
    times = signals.select("ts").union(bars.select("ts")) if times is None else times
    boundaries = (
        times.agg(quantile_boundaries(times, unix_micros("ts"))).first()[0] or []
    )
    block = block_index(boundaries, unix_micros("ts"))
    completed_bars = (
        bars.filter(col("bar_interval") == interval)
        .select(
            *_INSTRUMENT_KEYS,
            shift_timestamp("ts", INTRADAY_STEPS[interval]).alias("ts"),
            struct(col("ts").alias("bar_ts"), "close_price").alias("bar"),
        )
        .withColumn("block", block)
    )
    instrument_window = Window.partitionBy(*_INSTRUMENT_KEYS).orderBy("block")
    seed_bars = (
        completed_bars.groupBy(*_INSTRUMENT_KEYS, "block")
        .agg(F.max("bar").alias("bar"))
        .withColumn("until", lead("block", 1, len(boundaries)).over(instrument_window))
        .filter("until > block")
        .select(
            *_INSTRUMENT_KEYS,
            "bar",
            expr("explode(sequence(block + 1, until)) AS block"),
        )
    )

    columns = [*SIGNALS.key, "signal_value"]
    is_signal = col("signal_name").isNotNull()
    fill_window = Window.partitionBy(*_INSTRUMENT_KEYS, "block").orderBy(
        "ts", is_signal
    )
    return (
        signals.select(*columns, block.alias("block"))
        .unionByName(completed_bars, allowMissingColumns=True)
        .unionByName(seed_bars, allowMissingColumns=True)
        .withColumn(
            "bar",
            F.max("bar").over(fill_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(is_signal)
        .select(*columns, "bar.*")
    )


def compute_forward_returns(bars: DataFrame, interval: str = "5min") -> DataFrame:
    """Compute each bar's return to the next close, where both closes are finite and positive."""
    step = INTRADAY_STEPS[interval]
    close = col("close_price")
    is_usable = (
        (col("bar_interval") == interval) & is_finite("close_price") & (close > 0)
    )
    null_price = lit(None).cast("double")
    stacked_closes = stack(
        lit(2), "ts", close, null_price, shift_timestamp("ts", -step), null_price, close
    )
    return (
        bars.filter(is_usable)
        .select(
            *_INSTRUMENT_KEYS,
            stacked_closes.alias("bar_ts", "this_close", "next_close"),
        )
        .groupBy(*_INSTRUMENT_KEYS, "bar_ts")
        .agg((F.max("next_close") / F.max("this_close") - 1).alias("next_return"))
        .filter(col("next_return").isNotNull())
    )


def fit_return_regression(
    signals: DataFrame,
    bars: DataFrame,
    test_from: Instant,
    interval: str = "5min",
    min_distinct_values: int = 5,
) -> DataFrame:
    """Fit an OLS regression of the forward return on each signal and evaluate it on later data.

    The test RMSE is derived from the moments of the test set, so one pass both fits and evaluates.
    """
    # A dedicated join key gives each side a plain shuffle, which Spark needs in order to split a
    # partition that is skewed by a burst of signals.
    returns = compute_forward_returns(bars, interval).withColumn(
        "slot", unix_micros("bar_ts")
    )
    samples = (
        signals.filter(is_finite("signal_value"))
        .withColumn("slot", unix_micros(bucket_start("ts", INTRADAY_STEPS[interval])))
        .join(returns, [*_INSTRUMENT_KEYS, "slot"])
    )
    is_train = col("ts") < instant(test_from)
    train_x, test_x = (
        when(mask, col("signal_value")) for mask in (is_train, ~is_train)
    )
    test_y = when(~is_train, col("next_return"))
    slope = regr_slope("next_return", train_x)
    intercept = regr_intercept("next_return", train_x)
    bias = avg(test_y) - intercept - slope * avg(test_x)
    residual_variance = (
        var_pop(test_y)
        - 2 * slope * covar_pop(test_x, test_y)
        + slope**2 * var_pop(test_x)
    )
    return (
        samples.groupBy("signal_name")
        .agg(
            count(train_x).alias("train_pairs"),
            count(test_x).alias("test_pairs"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            sqrt(bias**2 + greatest(residual_variance, lit(0.0))).alias("test_rmse"),
            count_distinct(train_x).alias("distinct_values"),
        )
        .filter(col("distinct_values") >= min_distinct_values)
        .drop("distinct_values")
    )
