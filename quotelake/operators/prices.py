"""Queries over stored price bars."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    upper,
    zeroifnull,
)

from quotelake.catalog import BARS, LATEST_PRICES
from quotelake.functions.times import DAY, WEEK, Instant, bucket_start, instant
from quotelake.operators.ordered import first_by, last_by, with_preceding_aggregates
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import require_tenant, filter_by_tenant


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the latest close per series, using a hash aggregate to avoid sorting the bars."""
    return bars.groupBy(*BARS.series).agg(
        max_by("close_price", "ts").alias("price"), F.max("ts").alias("price_timestamp")
    )


def latest_close_aggs(keys: Sequence[str] = LATEST_PRICES.key) -> list[Column]:
    """Return aggregates that pick the newest `get_latest_closes` row, breaking ties by series."""
    tiebreakers = [column for column in BARS.series if column not in keys]
    order = struct(-unix_micros("price_timestamp"), *tiebreakers)
    return first_by([*tiebreakers, "price", "price_timestamp"], order)


def latest_prices(
    bars: DataFrame, keys: Sequence[str] = LATEST_PRICES.key
) -> DataFrame:
    """Return the close and series of the latest bar per `keys`. A null close stays null."""
    return get_latest_closes(bars).groupBy(*keys).agg(*latest_close_aggs(keys))


def get_watchlist_prices(
    bars: DataFrame, tenant: str | None, vendor: str, symbols: Iterable[str] | DataFrame
) -> DataFrame:
    """Return a tenant's latest prices from one vendor. `symbols` are case-insensitive.

    A list of symbols is pushed down to the scan; a DataFrame with a `symbol` column can be any size.
    """
    vendor_bars = filter_by_tenant(bars, require_tenant(tenant)).filter(
        col("vendor") == vendor
    )
    if isinstance(symbols, DataFrame):
        watchlist = symbols.select(upper("symbol").alias("symbol")).distinct()
        prices = latest_prices(vendor_bars).join(watchlist, "symbol", "semi")
    else:
        watchlist = sorted({symbol.upper() for symbol in symbols})
        prices = latest_prices(vendor_bars.filter(col("symbol").isin(watchlist)))
    return prices.select("vendor", "symbol", "price", "price_timestamp")


def bars_window(bars: DataFrame, tenant: str | None, selection: Selection) -> DataFrame:
    """Return a tenant's selected bars in time order, with a 1-based row number per series."""
    selected = filter_by_tenant(bars, require_tenant(tenant)).filter(
        selection.matches(BARS)
    )
    numbered = with_preceding_aggregates(
        selected.select(*BARS.columns),
        BARS.series,
        ["ts"],
        bucket_start("ts", DAY),
        place=(F.sum, lit(1)),
    )
    return numbered.withColumn("place", zeroifnull("place") + 1).orderBy("ts")


def compare_vendor_closes(bars: DataFrame) -> DataFrame:
    """Compare close prices for each pair of vendors on the bars that both report for a tenant.

    The join key identifies a single bar, which each vendor has at most once, so a busy symbol
    produces many small groups and does not skew the join.
    """
    series_keys = ["tenant_id", "symbol", "timeframe"]
    closes = bars.filter(col("close_price").isNotNull())
    left, right = (
        closes.selectExpr(
            *series_keys,
            "ts",
            f"vendor AS vendor_{side}",
            f"close_price AS close_{side}",
        )
        for side in "ab"
    )
    difference = F.abs(col("close_a") - col("close_b"))
    return (
        left.join(right, [*series_keys, "ts"])
        .filter(col("vendor_a") < col("vendor_b"))
        .groupBy(*series_keys, "vendor_a", "vendor_b")
        .agg(
            count("*").alias("matched_bars"),
            count_if(difference != 0).alias("differing_bars"),
            F.max(difference).alias("max_difference"),
            F.min(struct(-difference, "ts")).ts.alias("worst_ts"),
        )
    )


def build_symbol_snapshot(
    bars: DataFrame,
    fundamentals: DataFrame,
    news: DataFrame,
    as_of: Instant | None = None,
    news_lookback: timedelta = WEEK,
) -> DataFrame:
    """Join each symbol's latest price, latest filing and recent sentiment, aggregating first."""
    keys = list(LATEST_PRICES.key)
    filings = fundamentals.groupBy(*keys).agg(
        *last_by(["as_of", "eps", "net_income"], "as_of")
    )
    news_stats = (
        news.filter(col("published_at") >= instant(as_of) - news_lookback)
        .groupBy(*keys)
        .agg(
            count("*").alias("news_count"),
            try_divide(
                F.sum("sentiment_score").cast("double"), count("sentiment_score")
            ).alias("avg_sentiment"),
        )
    )
    return (
        latest_prices(bars)
        .select(*LATEST_PRICES.columns)
        .join(filings, keys, "left")
        .join(news_stats, keys, "left")
        .fillna({"news_count": 0})
    )
