"""Queries and rollups over tenant price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.catalog import (
    BARS,
    DAILY_BARS,
    FUNDAMENTALS,
    LATEST_PRICES,
    NEWS,
    TENANTS,
)
from quotelake.functions.times import WEEK, Instant, instant
from quotelake.jobs import rollups
from quotelake.operators import prices
from quotelake.operators.rollups import roll_up
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import resolve_tenant
from quotelake.plans.defaults import AS_OF, TENANT, VENDOR, create_store
from quotelake.sources.dataset import Dataset

SERIES_SELECTION = Selection(
    VENDOR, "zyqx", "1m", start="2025-03-01T00:00:00Z", end="2025-06-30T23:59:00Z"
)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per tenant, vendor and symbol."""
    return prices.latest_prices(Dataset(spark, data_dir).read(BARS)).select(
        *LATEST_PRICES.columns
    )


def latest_price_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per symbol across all tenants and vendors."""
    latest_df = prices.latest_prices(Dataset(spark, data_dir).read(BARS), ["symbol"])
    return latest_df.select("symbol", "vendor", "price", "price_timestamp")


def latest_prices_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = TENANT,
    vendor: str = VENDOR,
) -> DataFrame:
    """Return a tenant's latest prices from one vendor for the symbols in the signal feed."""
    dataset = Dataset(spark, data_dir)
    tenant_id = resolve_tenant(dataset.read(TENANTS), tenant)
    return prices.get_watchlist_prices(
        dataset.read(BARS), tenant_id, vendor, dataset["signal_feed"]
    )


def bars_window(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str = TENANT,
    selection: Selection = SERIES_SELECTION,
) -> DataFrame:
    """Return one series of bars over a half-open time range, ordered by timestamp."""
    dataset = Dataset(spark, data_dir)
    tenant_id = resolve_tenant(dataset.read(TENANTS), tenant)
    return prices.bars_window(dataset.read(BARS), tenant_id, selection)


def bars_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars into weekly bars, with weeks starting on Monday."""
    return roll_up(Dataset(spark, data_dir).read(BARS), WEEK).drop(
        "first_ts", "last_ts"
    )


def refresh_daily_bars(
    spark: SparkSession, data_dir: str, *, since: Instant = "2025-06-15T00:00:00Z"
) -> DataFrame:
    """Build the daily rollup as of `since`, then incrementally refresh the days that changed."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    bars_df = dataset.read(BARS)
    rollups.refresh_daily_bars(
        store, bars_df.filter(col("updated_at") < instant(since))
    )
    now = instant()
    rollups.refresh_daily_bars(store, bars_df, since, now=now)
    is_refreshed = col("updated_at") == now
    return store.read(DAILY_BARS).select(
        *DAILY_BARS.columns, is_refreshed.alias("refreshed")
    )


def reconcile_vendor_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure close price discrepancies between vendors for the same bars."""
    return prices.compare_vendor_closes(Dataset(spark, data_dir).read(BARS))


def latest_symbol_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Return each symbol's latest price and fundamentals with the past week's news sentiment."""
    dataset = Dataset(spark, data_dir)
    return prices.build_symbol_snapshot(
        dataset.read(BARS), dataset.read(FUNDAMENTALS), dataset.read(NEWS), as_of
    )
