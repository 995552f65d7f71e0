"""Tenant-scoped read API for common queries against a store."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotelake import catalog
from quotelake.catalog import (
    BARS,
    FUNDAMENTALS,
    NEWS,
    OUTBOX,
    SIGNALS,
    TENANTS,
    TableSpec,
)
from quotelake.functions.times import DAY, MICROSECOND, Instant, instant
from quotelake.operators import freshness, outbox, prices, runs, signals
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import filter_by_tenant
from quotelake.sources.store import Store


class Reader:
    """Reads a store as the tenant with ID `tenant`. If unset, tenant-scoped tables return no rows.

    Provider bars, signals and job runs are not tenant-scoped. Lookback windows are measured from
    `as_of` (default: now). Reads with a lookback or time range scan only the overlapping chunks.
    """

    def __init__(
        self, store: Store, tenant: str | None = None, as_of: Instant | None = None
    ):
        self.store = store
        self.tenant = tenant
        self.as_of = as_of

    def table(
        self, spec: TableSpec, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return the rows visible to the tenant, optionally within the time range [start, end)."""
        df = self.store.read(spec, start, end)
        if spec is TENANTS:
            return df.filter(col("id") == lit(self.tenant))
        return (
            filter_by_tenant(df, self.tenant)
            if spec in catalog.TENANT_SCOPED_TABLES
            else df
        )

    def latest_prices(
        self, symbols: Iterable[str] | DataFrame, vendor: str
    ) -> DataFrame:
        return prices.get_watchlist_prices(
            self.table(BARS), self.tenant, vendor, symbols
        )

    def bars_window(self, selection: Selection) -> DataFrame:
        bars_df = self.table(BARS, selection.start, selection.end)
        return prices.bars_window(bars_df, self.tenant, selection)

    def latest_signals(
        self,
        provider: str,
        symbol: str,
        limit: int = 100,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the latest signals for a provider and symbol, newest first."""
        filtered_df = signals.only(self.table(SIGNALS), provider, symbol, names)
        return signals.get_latest_signals(filtered_df, limit).orderBy("place")

    def signal_history(
        self,
        provider: str,
        symbol: str,
        start: Instant,
        end: Instant | None = None,
        names: Sequence[str] | None = None,
        limit: int = 1000,
    ) -> DataFrame:
        """Return up to `limit` signals from `start` to `end` inclusive, newest first."""
        end_ts = instant(end or self.as_of)
        signals_df = self.table(SIGNALS, start, end_ts + MICROSECOND)
        filtered_df = signals.only(signals_df, provider, symbol, names)
        return signals.get_latest_signals(filtered_df, limit).orderBy("place")

    def signal_metrics(
        self, provider: str, symbol: str, name: str, lookback: timedelta = DAY
    ) -> DataFrame:
        """Return one row of metrics for a signal, with a count of 0 if the window has no data."""
        filtered_df = signals.only(self._recent(lookback), provider, symbol, [name])
        return filtered_df.agg(*signals.signal_metric_aggs())

    def active_signals(
        self, provider: str, lookback: timedelta = signals.ACTIVE_WINDOW
    ) -> DataFrame:
        active_df = signals.get_active_signals(
            signals.only(self._recent(lookback), provider), self.as_of, lookback
        )
        return active_df.orderBy("symbol", "signal_name")

    def signal_summary(self, provider: str, lookback: timedelta = DAY) -> DataFrame:
        """Return one summary row for a provider, with counts of 0 if the window has no data."""
        return signals.only(self._recent(lookback), provider).agg(
            *signals.provider_summary_aggs()
        )

    def job_runs(self) -> DataFrame:
        """Return the started runs from the ledger, as input to the reports in `operators.runs`."""
        return runs.filter_started_runs(self.table(catalog.JOB_RUNS))

    def register_views(self) -> list[str]:
        """Register the current tables and standard reports as temp views and return their names."""
        views = {spec.name: self.table(spec) for spec in catalog.TABLES}
        fact_dfs = {spec: views[spec.name] for spec in (BARS, FUNDAMENTALS, NEWS)}
        views |= {
            "job_runs": self.job_runs(),
            "job_runs_summary": runs.summary(self.job_runs(), self.as_of),
            "job_queue_health": outbox.summarize_queue_health(views[OUTBOX.name]),
            "latest_prices": prices.latest_prices(fact_dfs[BARS]).drop("timeframe"),
            "data_freshness": freshness.get_latest_timestamps(
                fact_dfs, views[TENANTS.name]
            ),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return sorted(views)

    def _recent(self, lookback: timedelta) -> DataFrame:
        return self.table(SIGNALS, instant(self.as_of) - lookback)
