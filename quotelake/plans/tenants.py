"""Tenant isolation, data freshness and tenant deletion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.catalog import BARS, FACT_TABLES, FUNDAMENTALS, NEWS, TENANTS, TableSpec
from quotelake.functions.times import Instant
from quotelake.jobs import tenants
from quotelake.operators import freshness, tenancy
from quotelake.operators.content import count_deletions
from quotelake.plans.defaults import AS_OF, create_store
from quotelake.sources.dataset import Dataset
from quotelake.sources.store import Store


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamps of each tenant's bars, fundamentals and news."""
    dataset = Dataset(spark, data_dir)
    return freshness.get_latest_timestamps(
        _read_fact_tables(dataset, (BARS, FUNDAMENTALS, NEWS)), dataset.read(TENANTS)
    )


def tenant_freshness_breaches(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Find series that are older than their tenant's configured freshness TTL."""
    dataset = Dataset(spark, data_dir)
    return freshness.find_ttl_breaches(
        _read_fact_tables(dataset), dataset.read(TENANTS), as_of
    )


def tenant_visible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table rows visible to each tenant; a session with no tenant sees none."""
    dataset = Dataset(spark, data_dir)
    return tenancy.visible_rows(_read_fact_tables(dataset), dataset.read(TENANTS))


def purge_tenants(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("slate_heron", "jade_heron"),
) -> DataFrame:
    """Delete the named tenants and all their rows, and count the deleted and retained rows."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset, TENANTS, *FACT_TABLES)
    tenants.purge_tenants(store, names)
    before_df, after_df = (
        tenancy.union_fact_tables(_read_fact_tables(source))
        for source in (dataset, store)
    )
    return count_deletions(before_df, after_df, ["table_name", "tenant_id"])


def _read_fact_tables(
    source: Store | Dataset, specs: Sequence[TableSpec] = FACT_TABLES
) -> dict[TableSpec, DataFrame]:
    return {spec: source.read(spec) for spec in specs}
