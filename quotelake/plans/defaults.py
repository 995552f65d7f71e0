"""Default parameters and store setup for the standard runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.catalog import PROVIDER_BARS, SIGNALS, TableSpec
from quotelake.jobs.maintenance import import_tables
from quotelake.operators.feeds import deduplicate_feed
from quotelake.session import new_scratch_path
from quotelake.sources.dataset import Dataset
from quotelake.sources.store import Store

AS_OF = "2025-07-01T00:00:00Z"
TENANT = "amber_heron"
VENDOR = "varnex"


def create_store(dataset: Dataset, *specs: TableSpec) -> Store:
    """Create a store in the shared scratch directory and import the `specs` tables into it."""
    store = Store(dataset.spark, new_scratch_path(dataset.spark))
    import_tables(store, dataset, specs)
    return store


def load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_feed(Dataset(spark, data_dir)["signal_feed"], SIGNALS)


def load_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_feed(Dataset(spark, data_dir)["ohlcv_feed"], PROVIDER_BARS)
