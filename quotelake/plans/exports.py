"""Exports, backups and recovery drills. Each plan returns the contents of the files it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.catalog import BARS, NEWS, OPTIONS, TENANTS
from quotelake.functions.times import instant
from quotelake.jobs import export
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import resolve_tenant
from quotelake.plans.defaults import TENANT, VENDOR, create_store
from quotelake.session import new_scratch_path
from quotelake.sources.csv_files import read_csv
from quotelake.sources.dataset import Dataset
from quotelake.sources.ndjson import read_dump

VENDOR_BARS_SELECTION = Selection(
    vendor=VENDOR, start="2025-02-01T00:00:00Z", end="2025-06-30T23:59:00Z"
)
BACKUP_SELECTION = Selection(timeframe="5m", start="2025-02-01T00:00:00Z")
CALL_OPTIONS_SELECTION = Selection(timeframe="1m", equal_to={"option_type": "C"})


def dump_ndjson_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str = TENANT,
    selection: Selection = VENDOR_BARS_SELECTION,
) -> DataFrame:
    """Export one tenant's selected bars to NDJSON and return each line with its key."""
    dataset = Dataset(spark, data_dir)
    path = f"{new_scratch_path(spark)}/bars.ndjson.gz"
    export.dump_ndjson(
        dataset,
        BARS.name,
        path,
        resolve_tenant(dataset.read(TENANTS), tenant),
        selection,
    )
    return read_dump(spark, path, BARS).select(*BARS.key, "line_text")


def dump_ndjson_all_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = BACKUP_SELECTION,
    template: str = export.FILE_NAME_TEMPLATE,
) -> DataFrame:
    """Back up every tenant's fact tables using templated file names and return the manifest."""
    return export.dump_all(
        Dataset(spark, data_dir), new_scratch_path(spark), selection, template
    )


def dump_csv_options(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str = TENANT,
    selection: Selection = CALL_OPTIONS_SELECTION,
) -> DataFrame:
    """Export one tenant's selected option snapshots to CSV and read them back."""
    dataset = Dataset(spark, data_dir)
    path = f"{new_scratch_path(spark)}/options.csv.gz"
    export.dump_csv(
        dataset,
        OPTIONS.name,
        path,
        resolve_tenant(dataset.read(TENANTS), tenant),
        selection,
    )
    return read_csv(spark, path, OPTIONS.fields)


def ndjson_round_trip_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = Selection(vendor=VENDOR),
) -> DataFrame:
    """Dump, delete and restore the selected bars, then return the resulting table."""
    store = create_store(Dataset(spark, data_dir), BARS)
    now = instant()
    export.recovery_drill(store, selection, f"{store.root}/dumps", now=now)
    return store.read(BARS).select(
        *BARS.columns, (col("created_at") == now).alias("restored")
    )


def csv_round_trip_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all headlines to CSV and read them back with special characters preserved."""
    path = f"{new_scratch_path(spark)}/news.csv.gz"
    export.back_up_csv(Dataset(spark, data_dir), NEWS.name, path)
    return read_csv(spark, path, NEWS.fields)


def plain_csv_round_trip_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all headlines to uncompressed CSV and read it in parallel despite quoted newlines."""
    path = f"{new_scratch_path(spark)}/news.csv"
    export.back_up_csv(Dataset(spark, data_dir), NEWS.name, path)
    return read_csv(spark, path, NEWS.fields)
