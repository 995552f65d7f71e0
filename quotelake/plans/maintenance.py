"""Table maintenance: time partitioning, audits, compaction, retention and news deduplication."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotelake.catalog import (
    BARS,
    FACT_TABLES,
    NEWS,
    PROVIDER_BARS,
    SIGNALS,
    TENANTS,
    TableSpec,
)
from quotelake.functions.times import Instant, chunk_start
from quotelake.jobs import maintenance
from quotelake.jobs.writes import insert_absent
from quotelake.operators.content import count_deletions
from quotelake.operators.validation import count_rule_violations
from quotelake.plans.defaults import (
    AS_OF,
    create_store,
    load_provider_bars,
    load_signals,
)
from quotelake.session import run_concurrently
from quotelake.sources.dataset import Dataset


def chunk_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact tables into time chunks and return one row per chunk."""
    store = create_store(Dataset(spark, data_dir), *FACT_TABLES)
    chunk_dfs = (maintenance.list_chunks(store.table(spec)) for spec in FACT_TABLES)
    return reduce(DataFrame.union, chunk_dfs).select(
        "table_name", "chunk_start", "chunk_end", "row_count", "first_time", "last_time"
    )


def audit_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violating rows per fact table and validation rule, including key and tenant checks."""
    dataset = Dataset(spark, data_dir)
    audit_dfs = (
        count_rule_violations(dataset.read(spec), spec, dataset.read(TENANTS))
        for spec in FACT_TABLES
    )
    return reduce(DataFrame.union, audit_dfs)


def compact_cold_chunks(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Write provider bars and signals, compact their cold chunks, and report the sizes."""
    store = create_store(Dataset(spark, data_dir))
    source_dfs = {
        PROVIDER_BARS: load_provider_bars(spark, data_dir),
        SIGNALS: load_signals(spark, data_dir),
    }

    def write_and_compact(spec: TableSpec) -> DataFrame:
        insert_absent(store.table(spec), source_dfs[spec])
        return maintenance.compact_cold_chunks(store.table(spec), as_of)

    report_dfs = run_concurrently(
        spark, [partial(write_and_compact, spec) for spec in source_dfs]
    )
    return reduce(DataFrame.union, report_dfs)


def apply_retention(
    spark: SparkSession, data_dir: str, *, days: int = 90, as_of: Instant = AS_OF
) -> DataFrame:
    """Delete bars older than `days` days and report the action and row counts per chunk."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset, BARS)
    maintenance.apply_retention(store, BARS.name, days, as_of)
    chunk_col = chunk_start("ts", BARS.chunk_days).alias("chunk_start")
    before_df, after_df = (
        source.read(BARS).select(chunk_col, "ts") for source in (dataset, store)
    )
    counts_df = count_deletions(
        before_df, after_df, ["chunk_start"], F.min("ts").alias("first_kept_ts")
    )
    rows_deleted = col("rows_deleted")
    rows_kept = col("rows_kept")
    action = (
        when(rows_kept == 0, "drop").when(rows_deleted == 0, "keep").otherwise("trim")
    )
    return counts_df.select(
        "chunk_start", action.alias("action"), rows_deleted, rows_kept, "first_kept_ts"
    )


def dedupe_news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate news stories that replays stored multiple times under different IDs."""
    deduplicated_df = maintenance.deduplicate_news(
        create_store(Dataset(spark, data_dir), NEWS)
    )
    return deduplicated_df.select(*NEWS.columns, "id", "copy_count", "first_stored_at")
