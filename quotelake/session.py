"""SparkSession setup, shared scratch storage, and caching and checkpointing utilities."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.datasource import DataSource

T = TypeVar("T")

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_REQUIRED_SETTINGS = {
    # For duplicate keys in a JSON object, keep the last value at any nesting depth.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark's default, INT96, has no min/max statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_PREFERRED_SETTINGS = {
    # Let AQE coalesce small partitions and split skewed joins inside cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A small batch can still touch many chunks, whose files a single task would write serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A cached batch is read only two or three times, too few to justify the compression cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Spark launches a job to list more than 32 paths, but single files list faster on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Prefilter stored rows with a 4 MB Bloom filter for batches of up to about 8 million keys.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "33554432",
}
# Data source registration is not thread-safe: Spark rejects the second of two concurrent calls.
_REGISTRATION_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the Spark UI disabled. Any other session also works."""
    all_settings = {**_SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("quotelake").config(map=all_settings)
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correctness, plus tuning defaults for any unset keys.

    Settings last for the whole session, so a lazy result is the same whenever it is evaluated.
    """
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in _PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Any scan that is too large to broadcast is worth filtering before it is shuffled.
    spark.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold",
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold"),
    )
    return spark


def set_active_session(spark: SparkSession) -> SparkSession:
    """Set `spark` as this thread's active session, which Spark uses outside of a query."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    return spark


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for use from this thread and return its format name."""
    with _REGISTRATION_LOCK:
        set_active_session(spark).dataSource.register(source)
    return source.name()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quotelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/quotelake-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], T], *aggregates: Column
) -> tuple[T, list]:
    """Call `write_fn(rows)` and return its result with the `aggregates` observed during the write.

    `write_fn` must run exactly one action and add no shuffle. Metrics are then collected in the
    result stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    metric_cols = [
        aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
    ]
    result = write_fn(rows.observe(observation, *metric_cols))
    return result, list(observation.get.values())


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint `rows` and compute `aggregates` over them without an extra Spark job."""
    return write_with_metrics(rows, checkpointed, *aggregates)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions within a `with` block. Blocks may be nested.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def rebalance_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan evenly before expensive work, unless it has more partitions than cores.

    Gzip files and row groups are not splittable, so a scan with few partitions is often skewed.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() <= num_cores
        else scan_df
    )


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate its expression.

    Catalyst inlines a projected expression into every filter it pushes down, but it cannot push
    a filter below the generator that produces the column.
    """
    return rows.withColumn(name, explode(array(expr)))


def with_parsed_column_once(lines_df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `with_column_once`, but first configure the session for an `expr` that parses JSON."""
    configure_session(lines_df.sparkSession)
    return with_column_once(lines_df, name, expr)


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to improve cluster utilization, and wait for all.

    A DataFrame shared between tasks must be cached or a plain scan: the optimizer evaluates
    expressions over local relations itself, and some of those expressions are not thread-safe.
    """
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
