"""A read-only directory of plain Parquet tables, each a `NAME.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake import catalog
from quotelake.catalog import LOAD_ID, RECEIVED_AT, SEQ, TableSpec, to_ddl
from quotelake.functions.times import Instant, in_range
from quotelake.session import configure_session

LINES_SCHEMA = "line_id bigint, kind string, file_path string, session_tenant string, line_text string"
COORDINATOR_LOG_SCHEMA = (
    "entry_id bigint, coordinator_id string, ts timestamp, op string, queue_size int, "
    "capacity int, worker string, sink string, batch_rows int, attempt int, latency_s double, "
    "status string, error_type string, error_message string"
)
METRIC_SAMPLES_SCHEMA = (
    "metric string, emitter string, worker string, cause string, track string, "
    "schema_name string, le double, ts timestamp, sample_value double"
)


def _export_schema(spec: TableSpec) -> str:
    audit_fields = [
        field
        for field in spec.bookkeeping
        if field.name in ("id", "created_at", "updated_at")
    ]
    return to_ddl([*spec.fields, *audit_fields])


SCHEMAS = {
    **{
        spec.name: _export_schema(spec)
        for spec in (catalog.TENANTS, *catalog.FACT_TABLES)
    },
    "ohlcv_feed": to_ddl([SEQ, LOAD_ID, RECEIVED_AT, *catalog.PROVIDER_BARS.fields]),
    "signal_feed": to_ddl([SEQ, RECEIVED_AT, *catalog.SIGNALS.fields]),
    "landing_lines": LINES_SCHEMA,
    "run_events": to_ddl(catalog.RUN_EVENTS.fields),
    "outbox_requests": to_ddl(catalog.OUTBOX.fields),
    "coordinator_log": COORDINATOR_LOG_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
}
# Maps each store table to its source table in the dataset.
FEED_BY_TABLE = {catalog.PROVIDER_BARS: "ohlcv_feed", catalog.SIGNALS: "signal_feed"}


class Dataset:
    """Reader for the tables in `SCHEMAS`. Exports can use a dataset in place of a store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.folder = str(path).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read(
        self, spec: TableSpec, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        return self[spec.name].filter(in_range(spec.time_column, start, end))

    def landed(self, *kinds: str) -> DataFrame:
        """Return the raw lines of landing files of the given kinds."""
        return self["landing_lines"].filter(col("kind").isin(*kinds))
