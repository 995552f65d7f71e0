"""Table definitions for the store: schemas, constraints, keys and partitioning."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition and the constraints enforced on write."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    upper_case: bool = False
    holds_json: bool = False
    multiline: bool = False
    default: str | int | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key and physical layout of a table.

    `fields` are the columns that producers send and exports contain; `bookkeeping` lists the
    metadata columns populated by the store. Rows are partitioned on `time_column` into chunks of
    `chunk_days`, or otherwise by the SQL expression `bucket`, which must map equal keys to the same
    value. Within each file, rows are sorted by `series`, then time, then the remaining key columns.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    bookkeeping: tuple[Field, ...] = ()
    time_column: str | None = None
    chunk_days: int | None = None
    bucket: str | None = None
    series: tuple[str, ...] = ()
    cold_after_days: int | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name not in self.key]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.bookkeeping

    @property
    def sort_order(self) -> tuple[str, ...]:
        leading_columns = (*self.series, self.time_column) if self.series else ()
        return (
            *leading_columns,
            *(column for column in self.key if column not in leading_columns),
        )


def to_ddl(fields: tuple[Field, ...] | list[Field]) -> str:
    """Return the Spark DDL schema string for `fields`."""
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
JOB_STATUSES = ("queued", "running", "completed", "failed", "deadletter")
JOB_PRIORITIES = ("low", "medium", "high", "urgent")
RUN_MODES = ("live", "backfill")
RUN_OUTCOMES = ("success", "failure", "cancelled")

SEQ = Field("seq", "bigint")
LOAD_ID = Field("load_id", "bigint")
# The feed that assigned the row's `seq`; null when `seq` comes from a landed line's number.
NUMBERED_BY = Field("numbered_by")
RECEIVED_AT = Field("received_at", "timestamp")

_PRICE_TYPE = "decimal(20,8)"
_TS = Field("ts", "timestamp", required=True)
_TENANT = Field("tenant_id", required=True)
_VENDOR = Field("vendor", required=True, max_length=50)
_SYMBOL = Field("symbol", required=True, max_length=20, upper_case=True)
_TIMEFRAME = Field("timeframe", required=True, max_length=16)
_PROVIDER = Field("provider", required=True)
_FEED_SYMBOL = replace(_SYMBOL, max_length=None)
_OHLCV_FIELDS = (
    *(Field(price, _PRICE_TYPE) for price in PRICE_COLUMNS),
    Field("volume", "bigint"),
)
_WRITE_TIMESTAMP_FIELDS = (
    Field("created_at", "timestamp"),
    Field("updated_at", "timestamp"),
)
# `seq` is the sequence number of the row's source record, if its feed has sequence numbers.
_AUDIT_FIELDS = (*_WRITE_TIMESTAMP_FIELDS, Field("update_count", "bigint"), SEQ)

TENANTS = TableSpec(
    "tenants",
    fields=(
        Field("id", required=True),
        Field("tenant_id", required=True, max_length=50),
        Field("display_name", max_length=255),
        Field(
            "api_config",
            "array<struct<config_key: string, config_value: string, description: string>>",
        ),
    ),
    key=("tenant_id",),
    bookkeeping=_WRITE_TIMESTAMP_FIELDS,
)

BARS = TableSpec(
    "bars",
    fields=(_TS, _TENANT, _VENDOR, _SYMBOL, _TIMEFRAME, *_OHLCV_FIELDS),
    key=("ts", "tenant_id", "vendor", "symbol", "timeframe"),
    bookkeeping=(*_AUDIT_FIELDS, NUMBERED_BY),
    time_column="ts",
    chunk_days=7,
    series=("tenant_id", "vendor", "symbol", "timeframe"),
    cold_after_days=90,
)

FUNDAMENTALS = TableSpec(
    "fundamentals",
    fields=(
        Field("as_of", "timestamp", required=True),
        _TENANT,
        _VENDOR,
        _SYMBOL,
        Field("total_assets", "decimal(25,2)"),
        Field("total_liabilities", "decimal(25,2)"),
        Field("net_income", "decimal(25,2)"),
        Field("eps", "decimal(10,4)"),
    ),
    key=("as_of", "tenant_id", "vendor", "symbol"),
    bookkeeping=_AUDIT_FIELDS,
    time_column="as_of",
    chunk_days=90,
    series=("tenant_id", "vendor", "symbol"),
)

NEWS = TableSpec(
    "news",
    fields=(
        Field("published_at", "timestamp", required=True),
        _TENANT,
        _VENDOR,
        replace(_SYMBOL, required=False),
        Field("title", required=True, multiline=True),
        Field("url"),
        Field("sentiment_score", "decimal(5,4)", bounds=(-1, 1)),
    ),
    key=("published_at", "tenant_id", "vendor", "id"),
    bookkeeping=(Field("id"), *_AUDIT_FIELDS),
    time_column="published_at",
    chunk_days=30,
    series=("tenant_id", "vendor", "symbol"),
    cold_after_days=30,
)

OPTIONS = TableSpec(
    "options_snap",
    fields=(
        _TS,
        _TENANT,
        _VENDOR,
        _SYMBOL,
        Field("expiry", "date", required=True),
        Field("option_type", required=True, allowed=("C", "P")),
        Field("strike", "decimal(12,2)", required=True),
        Field("iv", "decimal(6,4)"),
        Field("delta", "decimal(8,6)"),
        Field("gamma", "decimal(10,8)"),
        Field("oi", "bigint"),
        Field("volume", "bigint"),
        Field("spot", "decimal(12,4)"),
    ),
    key=("ts", "tenant_id", "vendor", "symbol", "expiry", "option_type", "strike"),
    bookkeeping=_AUDIT_FIELDS,
    time_column="ts",
    chunk_days=7,
    series=("tenant_id", "vendor", "symbol", "expiry"),
    cold_after_days=90,
)

PROVIDER_BARS = TableSpec(
    "provider_bars",
    fields=(
        _PROVIDER,
        _FEED_SYMBOL,
        Field("bar_interval", required=True),
        _TS,
        *(Field(name, "double", required=True) for name in (*PRICE_COLUMNS, "volume")),
    ),
    key=("provider", "symbol", "bar_interval", "ts"),
    bookkeeping=(*_AUDIT_FIELDS, LOAD_ID),
    time_column="ts",
    chunk_days=7,
    series=("provider", "symbol", "bar_interval"),
    cold_after_days=90,
)

SIGNALS = TableSpec(
    "signals",
    fields=(
        _PROVIDER,
        _FEED_SYMBOL,
        _TS,
        Field("signal_name", required=True),
        Field("signal_value", "double", required=True),
        Field("score", "double"),
        Field("metadata", holds_json=True),
    ),
    key=("provider", "symbol", "ts", "signal_name"),
    bookkeeping=_AUDIT_FIELDS,
    time_column="ts",
    chunk_days=7,
    series=("provider", "symbol", "signal_name"),
    cold_after_days=30,
)

# Per feed table: the keys and sequence numbers of later records that matched the stored values.
CONFIRMATION_TABLES = {
    spec: replace(
        spec,
        name=f"{spec.name}_confirmed",
        fields=tuple(field for field in spec.fields if field.name in spec.key),
        bookkeeping=(SEQ,),
        # These tables are small and narrow, so weekly partitions would produce tiny files.
        chunk_days=91,
    )
    for spec in (PROVIDER_BARS, SIGNALS)
}
FEED_TABLES = tuple(CONFIRMATION_TABLES)

OUTBOX = TableSpec(
    "jobs_outbox",
    fields=(
        Field("idempotency_key", required=True),
        Field("request_id", "bigint", required=True),
        _TENANT,
        Field("job_type", required=True),
        Field("payload", required=True, holds_json=True),
        Field("status", allowed=JOB_STATUSES, default="queued"),
        Field("priority", allowed=JOB_PRIORITIES, default="medium"),
        Field("retries", "int", default=0),
        Field("created_at", "timestamp", required=True),
    ),
    key=("idempotency_key",),
    bookkeeping=(Field("ignored_count", "bigint"),),
    bucket="pmod(xxhash64(idempotency_key), 32)",
)

RUN_START_FIELDS = (
    Field("job_name"),
    Field("dataset_name"),
    Field("provider"),
    Field("run_mode"),
    Field("code_version"),
    Field("metadata", holds_json=True),
)
_RUN_PROGRESS_FIELDS = (
    Field("rows_written", "bigint"),
    Field("rows_failed", "bigint"),
    Field("symbols", "array<string>"),
    Field("min_ts", "timestamp"),
    Field("max_ts", "timestamp"),
)

RUN_EVENTS = TableSpec(
    "run_events",
    fields=(
        Field("event_id", "bigint", required=True),
        Field("run_id", "bigint", required=True),
        Field("kind", required=True, allowed=("start", "progress", "complete")),
        Field("event_ts", "timestamp", required=True),
        *RUN_START_FIELDS,
        Field("config", holds_json=True),
        *_RUN_PROGRESS_FIELDS,
        Field("heartbeat", "boolean"),
        Field("status"),
        Field("error_message"),
    ),
    key=("run_id", "event_id", "event_ts"),
    bookkeeping=(Field("added_in", "bigint"),),
    time_column="event_ts",
    chunk_days=30,
)

JOB_RUNS = TableSpec(
    "job_runs",
    fields=(
        Field("run_id", "bigint", required=True),
        *RUN_START_FIELDS,
        Field("config_fingerprint"),
        Field("status"),
        *_RUN_PROGRESS_FIELDS,
        Field("last_heartbeat", "timestamp"),
        Field("error_message"),
        Field("started_at", "timestamp"),
        Field("completed_at", "timestamp"),
        Field("elapsed_ms", "bigint"),
    ),
    key=("run_id",),
    bookkeeping=(
        Field("start_event_id", "bigint"),
        Field("symbols_event_id", "bigint"),
        Field("complete_event_id", "bigint"),
    ),
)

DAILY_BARS = TableSpec(
    "daily_bars",
    fields=(
        _TENANT,
        _VENDOR,
        _SYMBOL,
        _TIMEFRAME,
        Field("bucket_start", "timestamp", required=True),
        *_OHLCV_FIELDS,
        Field("bar_count", "bigint"),
    ),
    key=(*BARS.series, "bucket_start"),
    bookkeeping=_AUDIT_FIELDS,
    time_column="bucket_start",
    chunk_days=90,
    series=BARS.series,
)

HOURLY_BARS = replace(DAILY_BARS, name="hourly_bars", chunk_days=30)
# Input bars received by the hourly rollup, retained so that it can recompute an hour.
INTRADAY_BARS = replace(BARS, name="intraday_bars")

# All published revisions of the hourly provider bars, followed by the latest revision per hour.
BAR_REVISIONS = TableSpec(
    "bar_editions",
    fields=(
        *PROVIDER_BARS.fields[:3],
        Field("bucket_start", "timestamp", required=True),
        Field("published_at", "timestamp", required=True),
        Field("edition", "int", required=True),
        *PROVIDER_BARS.value_fields,
        Field("bar_count", "bigint"),
    ),
    key=(*PROVIDER_BARS.series, "bucket_start", "published_at"),
    time_column="bucket_start",
    chunk_days=30,
    series=PROVIDER_BARS.series,
)
LATEST_REVISIONS = replace(
    BAR_REVISIONS,
    name="newest_editions",
    key=BAR_REVISIONS.key[:-1],
    bookkeeping=_AUDIT_FIELDS,
)
# Source bars of the latest revisions, used to restate an hour.
PUBLISHED_BARS = replace(PROVIDER_BARS, name="published_bars", chunk_days=30)
# Feed records buffered until the refresh scheduled for `due_at`.
UNPUBLISHED_BARS = TableSpec(
    "unpublished_bars",
    fields=(*PROVIDER_BARS.fields, SEQ, Field("due_at", "timestamp", required=True)),
    key=(*PROVIDER_BARS.key, "due_at"),
)

LATEST_PRICES = TableSpec(
    "latest_prices",
    fields=(
        _TENANT,
        _VENDOR,
        _SYMBOL,
        Field("price", _PRICE_TYPE),
        Field("price_timestamp", "timestamp", required=True),
    ),
    key=("tenant_id", "vendor", "symbol"),
    bookkeeping=(_TIMEFRAME,),
)

CURRENT_SIGNALS = TableSpec(
    "current_signals", fields=SIGNALS.fields, key=SIGNALS.series, bookkeeping=(SEQ,)
)

LEVEL_EVENTS = TableSpec(
    "level_events",
    fields=(
        Field("entry_id", "bigint", required=True),
        Field("coordinator_id", required=True),
        _TS,
        Field("level"),
        Field("reason"),
        Field("queue_size", "int"),
        Field("capacity", "int"),
        Field("utilization", "double"),
    ),
    key=("entry_id", "ts"),
    time_column="ts",
    chunk_days=7,
    series=("coordinator_id",),
)

QUEUE_LEVELS = TableSpec(
    "queue_levels",
    fields=(Field("coordinator_id", required=True), Field("level")),
    key=("coordinator_id",),
    bookkeeping=tuple(
        Field(name, "bigint")
        for name in ("last_entry", "last_soft", "last_hard", "last_drain")
    ),
)

FEEDBACK_LEVELS = TableSpec(
    "feedback_levels",
    fields=(
        Field("coordinator_id", required=True),
        Field("level"),
        Field("queue_size", "bigint"),
        Field("capacity", "bigint"),
        Field("ts", "double"),
    ),
    key=("coordinator_id",),
    bookkeeping=(Field("line_id", "bigint"),),
)

QUARANTINE = TableSpec(
    "quarantine",
    fields=(
        Field("reject_id", required=True),
        Field("session_tenant"),
        Field("file_path"),
        Field("line_id", "bigint"),
        Field("line_text"),
        Field("faults", "array<string>"),
    ),
    key=("reject_id",),
    bookkeeping=(Field("created_at", "timestamp"),),
    time_column="created_at",
    chunk_days=7,
    series=("file_path", "line_id"),
)

PENDING_RECORDS = TableSpec(
    "pending_records",
    fields=(
        Field("line_id", "bigint", required=True),
        Field("kind"),
        Field("line_text"),
    ),
    key=("line_id",),
)

# Maps each record kind that tenants can send to its target table.
TABLES_BY_KIND = {
    "bars": BARS,
    "fundamentals": FUNDAMENTALS,
    "news": NEWS,
    "options": OPTIONS,
}
FACT_TABLES = tuple(TABLES_BY_KIND.values())
# Tables whose `tenant_id` is a foreign key to `tenants.id`.
TENANT_SCOPED_TABLES = (
    *FACT_TABLES,
    OUTBOX,
    DAILY_BARS,
    HOURLY_BARS,
    INTRADAY_BARS,
    LATEST_PRICES,
)
TABLES = (
    TENANTS,
    *TENANT_SCOPED_TABLES,
    *FEED_TABLES,
    *CONFIRMATION_TABLES.values(),
    BAR_REVISIONS,
    LATEST_REVISIONS,
    PUBLISHED_BARS,
    UNPUBLISHED_BARS,
    CURRENT_SIGNALS,
    RUN_EVENTS,
    JOB_RUNS,
    LEVEL_EVENTS,
    QUEUE_LEVELS,
    FEEDBACK_LEVELS,
)


def get_table_spec(name: str, specs: tuple[TableSpec, ...] = TABLES) -> TableSpec:
    """Look up a table spec by name, raising `ValueError` if it is unknown."""
    for spec in specs:
        if spec.name == name:
            return spec
    raise ValueError(
        f"unknown table {name!r}; choose from {[spec.name for spec in specs]}"
    )


def get_table_for_kind(kind: str) -> TableSpec:
    """Return the target table for a record kind, raising `ValueError` if it is unknown."""
    if kind not in TABLES_BY_KIND:
        raise ValueError(f"unknown kind {kind!r}; choose from {list(TABLES_BY_KIND)}")
    return TABLES_BY_KIND[kind]


def get_record_kind(spec: TableSpec) -> str:
    """Return the record kind stored in a fact table."""
    return next(kind for kind, table in TABLES_BY_KIND.items() if table == spec)
