"""Run jobs against a store. Reports and rows are printed as JSON lines."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelake import catalog, plans
from quotelake.functions.json_values import to_json_line
from quotelake.functions.times import MINUTE, SECOND
from quotelake.jobs import (
    drift,
    export,
    feeds,
    ingest,
    ledger,
    loads,
    maintenance,
    outbox,
    rollups,
    tenants,
    tracker,
    write_log,
)
from quotelake.jobs.writes import DeleteReport, WriteReport
from quotelake.operators import runs
from quotelake.operators.drift import DRIFT_TOPIC
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import resolve_tenant
from quotelake.reader import Reader
from quotelake.session import build_session
from quotelake.sources.csv_files import CsvFormat
from quotelake.sources.dataset import SCHEMAS, Dataset
from quotelake.sources.folders import Folder
from quotelake.sources.ndjson import FILE_ORDER, read_lines
from quotelake.sources.store import Store
from quotelake.streaming import editions, queues, runner
from quotelake.streaming.ingest import file_sink, start_tenant_feed
from quotelake.streaming.jobs import STREAM_JOBS

Argument = tuple[str, dict]
Handler = Callable[[Store, Namespace], object]

_COMMANDS: dict[Handler, Sequence[Argument]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 for a failed check or unfinished job, 2 for a rejected request, else 0."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = args.handler(
            Store(spark, args.store) if "store" in args else spark, args
        )
    except (AnalysisException, PermissionError, ValueError) as error:
        print(f"quotelake: {error}", file=sys.stderr)
        return 2
    if isinstance(result, DataFrame):
        for (line,) in result.select(to_json_line("*")).toLocalIterator():
            print(line)
    else:
        print(json.dumps(result, default=_report_as_dict))
    status_flags = (
        map(result.get, ("passed", "finished")) if isinstance(result, dict) else ()
    )
    return int(any(flag is False for flag in status_flags))


def _report_as_dict(report: WriteReport) -> dict[str, int]:
    return {**asdict(report), "unchanged": report.unchanged}


def _deletion_as_dict(report: DeleteReport) -> dict[str, object]:
    return {**report._asdict(), "finished": report.finished}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("quotelake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def _arg(flag: str, help_text: str, **options: object) -> Argument:
    return flag, {"help": help_text, **options}


def _command(
    *arguments: Argument, on_store: bool = True
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = (_STORE_ARG, *arguments) if on_store else arguments
        return handler

    return register


_STORE_ARG = _arg("--store", "folder of the store", required=True)
_TENANT_ARG = _arg(
    "--tenant", "short name or id of the session's tenant", required=True
)
_KIND_ARG = _arg("kind", "kind of record", choices=list(catalog.TABLES_BY_KIND))
_FACT_TABLE_ARG = _arg(
    "table", "fact table", choices=[spec.name for spec in catalog.FACT_TABLES]
)
_TABLE_ARG = _arg("table", "name of the table")
_INPUT_PATH_ARG = _arg("path", "file, folder or glob to read")
_EXPORT_PATH_ARG = _arg("path", "new folder; gzip if it ends in .gz")
_AS_OF_ARG = _arg("--as-of", "ISO-8601 time to take as now")
_CSV_ARGS = (
    _arg("--delimiter", "field separator", default=","),
    _arg("--no-header", "the files have no header line", action="store_true"),
    _arg("--null", "text that stands for null, besides an empty field"),
    _arg("--multiline", "fields may hold line breaks", action=BooleanOptionalAction),
    _arg("--columns", "the columns of the files, in their order", nargs="+"),
)
_FILTER_ARGS = (
    _arg("--vendor", "only this vendor"),
    _arg("--symbol", "only this symbol"),
    _arg("--timeframe", "only this timeframe"),
    _arg("--start", "from this ISO-8601 time"),
    _arg("--end", "up to but excluding this time"),
)
_FORMAT_ARG = _arg(
    "--format", "format of the files", choices=["parquet", "json"], default="parquet"
)
_WATCH_ARGS = (
    _arg("path", "folder to watch"),
    _arg("--every", "seconds between batches", type=float, default=5),
    _arg("--once", "write what is there, then stop", action="store_true"),
    _arg("--max-bytes", "size of a batch", type=int, default=runner.Batching.max_bytes),
    _arg("--max-files", "files per batch, in place of a size", type=int),
    _arg("--max-rows", "most rows to write at once", type=int),
)


def _resolve_tenant_id(store: Store, args: Namespace) -> str:
    """Resolve `--tenant` to an id. Raise if unknown, so a typo is not mistaken for an empty tenant."""
    tenant_id = resolve_tenant(store.read(catalog.TENANTS), args.tenant)
    if Reader(store, tenant_id).table(catalog.TENANTS).isEmpty():
        raise ValueError(f"unknown tenant {args.tenant!r}")
    return tenant_id


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.vendor, args.symbol, args.timeframe, args.start, args.end)


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(args.delimiter, not args.no_header, args.null, args.multiline)


def _open_file_stream(
    store: Store,
    args: Namespace,
    schema: str,
    file_format: str,
    needs_order: bool = False,
) -> tuple[DataFrame, runner.Batching]:
    """Return a streaming DataFrame over the watched directory and its batching config.

    With `needs_order`, the source has no byte limit so that all new input is sorted together.
    """
    trigger_interval = None if args.once else args.every * SECOND
    max_rows = args.max_rows or (runner.DEFAULT_MAX_ROWS if needs_order else None)
    batching = runner.Batching(
        trigger_interval, args.max_bytes, args.max_files, max_rows
    )
    source_batching = replace(batching, max_bytes=None) if needs_order else batching
    return (
        runner.read_file_stream(
            store.spark, args.path, schema, source_batching, file_format
        ),
        batching,
    )


def _await_write_totals(store: Store, query: runner.RunningQuery) -> DataFrame:
    query.awaitTermination()
    return write_log.totals(store)


@_command(
    _arg("name", "short name"),
    _arg("--display-name", "full name"),
    _arg("--settings", "JSON object of settings", type=json.loads),
)
def _add_tenant(store, args):
    """Create a tenant if it does not exist, and print its id."""
    return {
        "id": tenants.add_tenant(store, args.name, args.display_name, args.settings)
    }


@_command(_arg("names", "short names", nargs="+"))
def _purge_tenants(store, args):
    """Delete tenants and all their data, and list the obsolete files to remove manually."""
    return _deletion_as_dict(tenants.purge_tenants(store, args.names))


@_command(_arg("data_dir", "folder of NAME.parquet tables"))
def _import(store, args):
    """Import the tenants and fact tables from a dataset."""
    specs = (catalog.TENANTS, *catalog.FACT_TABLES)
    reports = maintenance.import_tables(
        store, Dataset(store.spark, args.data_dir), specs
    )
    return {spec.name: report.inserted for spec, report in zip(specs, reports)}


@_command(_KIND_ARG, _INPUT_PATH_ARG, _TENANT_ARG)
def _ingest_ndjson(store, args):
    """Validate and upsert plain or gzip NDJSON files."""
    return ingest.ingest_ndjson(
        store, args.kind, args.path, _resolve_tenant_id(store, args)
    )


@_command(_KIND_ARG, _INPUT_PATH_ARG, _TENANT_ARG)
def _preview_ndjson(store, args):
    """Count the new, changed and unchanged rows in NDJSON files, without loading them."""
    lines_df = read_lines(store.spark, args.path, _resolve_tenant_id(store, args))
    return ingest.preview_lines(
        store, catalog.TABLES_BY_KIND[args.kind], lines_df, FILE_ORDER
    )


@_command(
    _FACT_TABLE_ARG,
    _INPUT_PATH_ARG,
    _TENANT_ARG,
    *_CSV_ARGS,
    _arg("--update", "columns to overwrite", nargs="+"),
)
def _restore_csv(store, args):
    """Validate and upsert plain or gzip CSV files."""
    restore_args = (
        args.table,
        args.path,
        _resolve_tenant_id(store, args),
        _build_csv_format(args),
    )
    return ingest.restore_csv(
        store, *restore_args, columns=args.columns, update=args.update
    )


@_command(_KIND_ARG, _INPUT_PATH_ARG, _TENANT_ARG)
def _replay_dead_letters(store, args):
    """Replay records from dead-letter files."""
    return ingest.replay_dead_letters(
        store, args.path, _resolve_tenant_id(store, args), args.kind
    )._asdict()


@_command(
    _arg("table", "feed table", choices=[spec.name for spec in catalog.FEED_TABLES]),
    _INPUT_PATH_ARG,
)
def _replay_feed_dead_letters(store, args):
    """Replay provider bars or signals from dead-letter files."""
    return feeds.replay_dead_letters(store, args.table, args.path)._asdict()


@_command(_INPUT_PATH_ARG)
def _write_bars(store, args):
    """Upsert provider bars from a Parquet feed."""
    return feeds.write_bars(store, store.spark.read.parquet(args.path))


@_command(_INPUT_PATH_ARG)
def _write_signals(store, args):
    """Upsert signals from a Parquet feed."""
    return feeds.write_signals(store, store.spark.read.parquet(args.path))


@_command(_INPUT_PATH_ARG)
def _run_loads(store, args):
    """Run each load in a Parquet feed of provider bars as a tracked, atomic job."""
    loads.run_loads(store, store.spark.read.parquet(args.path))
    return loads.get_load_outcomes(store).groupBy("status").count()


@_command(_INPUT_PATH_ARG)
def _enqueue(store, args):
    """Enqueue job requests from Parquet files in the outbox."""
    return outbox.enqueue(store, store.spark.read.parquet(args.path))


@_command(_arg("--start", "look for holes from this ISO-8601 time on"))
def _plan_backfills(store, args):
    """Enqueue a backfill for each gap in the intraday provider bars."""
    bars_df = store.read(catalog.PROVIDER_BARS, args.start)
    return {"queued": outbox.plan_backfills(store, bars_df).inserted}


@_command(_FACT_TABLE_ARG, _EXPORT_PATH_ARG, _TENANT_ARG, *_FILTER_ARGS)
def _dump_ndjson(store, args):
    """Export one tenant's rows as time-ordered NDJSON."""
    tenant_id = _resolve_tenant_id(store, args)
    selection = _build_selection(args)
    return {
        "bytes": export.dump_ndjson(store, args.table, args.path, tenant_id, selection)
    }


@_command(_FACT_TABLE_ARG, _EXPORT_PATH_ARG, _TENANT_ARG, *_FILTER_ARGS, *_CSV_ARGS)
def _dump_csv(store, args):
    """Export one tenant's rows as time-ordered CSV."""
    export_args = (
        args.table,
        args.path,
        _resolve_tenant_id(store, args),
        _build_selection(args),
    )
    return {
        "bytes": export.dump_csv(
            store, *export_args, args.columns, _build_csv_format(args)
        )
    }


@_command(
    _arg("folder", "new folder"),
    _arg(
        "--template", "name of each table's export", default=export.FILE_NAME_TEMPLATE
    ),
    *_FILTER_ARGS,
)
def _dump_all(store, args):
    """Back up the fact tables of all tenants, and print the manifest."""
    return export.dump_all(store, args.folder, _build_selection(args), args.template)


@_command(
    _arg("vendor", "vendor"),
    _arg("symbols", "symbols in any case", nargs="+"),
    _TENANT_ARG,
)
def _latest_prices(store, args):
    """Print the latest prices for the given symbols."""
    return Reader(store, _resolve_tenant_id(store, args)).latest_prices(
        args.symbols, args.vendor
    )


@_command(_arg("query", "Spark SQL"), _arg("--tenant", "short name or id"), _AS_OF_ARG)
def _sql(store, args):
    """Run a SQL query against the tenant-scoped tables and standard views."""
    Reader(
        store, args.tenant and _resolve_tenant_id(store, args), args.as_of
    ).register_views()
    return store.spark.sql(args.query)


@_command()
def _write_totals(store, args):
    """Print batch, row, failure and latency metrics for all streaming and one-off writes."""
    return write_log.totals(store)


@_command()
def _sync_runs(store, args):
    """Sync the events recorded by tracked runs to the ledger."""
    return tracker.sync_ledger(store)


@_command(
    _arg("--limit", "number of runs", type=int, default=50),
    _arg("--job", "only this job"),
)
def _recent_runs(store, args):
    """Print the most recently started runs."""
    return runs.get_recent_runs(ledger.job_runs(store), args.limit, args.job)


@_command(_arg("run_id", "id of the run", type=int))
def _show_run(store, args):
    """Print the run with the given id, or nothing if it does not exist."""
    return runs.find(ledger.job_runs(store), args.run_id)


@_command(_arg("--minutes", "longest silence", type=int, default=15), _AS_OF_ARG)
def _stuck_runs(store, args):
    """Print the running jobs without a recent heartbeat."""
    return runs.find_stuck_runs(
        ledger.job_runs(store), args.as_of, args.minutes * MINUTE
    )


@_command(
    _arg("--days", "age of the oldest run to keep", type=int, default=90), _AS_OF_ARG
)
def _clean_up_runs(store, args):
    """Delete runs that completed before the retention cutoff."""
    return {"deleted": ledger.delete_expired_runs(store, args.days, args.as_of)}


@_command(_arg("--since", "only days with a bar written from this ISO-8601 time on"))
def _refresh_daily_bars(store, args):
    """Refresh the daily rollup."""
    report = rollups.refresh_daily_bars(store, store.read(catalog.BARS), args.since)
    return {"inserted": report.inserted, "updated": report.updated}


@_command(
    _TABLE_ARG,
    _arg("--all", "not only the cold chunks", action="store_true"),
    _AS_OF_ARG,
)
def _compact(store, args):
    """Compact a table's chunks, compressing them and sorting by series."""
    table = store.table(catalog.get_table_spec(args.table))
    if args.all:
        return {"chunks": maintenance.compact(table)}
    return maintenance.compact_cold_chunks(table, args.as_of)


@_command(_TABLE_ARG)
def _merge_small_files(store, args):
    """Merge the small files created by frequent writes to a table."""
    return {
        "replaced": maintenance.merge_small_files(
            store.table(catalog.get_table_spec(args.table))
        )
    }


@_command(
    _TABLE_ARG, _arg("days", "age of the oldest row to keep", type=int), _AS_OF_ARG
)
def _apply_retention(store, args):
    """Delete a table's expired rows, and list the obsolete files to remove manually."""
    return _deletion_as_dict(
        maintenance.apply_retention(store, args.table, args.days, args.as_of)
    )


@_command()
def _obsolete_files(store, args):
    """List the files no longer referenced by any table."""
    return store.obsolete_files()


@_command(
    _arg("local", "folder of SERVICE/NAME.json"),
    _arg("registry", "folder of TRACK/NAME.json"),
    _arg("report", "new folder for the report"),
)
def _check_drift(store, args):
    """Compare local schemas with the registry, and fail on schema drift."""
    report_dir = Folder(store.spark, args.report)
    return drift.check_folder_drift(
        args.local, args.registry, report_dir, store.topic(DRIFT_TOPIC)
    ).totals


@_command(
    _arg("job", "streaming job", choices=list(STREAM_JOBS)), _FORMAT_ARG, *_WATCH_ARGS
)
def _stream(store, args):
    """Run a streaming job on files as they arrive in a directory."""
    job = STREAM_JOBS[args.job]
    stream_df, batching = _open_file_stream(
        store, args, SCHEMAS[job.source], args.format, job.needs_order
    )
    return _await_write_totals(store, job.start(store, args.job, stream_df, batching))


@_command(_KIND_ARG, _TENANT_ARG, *_WATCH_ARGS)
def _stream_ndjson(store, args):
    """Validate and upsert NDJSON files as they arrive in a directory."""
    tenant_id, (stream_df, batching) = _resolve_tenant_id(
        store, args
    ), _open_file_stream(store, args, "value string", "text")
    sinks = {args.kind: file_sink(args.kind, tenant_id)}
    ordered_batching = replace(batching, order=FILE_ORDER)
    query = runner.start(
        store, f"{args.kind}.{tenant_id}", stream_df, sinks, ordered_batching
    )
    return _await_write_totals(store, query)


@_command(_TENANT_ARG, _FORMAT_ARG, *_WATCH_ARGS)
def _stream_tenant_feed(store, args):
    """Validate and upsert a feed of provider bars into one tenant's bars."""
    tenant_id = _resolve_tenant_id(store, args)
    feed_df, batching = _open_file_stream(
        store, args, SCHEMAS["ohlcv_feed"], args.format
    )
    batch_limits = batching.max_rows or runner.DEFAULT_MAX_ROWS, batching
    return _await_write_totals(
        store,
        start_tenant_feed(
            store, f"feed.{tenant_id}", tenant_id, feed_df, *batch_limits
        ),
    )


@_command(
    _arg("topic", "topic for the delivered signals, and name of the dead letters"),
    _arg("--capacity", "rows that a queue holds", type=int, required=True),
    _arg("--pace", "rows that a queue delivers in a minute", type=int, required=True),
    _arg(
        "--strategy",
        "what a full queue does",
        choices=queues.OVERFLOW_STRATEGIES,
        default="error",
    ),
    _arg(
        "--finish",
        "take what is there, deliver all that waits, and stop",
        action="store_true",
    ),
    _FORMAT_ARG,
    *_WATCH_ARGS,
)
def _throttle(store, args):
    """Rate-limit a signal feed using one bounded queue per symbol."""
    queue_settings = args.capacity, args.pace, args.strategy
    throttle = queues.BoundedQueues(
        store, args.topic, queues.topic_sink(args.topic), *queue_settings
    )
    query = throttle.start(
        *_open_file_stream(store, args, SCHEMAS["signal_feed"], args.format, True)
    )
    if args.finish:
        throttle.finish(query)
    else:
        query.awaitTermination()
    return throttle.report()._asdict()


@_command()
def _flush_editions(store, args):
    """Publish pending hourly revisions after the `bar_editions` stream has stopped."""
    return {"published": editions.flush(store).inserted}


@_command(on_store=False)
def _plans(spark, args):
    """List the end-to-end plans and their descriptions."""
    return {
        name: plan.__doc__ for name, plan in sorted(plans.get_plans_by_name().items())
    }


@_command(
    _arg(
        "name",
        "name of the plan",
        choices=sorted(plans.get_plans_by_name()),
        metavar="NAME",
    ),
    _arg("data_dir", "folder of NAME.parquet tables"),
    _arg(
        "--output",
        "new folder to write the result to, as Parquet, instead of printing it",
    ),
    on_store=False,
)
def _plan(spark, args):
    """Run an end-to-end plan on a dataset."""
    result_df = plans.get_plans_by_name()[args.name](spark, args.data_dir)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return {"written": args.output}
