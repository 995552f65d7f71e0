"""Export fact tables to NDJSON and CSV, and verify that the exports can be restored.

Each export is a directory of part files that are in time order when read by file name. The
directory must not already exist, and a name ending in `.gz` enables gzip compression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, when

from quotelake.catalog import BARS, FACT_TABLES, TENANTS, TableSpec, get_table_spec
from quotelake.functions.json_values import to_json_line
from quotelake.functions.times import Instant
from quotelake.jobs.writes import delete_where, upsert
from quotelake.operators.content import ContentMismatchError, require_same_rows
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import (
    require_tenant,
    build_tenant_table_grid,
    filter_by_tenant,
)
from quotelake.session import run_concurrently
from quotelake.sources.csv_files import CsvFormat, read_csv, write_csv
from quotelake.sources.dataset import Dataset
from quotelake.sources.folders import Folder
from quotelake.sources.ndjson import read_dump, read_lines, write_ndjson
from quotelake.sources.store import Store

FILE_NAME_TEMPLATE = "{table}-{vendor}-{symbol}-{start}-{end}.ndjson.gz"


class BackupReport(NamedTuple):
    rows_written: int
    rows_read: int


def dump_ndjson(
    source: Store | Dataset,
    table: str,
    path: str,
    tenant: str | None,
    selection: Selection = Selection(),
    columns: Sequence[str] | None = None,
) -> int:
    """Export one tenant's selected rows as NDJSON and return the bytes written."""
    df = _build_tenant_export(source, table, tenant, selection, columns)
    write_ndjson(df, df.columns, path)
    return Folder(source.spark, path).size()


def dump_csv(
    source: Store | Dataset,
    table: str,
    path: str,
    tenant: str | None,
    selection: Selection = Selection(),
    columns: Sequence[str] | None = None,
    layout: CsvFormat = CsvFormat(),
) -> int:
    """Export one tenant's selected rows as CSV and return the bytes written."""
    write_csv(
        _build_tenant_export(source, table, tenant, selection, columns), path, layout
    )
    return Folder(source.spark, path).size()


def dump_all(
    source: Store | Dataset,
    output_dir: str,
    selection: Selection = Selection(),
    template: str = FILE_NAME_TEMPLATE,
) -> DataFrame:
    """Back up all tenants' fact tables to OUTPUT_DIR/NAME/tenant=ID/ and return the manifest.

    Each table is written by a single job, partitioned by tenant. The manifest is written last, to
    OUTPUT_DIR/manifest, so it also serves as the completion marker.
    """
    file_names = {spec: selection.file_name(template, spec) for spec in FACT_TABLES}
    if len(set(file_names.values())) < len(file_names):
        raise ValueError("the template must contain {table}")
    tenants_df = source.read(TENANTS)
    tenant_ids_df = tenants_df.select(col("id").alias("tenant_id"))
    table_dfs = {
        spec: _read_selection(source, spec, selection).join(
            tenant_ids_df, "tenant_id", "semi"
        )
        for spec in file_names
    }

    def dump_table(spec: TableSpec) -> None:
        df = table_dfs[spec].withColumn("tenant", col("tenant_id"))
        path = f"{output_dir}/{file_names[spec]}"
        write_ndjson(
            df.orderBy("tenant", spec.time_column), spec.columns, path, ["tenant"]
        )

    run_concurrently(source.spark, [partial(dump_table, spec) for spec in table_dfs])
    manifest_df = _build_manifest(table_dfs, file_names, tenants_df)
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return source.spark.read.schema(manifest_df.schema).parquet(
        f"{output_dir}/manifest"
    )


def back_up_csv(source: Store | Dataset, table: str, path: str) -> BackupReport:
    """Write a full fact table as CSV, read it back, and raise if the round trip changed any data."""
    spec = get_table_spec(table, FACT_TABLES)
    source_df = source.read(spec).select(*spec.columns)
    write_csv(source_df, path)
    backup_df = read_csv(source.spark, path, spec.fields, CsvFormat(multiline=True))
    return BackupReport(*require_same_rows(source_df, backup_df, f"the backup {path}"))


def recovery_drill(
    store: Store, selection: Selection, output_dir: str, *, now: Instant | None = None
) -> int:
    """Dump, delete and restore the selected bars, and return the number of restored rows.

    The dump is verified before anything is deleted, and a second dump taken after the restore must
    match the first.
    """
    table = store.table(BARS)

    def read_selected_bars() -> DataFrame:
        return _read_selection(store, BARS, selection).select(*BARS.columns)

    def dump_selected_bars(name: str) -> str:
        path = f"{output_dir}/{name}.ndjson.gz"
        write_ndjson(read_selected_bars(), BARS.columns, path)
        return path

    before_path = dump_selected_bars("before")
    backup_df = read_dump(store.spark, before_path, BARS).drop("line_text")
    require_same_rows(read_selected_bars(), backup_df, "the dump")

    snapshot = table.snapshot()
    files = snapshot.files_between(selection.start, selection.end)
    delete_where(snapshot, selection.matches(BARS), files)
    if read_selected_bars().count():
        raise ContentMismatchError("rows of the slice are left after the delete")

    restored_count = upsert(table, backup_df, now=now).inserted
    dump_dfs = [
        read_lines(store.spark, path).select("line_text")
        for path in (before_path, dump_selected_bars("after"))
    ]
    require_same_rows(*dump_dfs, "the second dump")
    return restored_count


def _read_selection(
    source: Store | Dataset, spec: TableSpec, selection: Selection
) -> DataFrame:
    return source.read(spec, selection.start, selection.end).filter(
        selection.matches(spec)
    )


def _build_tenant_export(
    source: Store | Dataset,
    table: str,
    tenant: str | None,
    selection: Selection,
    columns: Sequence[str] | None,
) -> DataFrame:
    spec = get_table_spec(table, FACT_TABLES)
    tenant_df = filter_by_tenant(
        _read_selection(source, spec, selection), require_tenant(tenant)
    )
    return tenant_df.orderBy(spec.time_column).select(*(columns or spec.columns))


def _build_manifest(
    table_dfs: dict[TableSpec, DataFrame],
    file_names: dict[TableSpec, str],
    tenants_df: DataFrame,
) -> DataFrame:
    row_size_dfs = [
        df.select(
            "tenant_id",
            lit(spec.name).alias("table_name"),
            col(spec.time_column).alias("time"),
            (octet_length(to_json_line(*spec.columns)) + 1).alias("bytes"),
        )
        for spec, df in table_dfs.items()
    ]
    keys = ["tenant_id", "table_name"]
    stats_df = (
        reduce(DataFrame.union, row_size_dfs)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("bytes").alias("byte_count"),
        )
    )
    file_name = coalesce(
        *(when(col("table_name") == spec.name, file_names[spec]) for spec in file_names)
    )
    exports_df = build_tenant_table_grid(tenants_df, table_dfs).withColumn(
        "file_name", file_name
    )
    return exports_df.join(stats_df, keys, "left").fillna(0)
