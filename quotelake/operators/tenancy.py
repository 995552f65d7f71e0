"""Tenant isolation: row-level access control for a session's reads and writes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from quotelake.catalog import TableSpec
from quotelake.functions.json_values import as_string, parse_json_object
from quotelake.session import with_parsed_column_once


class TenantNotSetError(PermissionError):
    """Raised when a tenant-scoped operation is called without a tenant."""


def require_tenant(tenant: str | None) -> str:
    if not tenant:
        raise TenantNotSetError("this operation needs a tenant")
    return tenant


def resolve_tenant(tenants: DataFrame, name_or_id: str | None) -> str:
    """Resolve a tenant's short name to its id. An unmatched value is assumed to be an id."""
    match = (
        tenants.filter(col("tenant_id") == require_tenant(name_or_id))
        .select("id")
        .first()
    )
    return match.id if match else name_or_id


def filter_by_tenant(df: DataFrame, tenant: str | None) -> DataFrame:
    """Return the rows that belong to `tenant`, or no rows if it is not set."""
    return df.filter(col("tenant_id") == lit(tenant))


def with_known_tenant(
    df: DataFrame, tenants: DataFrame, column: str = "tenant_id"
) -> DataFrame:
    """Add a `known_tenant` flag that is true when `column` matches an existing tenant id."""
    tenant_ids = tenants.select(
        col("id").alias(column), lit(True).alias("known_tenant")
    )
    return df.join(tenant_ids, column, "left").fillna({"known_tenant": False})


def union_fact_tables(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union the fact tables on their shared columns, plus `table_name` and a common `time`."""
    projections = [
        df.select(
            lit(spec.name).alias("table_name"),
            "tenant_id",
            "vendor",
            "symbol",
            col(spec.time_column).alias("time"),
        )
        for spec, df in tables.items()
    ]
    return reduce(DataFrame.union, projections)


def build_tenant_table_grid(
    tenants: DataFrame, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return one row per tenant and table name, so that reports include empty combinations."""
    table_names = lit([spec.name for spec in tables])
    return tenants.select(
        col("id").alias("tenant_id"), explode(table_names).alias("table_name")
    )


def visible_rows(
    tables: Mapping[TableSpec, DataFrame], tenants: DataFrame
) -> DataFrame:
    """Count the rows and symbols per table visible to each tenant and to a tenantless session."""
    null_tenant = tenants.sparkSession.sql("SELECT CAST(NULL AS string) AS id")
    sessions = build_tenant_table_grid(tenants.select("id").union(null_tenant), tables)
    tenant_counts = (
        union_fact_tables(tables)
        .groupBy("tenant_id", "table_name")
        .agg(
            count("*").alias("visible_rows"),
            count_distinct("symbol").alias("visible_symbols"),
        )
    )
    return (
        sessions.join(tenant_counts, ["tenant_id", "table_name"], "left")
        .fillna(0)
        .withColumnRenamed("tenant_id", "session_tenant")
    )


def audit_tenant_writes(lines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count landed records by session tenant and claimed tenant, with an access verdict."""
    records = with_parsed_column_once(
        lines, "record", parse_json_object(col("line_text"), ["tenant_id"])
    )
    claim_counts = (
        records.filter(col("record").isNotNull())
        .groupBy(
            "session_tenant", as_string(col("record.tenant_id")).alias("claimed_tenant")
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
        )
    )
    session_tenant = col("session_tenant")
    verdict = (
        when(session_tenant.isNull(), "no_session")
        .when(~session_tenant.eqNullSafe(col("claimed_tenant")), "foreign_tenant")
        .when(~col("known_tenant"), "unknown_tenant")
        .otherwise("allowed")
    )
    return with_known_tenant(claim_counts, tenants, "claimed_tenant").select(
        session_tenant,
        "claimed_tenant",
        verdict.alias("verdict"),
        "line_count",
        "file_count",
    )
