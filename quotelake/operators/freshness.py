"""Measure data freshness per tenant and detect TTL breaches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, get, inline, lit, struct

from quotelake.catalog import TableSpec
from quotelake.functions.json_values import as_integer, parse_json_object
from quotelake.functions.times import SECOND, Instant, instant, micros, micros_between
from quotelake.operators.tenancy import union_fact_tables, build_tenant_table_grid
from quotelake.session import with_parsed_column_once

# Maps each table to its field in the `data_freshness` setting and its default TTL in seconds.
TTL_SETTINGS = {
    "bars": ("price_ttl", 300),
    "fundamentals": ("fundamental_ttl", 3600),
    "news": ("news_ttl", 900),
    "options_snap": ("options_ttl", 600),
}


def get_tenant_setting(key: str) -> Column:
    """Return the JSON text of a tenant's first `api_config` entry for `key`, or null if missing."""
    entries = F.filter("api_config", lambda entry: entry.config_key == key)
    return get(entries, 0).config_value


def get_latest_timestamps(
    tables: Mapping[TableSpec, DataFrame], tenants_df: DataFrame
) -> DataFrame:
    """Return the latest timestamp per tenant and table, or null where the tenant has no rows."""
    join_keys = ["tenant_id", "table_name"]
    latest_df = (
        union_fact_tables(tables)
        .groupBy(*join_keys)
        .agg(F.max("time").alias("latest_time"))
    )
    return build_tenant_table_grid(tenants_df, tables).join(
        latest_df, join_keys, "left"
    )


def find_ttl_breaches(
    tables: Mapping[TableSpec, DataFrame],
    tenants_df: DataFrame,
    as_of: Instant | None = None,
) -> DataFrame:
    """Find the (vendor, symbol) series whose latest row is older than the tenant's TTL."""
    ttl_fields = [ttl_field for ttl_field, _ in TTL_SETTINGS.values()]
    ttl_structs = [
        struct(
            lit(table).alias("table_name"),
            coalesce(as_integer(col(f"settings.{ttl_field}")), lit(default)).alias(
                "ttl_s"
            ),
        )
        for table, (ttl_field, default) in TTL_SETTINGS.items()
    ]
    settings = parse_json_object(get_tenant_setting("data_freshness"), ttl_fields)
    ttls_df = with_parsed_column_once(tenants_df, "settings", settings).select(
        col("id").alias("tenant_id"), inline(array(*ttl_structs))
    )
    now = lit(instant(as_of))
    age_seconds = micros_between("latest_time", now).cast("decimal(20,0)") / micros(
        SECOND
    )
    return (
        union_fact_tables(tables)
        .groupBy("table_name", "tenant_id", "vendor", "symbol")
        .agg(F.max("time").alias("latest_time"))
        .join(ttls_df, ["table_name", "tenant_id"])
        .filter(age_seconds > col("ttl_s"))
        .withColumn("age_s", floor(age_seconds).cast("bigint"))
    )
