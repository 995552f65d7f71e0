"""Add tenants, and purge tenants along with all their data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql.functions import col

from quotelake.catalog import TENANT_SCOPED_TABLES, TENANTS, to_ddl
from quotelake.functions.times import instant
from quotelake.jobs.writes import (
    DeleteReport,
    delete_where,
    vacuum_after_delete,
    insert_absent,
)
from quotelake.operators.tenancy import resolve_tenant
from quotelake.operators.validation import validate_rows
from quotelake.session import run_concurrently
from quotelake.sources.rows import from_records
from quotelake.sources.store import Store
from quotelake.sources.table import Table


def add_tenant(
    store: Store,
    name: str,
    display_name: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> str:
    """Add a tenant unless its short name already exists, and return the ID for that name."""
    now = instant()
    config_entries = [
        {"config_key": key, "config_value": json.dumps(value)}
        for key, value in (settings or {}).items()
    ]
    tenant = {
        "id": str(uuid.uuid4()),
        "tenant_id": name,
        "display_name": display_name,
        "api_config": config_entries,
        "created_at": now,
        "updated_at": now,
    }
    tenant_df = from_records(store.spark, [tenant], to_ddl(TENANTS.stored_fields))
    if errors := validate_rows(tenant_df, TENANTS).first().faults:
        raise ValueError(f"the tenant breaks the rules {errors}")
    insert_absent(store.table(TENANTS), tenant_df)
    return resolve_tenant(store.read(TENANTS), name)


def purge_tenants(store: Store, names: Sequence[str]) -> DeleteReport:
    """Delete the tenants with these short names and all their rows.

    Tenant records and their settings are deleted last, so an interrupted purge can be retried.
    Rerunning also reports whether the leftover files have since been removed.
    """
    tenants_to_purge = store.read(TENANTS).filter(col("tenant_id").isin(list(names)))
    ids = [tenant.id for tenant in tenants_to_purge.select("id").collect()]

    def purge(table: Table, tenant_column: str) -> int:
        return (
            delete_where(table.snapshot(), col(tenant_column).isin(ids)) if ids else 0
        )

    targets = {}
    for spec in TENANT_SCOPED_TABLES:
        targets[spec.name] = store.table(spec), "tenant_id"
        targets[f"quarantine/{spec.name}"] = store.quarantine(spec), "session_tenant"
    counts = run_concurrently(
        store.spark, [partial(purge, *target) for target in targets.values()]
    )
    deleted = {
        **dict(zip(targets, counts)),
        TENANTS.name: purge(store.table(TENANTS), "id"),
    }
    return vacuum_after_delete(
        deleted, [*(table for table, _ in targets.values()), store.table(TENANTS)]
    )
