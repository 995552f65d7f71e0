"""Compare service schemas with the registry, write a report and publish schema drift events."""

from __future__ import annotations

import json
import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from quotelake.functions.times import instant
from quotelake.operators import drift
from quotelake.session import cached
from quotelake.sources.event_log import EventLog
from quotelake.sources.folders import Folder
from quotelake.sources.schema_files import read_documents

SHORT_DIGEST_LENGTH = 12

logger = logging.getLogger(__name__)


class DriftReport(NamedTuple):
    totals: dict[str, int | bool]
    schemas: DataFrame

    @property
    def passed(self) -> bool:
        return self.totals["passed"]


def check_folder_drift(
    local_path: str,
    registry_path: str,
    report_dir: Folder,
    event_log: EventLog | None = None,
) -> DriftReport:
    """Run `check_document_drift` on local SERVICE/NAME.json and registry TRACK/NAME.json files."""
    local_df, registry_df = (
        read_documents(report_dir.spark, path) for path in (local_path, registry_path)
    )
    return check_document_drift(local_df, registry_df, report_dir, event_log)


def check_document_drift(
    local_df: DataFrame,
    registry_df: DataFrame,
    report_dir: Folder,
    event_log: EventLog | None = None,
) -> DriftReport:
    """Check for drift and write `schemas/` (JSON Lines) and `totals.json` to a new `report_dir`.

    Each drifted schema is also published to `event_log`. A publishing failure is logged and does
    not fail the check.
    """
    checked_at = instant()
    short_digests = {
        name: substring(name, 1, SHORT_DIGEST_LENGTH)
        for name in ("digest", "registry_digest")
    }
    with cached(drift.compare_with_registry(local_df, registry_df)) as comparison_df:
        totals = drift.totals(comparison_df).first().asDict()
        comparison_df.withColumns(short_digests).write.json(
            f"{report_dir.path}/schemas", ignoreNullFields=False
        )
        report_dir.add_text(
            "totals.json", json.dumps({"checked_at": checked_at.isoformat(), **totals})
        )
        if event_log is not None and not totals["passed"]:
            messages_df = drift.build_drift_messages(comparison_df, checked_at)
            try:
                event_log.append(uuid.uuid4().hex, messages_df)
            except Exception:
                logger.exception(
                    "could not announce the drifted schemas in %s", event_log.path
                )
    return DriftReport(
        totals,
        report_dir.spark.read.json(f"{report_dir.path}/schemas", comparison_df.schema),
    )


def snapshot_schemas(local_df: DataFrame, report_dir: Folder) -> DataFrame:
    """Return the digests of readable schemas and list the unreadable ones in `report_dir`."""
    snapshots_df = drift.build_schema_snapshots(local_df)
    unreadable_df = snapshots_df.filter(col("digest").isNull()).select(
        "service", "schema_name"
    )
    unreadable_df.write.json(f"{report_dir.path}/unreadable")
    return snapshots_df.filter(col("digest").isNotNull())
