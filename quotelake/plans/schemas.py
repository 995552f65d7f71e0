"""Schema drift detection, and validation and reporting for telemetry events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from quotelake.jobs.drift import check_document_drift, snapshot_schemas
from quotelake.operators import drift, registry, telemetry
from quotelake.operators.validation import is_valid
from quotelake.plans.defaults import create_store
from quotelake.session import new_scratch_path
from quotelake.sources.dataset import Dataset
from quotelake.sources.folders import Folder


def schema_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each parseable local schema with a content hash that ignores formatting."""
    local_df, _ = _load_documents(Dataset(spark, data_dir))
    return snapshot_schemas(local_df, Folder(spark, new_scratch_path(spark)))


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drift report, publish drift events, and return each local schema's status."""
    dataset = Dataset(spark, data_dir)
    drift_topic = create_store(dataset).topic(drift.DRIFT_TOPIC)
    report = check_document_drift(
        *_load_documents(dataset), Folder(spark, new_scratch_path(spark)), drift_topic
    )
    return report.schemas.select(
        "service", "schema_name", "track", "status", "local_version"
    )


def announce_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a drift check and return the events committed to the drift topic."""
    dataset = Dataset(spark, data_dir)
    drift_topic = create_store(dataset).topic(drift.DRIFT_TOPIC)
    check_document_drift(
        *_load_documents(dataset), Folder(spark, new_scratch_path(spark)), drift_topic
    )
    payload_fields = ("service", "schema", "track", "local_version")
    return drift_topic.read("envelope string").select(
        *(
            get_json_object("envelope", f"$.payload.{name}").alias(name)
            for name in payload_fields
        )
    )


def schema_drift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count synced, drifted, missing and unparseable schemas per service and track."""
    return drift.totals(
        drift.compare_with_registry(*_load_documents(Dataset(spark, data_dir))),
        "service",
        "track",
    )


def validate_against_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed feedback and health events against the registry's current schemas."""
    dataset = Dataset(spark, data_dir)
    _, registry_df = _load_documents(dataset)
    return registry.validate_events(dataset["landing_lines"], registry_df)


def validate_feedback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed feedback event and list the fields that violate its published schema."""
    validated_df = telemetry.validate_feedback(
        Dataset(spark, data_dir).landed("feedback")
    )
    return validated_df.select("line_id", is_valid().alias("is_valid"), "faults")


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each service's current and historical health from its component statuses."""
    return telemetry.service_health(Dataset(spark, data_dir).landed("health"))


def _load_documents(dataset: Dataset) -> list[DataFrame]:
    kinds = ("schema_local", "schema_registry")
    return [drift.get_latest_documents(dataset.landed(kind)) for kind in kinds]
