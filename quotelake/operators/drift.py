"""Detect drift between services' local JSON schemas and the schema registry.

Documents are rows with `file_path` and `line_text`. Local schemas are stored at SERVICE/NAME.json
and registry schemas at TRACK/NAME.json. Folder-level metadata is stored in `_metadata.json`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    regexp_extract,
    struct,
    when,
)

from quotelake.functions.digests import object_digest
from quotelake.functions.json_values import (
    as_string,
    parse_json_object,
    deterministic_id,
)
from quotelake.operators.ordered import keep_last_per_group
from quotelake.operators.telemetry import DEFAULT_TRACK, envelope

DRIFT_TOPIC = "telemetry.schema_drift"

_DOCUMENT_PATH_PATTERN = r"\A([^/]+)/([^/]+)\.json\z"
_METADATA_NAME = "_metadata"


def get_latest_documents(lines_df: DataFrame) -> DataFrame:
    """Return the most recently ingested content for each file path."""
    return keep_last_per_group(
        lines_df.select("file_path", "line_id", "line_text"), ["file_path"], "line_id"
    )


def with_folder_and_schema_name(documents_df: DataFrame) -> DataFrame:
    """Filter to paths matching FOLDER/NAME.json and extract `folder` and `schema_name`."""
    path = col("file_path")
    return documents_df.filter(path.rlike(_DOCUMENT_PATH_PATTERN)).select(
        regexp_extract(path, _DOCUMENT_PATH_PATTERN, 1).alias("folder"),
        regexp_extract(path, _DOCUMENT_PATH_PATTERN, 2).alias("schema_name"),
        "line_text",
    )


def build_schema_snapshots(local_df: DataFrame) -> DataFrame:
    """Return each local schema with its track and digest. Unreadable files have a null digest."""
    schemas_df = with_folder_and_schema_name(local_df).filter(
        col("schema_name") != _METADATA_NAME
    )
    return (
        schemas_df.withColumn("digest", object_digest(col("line_text")))
        .join(_parse_folder_metadata(local_df), "folder", "left")
        .select(
            col("folder").alias("service"),
            "schema_name",
            coalesce("track", lit(DEFAULT_TRACK)).alias("track"),
            "digest",
            col("version").alias("local_version"),
            "fetched_at",
        )
    )


def compare_with_registry(local_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Join local schema snapshots to the registry's digest and version, and add a sync `status`."""
    published_df = (
        registry_df.withColumn(
            "folder", regexp_extract("file_path", _DOCUMENT_PATH_PATTERN, 1)
        )
        .withColumn("registry_digest", object_digest(col("line_text")))
        .join(_parse_folder_metadata(registry_df), "folder", "left")
        .selectExpr("file_path", "registry_digest", "version AS registry_version")
    )
    digest = col("digest")
    registry_digest = col("registry_digest")
    status = (
        when(digest.isNull(), "unreadable")
        .when(registry_digest.isNull(), "missing_in_registry")
        .when(digest == registry_digest, "synced")
        .otherwise("drift")
    )
    return (
        build_schema_snapshots(local_df)
        .withColumn("file_path", format_string("%s/%s.json", "track", "schema_name"))
        .join(published_df, "file_path", "left")
        .withColumn("status", status)
        .drop("file_path")
    )


def totals(comparison_df: DataFrame, *keys: str) -> DataFrame:
    """Count schemas by status, grouped by `keys` or overall. Only drift fails the check."""
    status_aliases = {
        "synced": "synced",
        "drift": "drifted",
        "missing_in_registry": "missing",
        "unreadable": "unreadable",
    }
    counts = [
        count_if(col("status") == status).alias(name)
        for status, name in status_aliases.items()
    ]
    return (
        comparison_df.groupBy(*keys)
        .agg(count("*").alias("total_schemas"), *counts)
        .withColumn("passed", col("drifted") == 0)
    )


def build_drift_messages(comparison_df: DataFrame, detected_at: datetime) -> DataFrame:
    """Build a message envelope with the local and registry digests for each drifted schema."""
    payload = struct(
        "service",
        col("schema_name").alias("schema"),
        "track",
        col("digest").alias("local_sha256"),
        "local_version",
        col("registry_digest").alias("registry_sha256"),
        "registry_version",
        lit(detected_at.timestamp()).alias("detected_at"),
    )
    message = envelope(
        event_id=deterministic_id(payload),
        key=col("schema_name"),
        sent_at=detected_at,
        schema_id=DRIFT_TOPIC,
        track=col("track"),
        headers={"event_type": lit(DRIFT_TOPIC), "source": col("service")},
        payload=payload,
    )
    drifted_df = comparison_df.filter(col("status") == "drift")
    return drifted_df.select(
        col("schema_name").alias("message_key"), message.alias("envelope")
    )


def _parse_folder_metadata(documents_df: DataFrame) -> DataFrame:
    field_names = ["track", "version", "fetched_at"]
    return (
        with_folder_and_schema_name(documents_df)
        .filter(col("schema_name") == _METADATA_NAME)
        .withColumn("metadata", parse_json_object(col("line_text"), field_names))
        .select(
            "folder",
            *(as_string(col(f"metadata.{name}")).alias(name) for name in field_names),
        )
    )
