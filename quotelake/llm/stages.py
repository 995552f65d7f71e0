"""Run a sequence of stages over a corpus, with checkpoints so that an interrupted run can resume.

Each stage attempt writes to its own Parquet directory. A small manifest, written last, points to
the successful attempt, so data is never moved, overwritten or read while partially written:

    quality_rules-<id>/part-....parquet
    quality_rules.json
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from quotelake.llm.queries import read_table
from quotelake.sources.folders import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_METADATA_KEY = "stage_remarks"

logger = logging.getLogger(__name__)


class StageManifest(NamedTuple):
    """Record of a completed stage: its input, output path, row count, duration and schema."""

    stage: str
    source: str
    path: str
    rows: int
    seconds: float
    schema: dict

    @property
    def remarks(self) -> dict:
        """The metadata that the stage attached to its output with `with_stage_metadata`."""
        return self.schema["fields"][0]["metadata"].get(_METADATA_KEY, {})

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(self.path)


def with_stage_metadata(df: DataFrame, **metadata: object) -> DataFrame:
    """Attach JSON metadata to a stage's output schema, which persists in its files and manifest."""
    return df.withMetadata(df.columns[0], {_METADATA_KEY: metadata})


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> list[StageManifest]:
    """Run the stages in order on `documents` in `data_dir`, writing each output to `work_dir`.

    Stages that already have a manifest are skipped. Raises `ValueError` if a manifest records a
    different input, including when `documents` files have been added, removed or rewritten. Changes
    to other tables or to a stage's code are not detected and require a new `work_dir`.
    """
    folder, manifests = Folder(spark, work_dir), []
    docs = read_table(spark, data_dir, "documents")
    source = f"{data_dir.rstrip('/')} (files {_fingerprint_input_files(docs)})"
    for name, stage in stages:
        if not folder.exists(f"{name}.json"):
            start_time = time.monotonic()
            path = f"{folder.path}/{name}-{uuid.uuid4().hex}"
            output_df = stage(spark, docs, data_dir)
            output_df.write.parquet(path)
            row_count = spark.read.schema(output_df.schema).parquet(path).count()
            seconds = round(time.monotonic() - start_time, 1)
            new_manifest = StageManifest(
                name, source, path, row_count, seconds, output_df.schema.jsonValue()
            )
            folder.add_text(f"{name}.json", json.dumps(new_manifest._asdict()))
        manifest = StageManifest(**json.loads(folder.read_text(f"{name}.json")))
        if manifest.source != source:
            raise ValueError(
                f"{work_dir} holds {name} of {manifest.source}, and not of {source}"
            )
        logger.info("%s left %d rows in %s", name, manifest.rows, manifest.path)
        manifests.append(manifest)
        docs, source = manifest.read(spark), manifest.path
    return manifests


def _fingerprint_input_files(df: DataFrame) -> str:
    """Hash the path, size and mtime of each non-empty input file without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    file_hashes_df = df.select(file_hash.alias("file")).distinct()
    return file_hashes_df.agg(F.hex(zeroifnull(bit_xor("file")))).first()[0]
