"""Append-only directories whose batches are committed through Spark's file sink metadata log.

Tasks write directly to the final file names, then one small entry in `_spark_metadata` lists the
files from successful tasks. Spark's batch and streaming readers follow that log, so data files are
never renamed, and orphan files from aborted jobs or retried tasks are never read.

    _batch=<name>/part-....parquet
    _spark_metadata/17

`writeStream` supports only one file sink per query, while a job fans each batch out to tables,
topics and dead letters. Batches are therefore passed to the sink directly. A log supports only one
writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotelake.session import set_active_session
from quotelake.sources.folders import Folder
from quotelake.sources.rows import empty_dataframe
from quotelake.sources.table import ConcurrentWriteError

_BATCH_COLUMN = "_batch"
_COMMIT_LOG_DIR = "_spark_metadata"
_FORMATS = {"parquet": "parquet.ParquetFileFormat", "text": "text.TextFileFormat"}


class EventLog(Folder):
    """A directory of named batches with atomic, idempotent appends."""

    def append(
        self, batch_name: str, df: DataFrame, file_format: str = "parquet"
    ) -> bool:
        """Append `df` as batch `batch_name`. Return False if that batch is already committed."""
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(f"{batch_name!r} cannot name a batch")
        partition_exists = self.exists(f"{_BATCH_COLUMN}={batch_name}")
        if (
            partition_exists
            and not self.read_batch(
                batch_name, df.schema.toDDL(), file_format
            ).isEmpty()
        ):
            return False

        def new_jvm_object(class_name: str, *args: object):
            return getattr(jvm, f"org.apache.spark.sql.execution.{class_name}")(*args)

        jvm = self.spark._jvm
        session = set_active_session(df.sparkSession)._jsparkSession
        log_path = f"{self.path}/{_COMMIT_LOG_DIR}"
        no_expiry = jvm.scala.Option.empty()
        commit_log = new_jvm_object(
            "streaming.sinks.FileStreamSinkLog", 1, session, log_path, no_expiry
        )
        batch_id = (
            latest_id.get() + 1
            if (latest_id := commit_log.getLatestBatchId()).isDefined()
            else 0
        )
        jvm_format = new_jvm_object(f"datasources.{_FORMATS[file_format]}")
        partition_cols = jvm.PythonUtils.toSeq([_BATCH_COLUMN])
        options = jvm.PythonUtils.toScalaMap({})
        sink = new_jvm_object(
            "streaming.sinks.FileStreamSink",
            session,
            self.path,
            jvm_format,
            partition_cols,
            options,
        )
        sink.addBatch(batch_id, df.withColumn(_BATCH_COLUMN, lit(batch_name))._jdf)
        # The sink silently skips an already committed batch ID, so verify that this commit is ours.
        log_entry = commit_log.get(batch_id).get()
        if not (
            log_entry
            and f"/{_BATCH_COLUMN}={batch_name}/" in log_entry[-1].path()
            or df.isEmpty()
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed meanwhile; retry the write"
            )
        return True

    def read(self, schema: str, file_format: str = "parquet") -> DataFrame:
        """Read all committed batches. Return an empty DataFrame if the directory is missing."""
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return self.scan(lambda path: reader.load(path, file_format))

    def read_batch(
        self, batch_name: str, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        df = self.spark.read.load(
            self.path, file_format, f"{schema}, {_BATCH_COLUMN} string"
        )
        return df.filter(col(_BATCH_COLUMN) == batch_name).drop(_BATCH_COLUMN)

    def scan(self, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        """Read the directory with `read_fn`, including files added manually outside the log."""
        untracked_glob = "[!_.]*"
        has_log_and_untracked = self.exists(_COMMIT_LOG_DIR) and self.last_name(
            untracked_glob
        )
        paths = (
            [self.path, f"{self.path}/{untracked_glob}"]
            if has_log_and_untracked
            else [self.path]
        )
        return reduce(DataFrame.union, map(read_fn, paths))
