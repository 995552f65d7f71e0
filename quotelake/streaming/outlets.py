"""Deliver rows to an external system (an outlet) using two-phase commit.

Each task stages its rows in the outlet in bounded chunks, under a unique attempt id. Once all tasks
have succeeded, their attempts are committed atomically under the delivery id. Data staged by a
failed, lost or duplicate task is never committed, and neither is a delivery that Spark replays
after a restart. An outlet therefore publishes every row exactly once.
"""

from __future__ import annotations

import base64
import itertools
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelake.functions import retries
from quotelake.functions.retries import RetryPolicy
from quotelake.session import register_data_source
from quotelake.sources.folders import Folder
from quotelake.sources.rows import empty_dataframe
from quotelake.sources.store import Store
from quotelake.streaming.row_source import WorkerFolder
from quotelake.streaming.runner import Batching

ChunkWriter = Callable[[pa.Table], None]

_DEFAULT_BATCHING = Batching(max_rows=1000)

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(retries)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DeliveryError(RuntimeError):
    """An outlet failed to write a chunk, and the error is non-retryable or retries are exhausted."""


class Outlet(Protocol):
    """An external system that can stage rows before committing, like a prepared transaction.

    Implementations must be picklable, and each method may run in a different process.
    """

    def stage(self, attempt_id: str) -> AbstractContextManager[ChunkWriter]:
        """Open a chunk writer on an executor. The chunks are durable once the context exits."""

    def commit(self, delivery_id: str, attempt_ids: Sequence[str]) -> None:
        """Publish the data staged by `attempt_ids`, unless `delivery_id` is already committed."""

    def abort(self, delivery_id: str, attempt_ids: Sequence[str]) -> None:
        """Discard the data staged by any of `attempt_ids` that have not been committed."""


class ParquetOutlet:
    """An outlet that writes one Parquet file per task and one row group per chunk.

    Data files are written once, under `files/`. A delivery is committed by writing a manifest of
    its files under `commits/`.
    """

    def __init__(self, folder: Folder):
        self.path = folder.path
        self._files = WorkerFolder(f"{folder.uri()}/files")
        self._commits = WorkerFolder(f"{folder.uri()}/commits")

    @contextmanager
    def stage(self, attempt_id: str) -> Iterator[ChunkWriter]:
        fs, writers = self._files.files, []

        def write_chunk(chunk: pa.Table) -> None:
            if not writers:
                fs.create_dir(self._files.root)
                writer = pq.ParquetWriter(
                    self._file(attempt_id), chunk.schema, filesystem=fs
                )
                writers.append(stack.enter_context(writer))
            writers[0].write_table(chunk)

        with ExitStack() as stack:
            yield write_chunk

    def commit(self, delivery_id: str, attempt_ids: Sequence[str]) -> None:
        if self._commits.load(f"{delivery_id}.json"):
            self.abort(delivery_id, attempt_ids)
        else:
            self._commits.save(f"{delivery_id}.json", {"attempts": attempt_ids})

    def abort(self, delivery_id: str, attempt_ids: Sequence[str]) -> None:
        committed_ids = self._commits.load(f"{delivery_id}.json", {"attempts": []})[
            "attempts"
        ]
        orphan_paths = [
            self._file(attempt_id)
            for attempt_id in set(attempt_ids).difference(committed_ids)
        ]
        for file_info in self._files.files.get_file_info(orphan_paths):
            if file_info.is_file:
                self._files.files.delete_file(file_info.path)

    def _file(self, attempt_id: str) -> str:
        return f"{self._files.root}/{attempt_id}.parquet"


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows committed by the `ParquetOutlet` at `path`."""
    manifests_df = Folder(spark, f"{path}/commits").read(
        "attempts array<string>", "json"
    )
    attempt_rows = manifests_df.select(explode("attempts")).collect()
    files = [f"{path}/files/{attempt_id}.parquet" for (attempt_id,) in attempt_rows]
    return (
        spark.read.schema(schema).parquet(*files)
        if files
        else empty_dataframe(spark, schema)
    )


def start_delivery(
    store: Store,
    name: str,
    stream: DataFrame,
    outlet: Outlet,
    batching: Batching = _DEFAULT_BATCHING,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Write each micro-batch as one delivery, in chunks of at most `batching.max_rows` rows.

    The query resumes from the checkpoint for `name`. A failure that `retry` cannot recover from
    aborts the delivery and stops the query, leaving the batch uncommitted.
    """
    checkpoint = Folder(store.spark, store.checkpoint(name))
    # Store the delivery id prefix in the checkpoint so that a fresh query gets new delivery ids.
    checkpoint.add_text("deliveries", uuid.uuid4().hex)
    max_rows = batching.max_rows or _DEFAULT_BATCHING.max_rows
    plan = _DeliveryPlan(
        outlet, retry, checkpoint.read_text("deliveries"), max_rows
    ).as_option()
    writer = stream.writeStream.format(
        register_data_source(store.spark, TwoPhaseCommitDataSource)
    )
    return writer.trigger(**batching.trigger).start(
        checkpointLocation=checkpoint.path, plan=plan
    )


def deliver_batches(
    df: DataFrame, delivery_name: str, outlet: Outlet, retry: RetryPolicy
) -> None:
    """Write `df` as a single delivery, with one chunk per `batch_no`, sorted by `line_id`."""
    sorted_df = df.repartition("batch_no").sortWithinPartitions("batch_no", "line_id")
    writer = sorted_df.write.format(
        register_data_source(df.sparkSession, TwoPhaseCommitDataSource)
    )
    writer.save(
        mode="append", plan=_DeliveryPlan(outlet, retry, delivery_name).as_option()
    )


class TwoPhaseCommitDataSource(DataSource):
    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _BatchWriter(**_DeliveryPlan.fields_in(self.options["plan"]))

    def streamWriter(
        self, schema: StructType, overwrite: bool
    ) -> DataSourceStreamArrowWriter:
        return _StreamWriter(**_DeliveryPlan.fields_in(self.options["plan"]))


@dataclass
class _TaskCommitMessage(WriterCommitMessage):
    attempt: str | None = None
    error: str | None = None


@dataclass
class _DeliveryPlan:
    """Shared write, commit and abort logic. Without `max_rows`, rows are chunked by `batch_no`."""

    outlet: Outlet
    retry: RetryPolicy
    name: str
    max_rows: int | None = None

    def as_option(self) -> str:
        return base64.b64encode(cloudpickle.dumps(vars(self))).decode()

    @staticmethod
    def fields_in(option: str) -> dict:
        return cloudpickle.loads(base64.b64decode(option))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        """Stage a task's rows, returning any write error in the commit message.

        Raising it would make Spark retry the task regardless of the retry policy.
        """
        message = _TaskCommitMessage()
        with ExitStack() as stack:
            for chunk_no, parts in itertools.groupby(
                self._numbered(batches), itemgetter(0)
            ):
                chunk = pa.Table.from_batches([part for _, part in parts])
                if not message.attempt:
                    message.attempt = uuid.uuid4().hex
                    write_chunk = stack.enter_context(
                        self.outlet.stage(message.attempt)
                    )
                try:
                    self.retry.run(lambda _: write_chunk(chunk))
                except Exception as error:
                    message.error = f"batch {chunk_no}: {type(error).__name__}: {error}"
                    break
        return message

    def commit(
        self, messages: list[_TaskCommitMessage | None], batch_id: int = 0
    ) -> None:
        if errors := [msg.error for msg in messages if msg and msg.error]:
            raise DeliveryError(
                f"{len(errors)} tasks could not deliver, such as {min(errors)}"
            )
        self.retry.run(
            lambda _: self.outlet.commit(*self._delivery(messages, batch_id))
        )

    def abort(
        self, messages: list[_TaskCommitMessage | None], batch_id: int = 0
    ) -> None:
        self.outlet.abort(*self._delivery(messages, batch_id))

    def _delivery(
        self, messages: list[_TaskCommitMessage | None], batch_id: int
    ) -> tuple[str, list[str]]:
        return f"{self.name}-{batch_id:010d}", [
            msg.attempt for msg in messages if msg and msg.attempt
        ]

    def _numbered(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        offset = 0
        for batch in batches:
            row_indices = offset + np.arange(len(batch))
            offset = offset + len(batch)
            chunk_nos = (
                row_indices // self.max_rows + 1
                if self.max_rows
                else batch["batch_no"].to_numpy()
            )
            runs = np.unique(chunk_nos, return_index=True, return_counts=True)
            for chunk_no, start, size in zip(*runs):
                yield chunk_no, batch.slice(start, size)


class _BatchWriter(_DeliveryPlan, DataSourceArrowWriter):
    pass


class _StreamWriter(_DeliveryPlan, DataSourceStreamArrowWriter):
    pass
