"""A Parquet streaming source that limits the number of rows per micro-batch.

Spark's file source can only read whole files. Here an offset is a file index and a row index, so a
batch may end, and a restarted stream resume, in the middle of a file. Batches are planned from
Parquet footers alone; the executors read the rows, with one task per row group.

Files are processed in discovery order, and by path within a single listing. That order and the end
offset of the last batch are persisted in a directory alongside the stream's checkpoint.
"""

from __future__ import annotations

import json
import math
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.session import register_data_source
from quotelake.sources.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_bounded_stream(
    input_dir: Folder,
    schema: str | StructType,
    state_dir: Folder,
    max_rows: int,
    max_bytes: int | None,
) -> DataFrame:
    """Read the Parquet files under `input_dir` as a stream of size-limited batches.

    A batch ends before the row group that would exceed `max_rows` or `max_bytes`, so each row group
    is read once. Only a row group larger than `max_rows` is split, and every batch that reads part
    of it decodes it from the start. Files must be written atomically and never modified.
    """
    if max_rows < 1:
        raise ValueError("a batch has room for at least one row")
    # Register a separate source per stream: Spark mutates the registration without locking, so
    # streams that start concurrently must not share one.
    name = f"BoundedParquet_{uuid.uuid5(uuid.NAMESPACE_URL, state_dir.uri()).hex}"
    source = register_data_source(
        input_dir.spark, type(name, (BoundedParquetDataSource,), {})
    )
    reader = input_dir.spark.readStream.format(source).schema(schema)
    limits = {"max_rows": max_rows, "max_bytes": max_bytes or math.inf}
    return reader.load(inbox=input_dir.uri(), state=state_dir.uri(), **limits)


class BoundedParquetDataSource(DataSource):
    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        input_dir, state_dir = (
            WorkerFolder(self.options[name]) for name in ("inbox", "state")
        )
        limits = int(self.options["max_rows"]), float(self.options["max_bytes"])
        return BoundedStreamReader(
            input_dir, state_dir, to_arrow_schema(schema), *limits
        )


class WorkerFolder:
    """A directory accessed through PyArrow file systems, since Python workers have no JVM."""

    def __init__(self, uri: str):
        self.files, root = FileSystem.from_uri(uri)
        self.root = root.rstrip("/")

    def names(self) -> list[str]:
        """Recursively list sorted relative file paths, skipping hidden ones as Spark does."""
        file_infos = self.files.get_file_info(
            FileSelector(self.root, True, recursive=True)
        )
        paths = (
            info.path.removeprefix(self.root) for info in file_infos if info.is_file
        )
        return sorted(
            path[1:] for path in paths if "/_" not in path and "/." not in path
        )

    def load(self, name: str, default: object = None):
        if not self.files.get_file_info(f"{self.root}/{name}").is_file:
            return default
        with self.files.open_input_stream(f"{self.root}/{name}") as stream:
            return json.loads(stream.readall())

    def save(self, name: str, value: object) -> None:
        """Atomically create or replace a JSON file."""
        self.files.create_dir(self.root)
        temp_path = f"{self.root}/_pending-{uuid.uuid4().hex}"
        with self.files.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(value).encode())
        self.files.move(temp_path, f"{self.root}/{name}")

    def parquet(self, name: str) -> pq.ParquetFile:
        path = f"{self.root}/{name}"
        return pq.ParquetFile(
            path, filesystem=self.files, coerce_int96_timestamp_unit="us"
        )


@dataclass
class RowGroupSlice(InputPartition):
    """An input partition covering rows `start` (inclusive) to `end` (exclusive) of a row group."""

    name: str
    group: int
    start: int
    end: int


@dataclass
class BoundedStreamReader(DataSourceStreamReader):
    """A stream reader with row-level offsets.

    An offset holds the indexes of the next `file` and `row` to read, and the path of the last fully
    read file in `finished`.
    """

    inbox: WorkerFolder
    state: WorkerFolder
    schema: pa.Schema
    max_rows: int
    max_bytes: float

    def initialOffset(self) -> dict:
        return self._offset(0, 0)

    def latestOffset(self) -> dict:
        """Return the end offset of the next batch.

        Spark does not pass in the start offset, so `partitions` persists it. Spark writes a batch
        to its offset log before requesting its partitions, and requests them again on replay. The
        persisted offset is therefore never ahead of the log, nor behind it when this is called.
        """
        start_offset = self.state.load("_planned.json", self.initialOffset())
        file_idx = start_offset["file"]
        row_idx = start_offset["row"]
        batch_rows = 0
        batch_bytes = 0
        while file_idx < len(self._found) or self._find_files():
            for group_start, group_end, group_bytes in self._row_groups(file_idx):
                if group_end <= row_idx:
                    continue
                exceeds_max_rows = batch_rows + group_end - row_idx > self.max_rows
                if exceeds_max_rows and group_end - group_start > self.max_rows:
                    return self._offset(file_idx, row_idx + self.max_rows - batch_rows)
                if exceeds_max_rows or (
                    batch_rows and batch_bytes + group_bytes > self.max_bytes
                ):
                    return self._offset(file_idx, row_idx)
                row_idx, batch_rows, batch_bytes = (
                    group_end,
                    batch_rows + group_end - row_idx,
                    batch_bytes + group_bytes,
                )
            file_idx, row_idx = file_idx + 1, 0
        return self._offset(file_idx, row_idx)

    def partitions(self, start: dict, end: dict) -> list[RowGroupSlice]:
        self.state.save("_planned.json", end)
        slices = []
        for file_idx in range(start["file"], end["file"] + bool(end["row"])):
            start_row = start["row"] if file_idx == start["file"] else 0
            end_row = end["row"] if file_idx == end["file"] else math.inf
            for group_idx, (group_start, group_end, _) in enumerate(
                self._row_groups(file_idx)
            ):
                if rows := range(
                    max(start_row, group_start) - group_start,
                    min(end_row, group_end) - group_start,
                ):
                    slices.append(
                        RowGroupSlice(
                            self._found[file_idx], group_idx, rows.start, rows.stop
                        )
                    )
        return slices

    def read(self, partition: RowGroupSlice) -> Iterator[pa.RecordBatch]:
        """Read a partition, filling missing columns with nulls and raising if a cast fails."""
        with self.inbox.parquet(partition.name) as parquet_file:
            file_columns = [
                name
                for name in self.schema.names
                if name in parquet_file.schema_arrow.names
            ]
            rows_read = 0
            for batch in parquet_file.iter_batches(
                row_groups=[partition.group], columns=file_columns
            ):
                if sliced := batch[
                    max(partition.start - rows_read, 0) : partition.end - rows_read
                ]:
                    nulls = pa.nulls(len(sliced))
                    columns = [
                        sliced[col] if col in file_columns else nulls
                        for col in self.schema.names
                    ]
                    yield pa.record_batch(columns, self.schema.names).cast(self.schema)
                if (rows_read := rows_read + len(batch)) >= partition.end:
                    return

    @cached_property
    def _found(self) -> list[str]:
        return [
            name
            for manifest in self.state.names()
            for name in self.state.load(manifest)
        ]

    def _find_files(self) -> bool:
        if new_files := sorted(set(self.inbox.names()).difference(self._found)):
            self.state.save(f"{len(self._found):012d}.json", new_files)
            self._found.extend(new_files)
        return bool(new_files)

    def _row_groups(self, file_idx: int) -> Iterator[tuple[int, int, int]]:
        """Yield the start row, exclusive end row and byte size of each row group in a file."""
        with self.inbox.parquet(self._found[file_idx]) as parquet_file:
            footer, start_row = parquet_file.metadata, 0
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            yield start_row, start_row + row_group.num_rows, row_group.total_byte_size
            start_row += row_group.num_rows

    def _offset(self, file_idx: int, row_idx: int) -> dict:
        return {
            "file": file_idx,
            "row": row_idx,
            "finished": self._found[file_idx - 1] if file_idx else "",
        }
