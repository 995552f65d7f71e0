"""The store: a root directory for all tables, quarantines, dead letters and streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.catalog import PENDING_RECORDS, QUARANTINE, TABLES, TableSpec
from quotelake.functions.times import Instant
from quotelake.session import configure_session
from quotelake.sources.event_log import EventLog
from quotelake.sources.folders import Folder
from quotelake.sources.table import Table


class Store:
    """A store located at `root`, which must be accessible from all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    def _open(self, subdir: str, spec: TableSpec) -> Table:
        if subdir not in self._tables:
            self._tables.setdefault(
                subdir, Table(self.spark, f"{self.root}/{subdir}", spec)
            )
        return self._tables[subdir]

    def table(self, spec: TableSpec) -> Table:
        return self._open(f"tables/{spec.name}", spec)

    def quarantine(self, spec: TableSpec) -> Table:
        """Return the table of records that batch jobs rejected for `spec`, with the failed rules."""
        return self._open(f"quarantine/{spec.name}", QUARANTINE)

    def buffer(self, name: str) -> Table:
        """Return the table of records that stream `name` has received but not yet delivered."""
        return self._open(f"buffers/{name}", PENDING_RECORDS)

    def read(
        self, spec: TableSpec, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to the time range [start, end)."""
        return self.table(spec).read(start, end)

    def obsolete_files(self) -> list[str]:
        """Return paths no longer referenced by any table or quarantine; see `Table.obsolete_files`."""
        tables = [*map(self.table, TABLES), *map(self.quarantine, TABLES)]
        return [path for table in tables for path in table.obsolete_files()]

    def dead_letters(self, name: str) -> EventLog:
        """Return the NDJSON log of records that a stream or buffer failed to write to table `name`."""
        return EventLog(self.spark, f"{self.root}/dead_letters/{name}")

    def topic(self, name: str) -> EventLog:
        """Return an append-only event log that downstream consumers can read as a file stream."""
        return EventLog(self.spark, f"{self.root}/topics/{name}")

    def write_log(self) -> Folder:
        """Return the write log, which has one entry per batch write attempt."""
        return Folder(self.spark, f"{self.root}/write_log")

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"
