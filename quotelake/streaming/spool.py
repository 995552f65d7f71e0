"""A staging directory that buffers stream input until it is consumed in row-limited batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import cached
from quotelake.sources.folders import Folder

# Each row group is read by one task, so a large batch needs many row groups for parallelism.
_MAX_GROUP_ROWS = 100_000


class Spool(Folder):
    """Stages each input batch as a subdirectory of Parquet files whose names follow row order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._last_files: dict[str, str] = {}

    def add_arrival(
        self, name: str, df: DataFrame, order: Sequence[str], max_rows: int
    ) -> None:
        """Write `df` in row groups of at most `max_rows` rows, unless `name` already exists."""
        rows_per_group = min(max_rows, _MAX_GROUP_ROWS)

        def write_parquet(path: str) -> None:
            # Cache so that the sort's range-partition sampling does not read the source twice.
            with cached(df):
                writer = (df.orderBy(*order) if order else df).write
                writer.option("parquet.block.row.count.limit", rows_per_group).parquet(
                    path
                )

        if self.add(name, write_parquet):
            self._last_files[name] = f"{name}/{self.last_name(f'{name}/part-*')}"

    def remove_own_arrivals(self, last_consumed_file: str) -> None:
        """Delete the batches added by this instance that end at or before `last_consumed_file`.

        The latest batch's directory is emptied but kept, since Spark may still replay that batch.
        """
        if last_consumed_file.partition("/")[0] not in self._last_files:
            return
        for name, last_file in list(self._last_files.items()):
            if last_file <= last_consumed_file:
                del self._last_files[name]
                delete_glob = self._entry(name if self._last_files else f"{name}/*")
                for file_status in self._fs.globStatus(delete_glob):
                    self._fs.delete(file_status.getPath(), True)
