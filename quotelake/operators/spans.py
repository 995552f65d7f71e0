"""Derive range predicates from a batch so that scans can skip data using Parquet statistics."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from quotelake.functions.times import shift_timestamp

# Above this limit, adjacent ranges are merged. The predicate stays short but skips less data.
_MAX_RANGES = 8


class ChunkRanges:
    """The min and max of `column` for each chunk present in `df`.

    `chunks` holds the chunk identifiers, and `coarser_chunks` holds one set of identifiers per
    expression in `coarser_exprs`. The range of `tag`, a non-null number, is computed in the same
    pass.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        chunk_expr: Column,
        *coarser_exprs: Column,
        tag: Column | int = 0,
    ):
        # Collect timestamps as epoch microseconds to avoid time zone, calendar and year limits.
        self._is_time = dict(df.dtypes)[column] == "timestamp"
        value = unix_micros(column) if self._is_time else col(column)
        aliases = [f"chunk_{index}" for index in range(1 + len(coarser_exprs))]
        grouped = df.groupBy(
            *(
                expr.alias(name)
                for name, expr in zip(aliases, (chunk_expr, *coarser_exprs))
            )
        )
        self._tag = lit(tag)
        stats = grouped.agg(
            F.min(self._tag), F.max(self._tag), F.min(value), F.max(value)
        )
        rows = stats.withColumns(
            {name: col(name).cast("string") for name in aliases}
        ).collect()
        self.chunks, *self.coarser_chunks = (
            {row[name] for row in rows} for name in aliases
        )
        self._ranges = sorted(row[-2:] for row in rows)
        self._tags = [bound for row in rows for bound in row[-4:-2]]

    def cover_tags(self) -> Column:
        """Return a predicate matching all rows with one of the batch's tags, and possibly more."""
        return self._tag.between(min(self._tags, default=0), max(self._tags, default=0))

    def cover(self, column: str, longer_by: timedelta | None = None) -> Column:
        """Return a predicate matching `column` in any of the inclusive ranges, and possibly more."""
        stride = len(self._ranges) // _MAX_RANGES + 1
        conditions = []
        for offset in range(0, len(self._ranges), stride):
            range_group = self._ranges[offset : offset + stride]
            lower = self._literal(range_group[0][0])
            upper = self._literal(range_group[-1][1])
            end = shift_timestamp(upper, longer_by) if longer_by else upper
            conditions.append(col(column).between(lower, end))
        return reduce(or_, conditions, lit(False))

    def _literal(self, value: object) -> Column:
        return timestamp_micros(lit(value)) if self._is_time else lit(value)
