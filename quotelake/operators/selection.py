"""Optional filters shared by reads, exports and deletes on fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from quotelake.catalog import TableSpec
from quotelake.functions.times import Instant, in_range

# Sanitizes filter values for use in file names.
_FILE_NAME_TRANSLATION = str.maketrans({":": None, " ": None, "/": "_", "\\": "_"})


@dataclass(frozen=True)
class Selection:
    """Row filters for a table. A filter that is unset, or whose column is missing, is ignored.

    The time range is [start, end), and `symbol` is case-insensitive. `equal_to` adds equality
    filters on any other columns.
    """

    vendor: str | None = None
    symbol: str | None = None
    timeframe: str | None = None
    start: Instant | None = None
    end: Instant | None = None
    equal_to: Mapping[str, object] = field(default_factory=dict)

    def matches(self, spec: TableSpec) -> Column:
        filters = {
            "vendor": self.vendor,
            "symbol": self.symbol and self.symbol.upper(),
            "timeframe": self.timeframe,
        }
        active = [
            item
            for item in filters.items()
            if item[1] is not None and item[0] in spec.columns
        ]
        condition = in_range(spec.time_column, self.start, self.end)
        for column, value in (*active, *self.equal_to.items()):
            condition &= col(column) == lit(value)
        return condition

    def file_name(self, template: str, spec: TableSpec) -> str:
        """Format `template` with {table}, {vendor}, {symbol}, {timeframe}, {start} and {end}."""
        parts = {
            "vendor": "ALL",
            "symbol": "ALL",
            "timeframe": "ALL",
            "start": "MIN",
            "end": "MAX",
        }
        for name in parts:
            if value := getattr(self, name):
                text = value.isoformat() if isinstance(value, datetime) else value
                parts[name] = text.translate(_FILE_NAME_TRANSLATION)
        return template.format(table=spec.name, **parts)
