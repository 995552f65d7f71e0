"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_finite(col_name: str) -> Column:
    """Exclude NaN and infinity using two comparisons that can be pushed down (NaN sorts last)."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def utilization(size: Column, capacity: Column) -> Column:
    """Return the fraction of queue capacity in use, or 0 if the queue has no capacity."""
    return when(capacity > 0, size / capacity).otherwise(0.0)
