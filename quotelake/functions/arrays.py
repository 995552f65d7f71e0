"""Column expressions for arrays."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, from_json, get, length, lit, size, when


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding an expression node per element."""
    return from_json(lit(json.dumps(value)), schema)


def count_less_than(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array less than `value` by binary search; 0 for null input."""
    num_bits = length(F.bin(size(sorted_array)))
    strides = F.slice(
        nested_literal([1 << n for n in range(30, -1, -1)], "array<int>"),
        -num_bits,
        num_bits,
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
