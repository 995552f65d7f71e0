"""Create DataFrames from in-memory records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampType,
)

from quotelake.functions.times import instant


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def from_records(
    spark: SparkSession,
    records: Iterable[object],
    schema: str,
    first_seq: int | None = None,
) -> DataFrame:
    """Create a DataFrame from dicts or objects. None records are skipped; missing fields are null.

    If `first_seq` is set, a `seq` column numbers the rows in input order, which writers use to pick
    the latest of rows with the same key. A number that does not fit its column type raises an error.
    """
    struct_type = StructType.fromDDL(schema)
    rows = [
        {
            field.name: _coerce_value(_get_field(record, field.name), field.dataType)
            for field in struct_type
        }
        for record in records
        if record is not None
    ]
    if first_seq is not None:
        struct_type = struct_type.add("seq", "long")
        rows = [{**row, "seq": seq} for seq, row in enumerate(rows, first_seq)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def _get_field(record: object, name: str) -> object:
    return (
        record.get(name) if isinstance(record, Mapping) else getattr(record, name, None)
    )


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, TimestampType) and isinstance(value, (str, datetime)):
        return instant(value)
    if isinstance(data_type, DecimalType) and value is not None:
        context = Context(prec=data_type.precision, rounding=ROUND_HALF_UP)
        try:
            return context.quantize(
                Decimal(str(value)), Decimal(10) ** -data_type.scale
            )
        except InvalidOperation:
            raise ValueError(
                f"{value!r} does not fit {data_type.simpleString()}"
            ) from None
    if (
        isinstance(data_type, IntegralType)
        and isinstance(value, (float, Decimal))
        and value % 1
    ):
        raise ValueError(f"{value!r} is not a whole number")
    return value
