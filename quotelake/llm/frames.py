"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, struct, when, xxhash64

from quotelake.session import with_column_once

MAX_HOT_KEYS = 4096
MAX_BROADCAST_ROWS = 3_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_barrier_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind an optimizer barrier, so Catalyst cannot inline it in a lambda or filter.

    Unlike a value bound inside a lambda, the column is evaluated with code generation.
    """
    return with_column_once(df.withColumn(name, value), name, col(name))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough to broadcast, which avoids shuffling document text.

    Assumes that `table` is materialized and has only a few numeric columns.
    """
    return table.count() <= MAX_BROADCAST_ROWS


def skew_safe_left_join(
    df: DataFrame, table: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Left-join `df` to `table` without sending all rows of a hot key to a single task.

    `table` has one narrow row per key, with that key's row count in `n_rows`. It is read twice, so
    it should be materialized. Entries for the `MAX_HOT_KEYS` most frequent keys are broadcast, and
    their rows are salted by `salt_column` to distribute them across the shuffle. Every other key
    accounts for less than 1 / `MAX_HOT_KEYS` of the rows and is matched in the shuffle join.
    """
    value_columns = [
        column for column in table.columns if column not in (key, "n_rows")
    ]
    entry = struct(*value_columns)
    hot_lookup = (
        table.orderBy(desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, entry.alias("_hot"))
    )
    shuffle_lookup = table.select(
        key, xxhash64(key).alias("_salt"), entry.alias("_rest")
    )
    salt = when(col("_hot").isNull(), xxhash64(key)).otherwise(xxhash64(salt_column))
    return (
        df.join(broadcast(hot_lookup), key, "left")
        .withColumn("_salt", salt)
        .join(shuffle_lookup, [key, "_salt"], "left")
        .select(
            *df.columns,
            *(coalesce("_hot", "_rest")[name].alias(name) for name in value_columns),
        )
    )
