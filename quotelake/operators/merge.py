"""Compute the changes needed to merge a batch into a table.

Each operator takes a batch and stored rows, which must include every row that shares a key with
the batch. It returns one row per key with its `ACTION`, the `FILE` and `ROW` it replaces, if any,
and its `UPDATE_COUNT`. Only rows matching `needs_write` are written, so a replay modifies no files.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from quotelake.catalog import NUMBERED_BY, TableSpec
from quotelake.functions.json_values import same_json
from quotelake.operators.ordered import block_index
from quotelake.sources.table import FILE, ROW

UPDATE_COUNT = "_updates"
STALE = "stale"
ACTION = "action"
INSERT = "insert"
UPDATE = "update"
# A later delivery repeats the stored values. Nothing changes, but earlier deliveries become stale.
CONFIRM = "confirm"
# Like CONFIRM, but the later delivery formats its JSON differently, and that formatting is stored.
REFORMAT = "respell"
KEEP = "keep"


def compute_upsert_changes(
    stored: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    now: datetime,
    *,
    only_changed: bool = False,
    only_newer: bool = False,
    spared: Collection[str] = (),
) -> DataFrame:
    """Insert new keys and overwrite all values of existing ones. `incoming` must be unique by key.

    With `only_changed`, a row whose values are unchanged keeps its `updated_at`. With `only_newer`,
    a row is ignored unless its `seq` is greater than the stored one, so the result does not depend
    on batch arrival order; across different feeds, the last write wins. Existing keys keep their
    stored values in the `spared` columns. No-op rows are dropped, except those matching
    `is_confirmation`.
    """
    joined = _join_stored(incoming, stored, spec, "left")
    action = when(col("stored").isNull(), INSERT)
    if only_newer:
        is_stale = col("seq") <= col("stored.seq")
        if NUMBERED_BY in spec.bookkeeping:
            incoming_feed = (
                NUMBERED_BY.name if NUMBERED_BY.name in incoming.columns else "NULL"
            )
            is_stale &= expr(f"{incoming_feed} <=> stored.{NUMBERED_BY.name}")
        action = action.when(is_stale, KEEP)
    if only_changed and "seq" in incoming.columns:
        is_newer = coalesce(col("seq") > col("stored.seq"), isnotnull("seq"))
        action = action.when(
            is_newer & _values_equal("stored", spec, only_newer), CONFIRM
        )
    if only_changed:
        action = action.when(
            _values_equal("stored", spec), REFORMAT if only_newer else KEEP
        )
    is_new = col(ACTION) == INSERT
    is_reformat = col(ACTION) == REFORMAT
    update_increment = (col(ACTION) == UPDATE).cast("int")
    return (
        joined.withColumn(ACTION, action.otherwise(UPDATE))
        .filter(col(ACTION) != KEEP)
        .withColumns(
            {
                "created_at": coalesce("stored.created_at", lit(now)),
                "updated_at": when(is_reformat, col("stored.updated_at")).otherwise(
                    now
                ),
                "update_count": zeroifnull("stored.update_count") + update_increment,
                UPDATE_COUNT: update_increment,
                FILE: col(f"stored.{FILE}"),
                ROW: col(f"stored.{ROW}"),
                **{
                    c: when(is_new, col(c)).otherwise(col(f"stored.{c}"))
                    for c in spared
                },
            }
        )
        .drop("stored")
    )


def is_confirmation() -> Column:
    """Return whether a row repeats the stored values with a greater `seq`."""
    return col(ACTION) == CONFIRM


def needs_write() -> Column:
    """Return whether a row must be written."""
    return col(ACTION).isin(INSERT, UPDATE, REFORMAT)


def filter_newer_rows(
    incoming: DataFrame, confirmed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Keep incoming rows whose `seq` is greater than every confirmed `seq` for their key."""
    keys_match = " AND ".join(
        f"incoming.{name} = confirmed.{name}" for name in spec.key
    )
    is_stale = expr(f"{keys_match} AND incoming.seq <= confirmed.seq")
    return incoming.alias("incoming").join(
        confirmed.alias("confirmed"), is_stale, "anti"
    )


class SequencedUpserts:
    """Compute the result of upserting deliveries one at a time in `seq` order.

    Each delivery is compared with the previous one for its key, and the first with the stored row.
    The `cuts` boundaries split each key's deliveries into blocks. Rows are compared within each
    block, then across blocks using one summary row per block, so this scales to heavily skewed keys.

    For an existing key, deliveries up to `last_seq` were already processed and have no effect.
    """

    def __init__(
        self,
        stored: DataFrame,
        deliveries: DataFrame,
        spec: TableSpec,
        last_seq: int | None,
        cuts: Sequence[int],
    ):
        self._spec = spec
        row = f"struct({', '.join(name for name in deliveries.columns if name not in spec.key)})"
        unchanged = _values_equal("before", spec)

        def version_sql(prefix: str = "") -> str:
            names = ("seq", *(field.name for field in spec.value_fields))
            return f"struct({', '.join(prefix + name for name in names)})"

        block = block_index(sorted({*cuts, last_seq} - {None}), col("seq"))
        block_window = Window.partitionBy(*spec.key, "block").orderBy("seq")
        self._compared = (
            deliveries.withColumn("block", block)
            .withColumn("before", expr(f"lag({version_sql()})").over(block_window))
            .withColumn("differs", (col("before.seq") < col("seq")) & ~unchanged)
        )
        block_summaries = self._compared.groupBy(*spec.key, "block").agg(
            expr(f"min_by({row}, seq) AS opening"),
            expr(f"max_by({row}, if(differs, seq, NULL)) AS last_change"),
            expr("count_if(differs) AS n_changes"),
            expr("max(seq) AS last_seq"),
        )

        # Compare a new block's first values with the preceding values, and an already processed
        # block's last values with the stored row.
        is_old = col("stored").isNotNull() & (col("last_seq") <= last_seq).eqNullSafe(
            True
        )
        last_row = "coalesce(last_change, opening)"
        key_window = Window.partitionBy(*spec.key).orderBy("block")
        previous = coalesce(
            expr(f"lag(if(is_old, NULL, {version_sql(f'{last_row}.')}))").over(
                key_window
            ),
            expr(f"if(stored IS NULL, NULL, {version_sql('stored.')})"),
        )
        action = when(isnull("before"), INSERT).when(unchanged, KEEP).otherwise(UPDATE)
        self._blocks = (
            _join_stored(block_summaries, stored, spec, "left")
            .withColumn("is_old", is_old)
            .withColumns(
                {"before": previous, "own": expr(f"if(is_old, {last_row}, opening)")}
            )
            .select("*", "own.*")
            .withColumn(ACTION, action)
        )

    def effective(self) -> DataFrame:
        """Return `seq`, the table columns and `ACTION` of each delivery that inserts or updates."""
        spec = self._spec
        new_blocks = self._blocks.filter("NOT is_old")
        updates = self._compared.filter("differs").join(
            new_blocks, [*spec.key, "block"], "semi"
        )
        changes = new_blocks.filter(needs_write()), updates.withColumn(
            ACTION, lit(UPDATE)
        )
        return reduce(
            DataFrame.union, (df.select("seq", *spec.columns, ACTION) for df in changes)
        )

    def outcomes(self) -> DataFrame:
        """Return each key's last effective delivery, with the key's maximum `seq`.

        Timestamps are taken from `received_at`. `STALE` holds the key's last already processed
        delivery, but only if it conflicts with the stored row, so replaying a key's full history
        is not an error.
        """
        effective = f"if(is_old, NULL, coalesce(last_change, if({ACTION} = '{KEEP}', NULL, own)))"
        is_update = f"{ACTION} = '{UPDATE}'"
        per_key = self._blocks.groupBy(*self._spec.key).agg(
            expr(
                f"max_by({effective}, if({effective} IS NULL, NULL, block)) AS effective"
            ),
            expr(
                f"max_by(if({is_update}, own, NULL), if(is_old, block, NULL)) AS {STALE}"
            ),
            expr(f"sum(if(is_old, 0, n_changes + int({is_update}))) AS {UPDATE_COUNT}"),
            expr(
                "min_by(coalesce(stored.created_at, received_at), block) AS created_at"
            ),
            expr("max(last_seq) AS last_seq"),
            expr("max(if(is_old, last_seq, NULL)) AS last_old_seq"),
            expr("first(zeroifnull(stored.update_count)) AS earlier_updates"),
            expr(f"first(stored.{FILE}) AS {FILE}"),
            expr(f"first(stored.{ROW}) AS {ROW}"),
        )
        action = (
            when(col(FILE).isNull(), INSERT)
            .when(col("effective").isNotNull(), UPDATE)
            .when(col("last_seq") == col("last_old_seq"), KEEP)
            .otherwise(CONFIRM)
        )
        return (
            per_key.select(
                *self._spec.key,
                *("effective.*", "last_seq", "created_at", UPDATE_COUNT, FILE, ROW),
                action.alias(ACTION),
                expr("effective.received_at AS updated_at"),
                expr(f"earlier_updates + {UPDATE_COUNT} AS update_count"),
                col(STALE).withField("seq", col("last_old_seq")).alias(STALE),
            )
            .selectExpr("* EXCEPT (seq, last_seq)", "last_seq AS seq")
            .filter(f"{ACTION} != '{KEEP}' OR {STALE} IS NOT NULL")
        )


def merge_partial_aggregates(
    stored: DataFrame,
    partials: DataFrame,
    spec: TableSpec,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge a batch's partial aggregates with the stored aggregates."""
    return (
        stored.unionByName(partials, allowMissingColumns=True)
        .groupBy(*spec.key)
        .agg(
            *aggregates,
            F.max(FILE).alias(FILE),
            max_by(ROW, FILE).alias(ROW),
            count(FILE).alias(UPDATE_COUNT),
            bool_or(col(FILE).isNull()).alias("in_batch"),
        )
        .filter("in_batch")
        .withColumn(ACTION, when(col(FILE).isNull(), INSERT).otherwise(UPDATE))
    )


def action_at(write_time: datetime) -> Column:
    """Infer from a stored row's timestamps which action the write at `write_time` applied."""
    return (
        when(col("created_at") == write_time, INSERT)
        .when(col("updated_at") == write_time, UPDATE)
        .otherwise(KEEP)
        .alias(ACTION)
    )


def _join_stored(
    df: DataFrame, stored: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    nested = stored.selectExpr(
        *spec.key, f"struct(* EXCEPT ({', '.join(spec.key)})) AS stored"
    )
    return df.join(nested, list(spec.key), how)


@cache
def _values_equal(
    other: str, spec: TableSpec, as_spelled: bool = False, own: str = ""
) -> Column:
    """Return whether a row's values equal those in the struct `other` (null- and NaN-safe)."""
    conditions = []
    for field in spec.value_fields:
        equals = same_json if field.holds_json and not as_spelled else equal_null
        conditions.append(equals(col(own + field.name), col(f"{other}.{field.name}")))
    return reduce(and_, conditions)
