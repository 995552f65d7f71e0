"""Split a validated batch into valid and rejected rows, and quarantine the rejects."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    isnotnull,
    lit,
    struct,
)

from quotelake.catalog import TableSpec
from quotelake.functions.json_values import deterministic_id
from quotelake.functions.times import instant
from quotelake.jobs.writes import WriteReport, append_rows
from quotelake.operators.ordered import with_preceding_aggregates
from quotelake.operators.validation import is_valid
from quotelake.session import checkpoint_with_metrics
from quotelake.sources.store import Store

_LINEAGE_COLUMNS = ("session_tenant", "file_path", "line_id", "item", "line_text")
# A file may repeat a bad line any number of times, so count duplicates in blocks to limit skew.
_LINES_PER_BLOCK = 1 << 20

logger = logging.getLogger(__name__)


def route(
    checked: DataFrame,
    write: Callable[..., WriteReport],
    set_aside: Callable[[DataFrame], object],
    **facts: Column,
) -> WriteReport:
    """Pass the rejected rows to `set_aside`, then the valid rows to `write`.

    This order ensures a write never commits before its rejects are handled. `checked` is evaluated
    once into a checkpoint, with row counts collected during that write. The aggregates in `facts`
    are computed in the same pass and forwarded to `write` as keyword arguments.
    """
    counts = count("*"), count_if(is_valid())
    batch, (submitted, accepted, *metrics) = checkpoint_with_metrics(
        checked, *counts, *facts.values()
    )
    if accepted < submitted:
        set_aside(batch.filter(~is_valid()))
    valid_df = batch.filter(is_valid())
    report = write(valid_df, **dict(zip(facts, metrics))) if accepted else WriteReport()
    report = replace(
        report, submitted=submitted, rejected=report.rejected + submitted - accepted
    )
    logger.info("batch done: %s", report)
    return report


def quarantine(
    store: Store, spec: TableSpec, rejects: DataFrame, *, from_files: bool = False
) -> WriteReport:
    """Store rejected input with its validation errors, deduplicating redelivered input.

    With `from_files`, `line_id` depends on how Spark assigned the files to tasks. Lines are then
    identified by file path, text and the number of identical rejects preceding them instead.

    Each load adds only a few files. Their path and line number statistics let later loads skip
    files that cannot contain any of their rejects.
    """
    lineage_columns = [
        column for column in _LINEAGE_COLUMNS if column in rejects.columns
    ]
    # Rows that did not come from a file use `seq`, if present, as their position.
    position_defaults = {
        "file_path": lit(None).cast("string"),
        "line_id": (col("seq") if "seq" in rejects.columns else lit(None)).cast(
            "bigint"
        ),
    }
    rows = _with_reject_ids(rejects, lineage_columns, from_files).select(
        "reject_id",
        *lineage_columns,
        *(
            value.alias(name)
            for name, value in position_defaults.items()
            if name not in lineage_columns
        ),
        "faults",
        lit(instant()).alias("created_at"),
    )
    table = store.quarantine(spec)
    new_rejects = rows.dropDuplicates(["reject_id"])
    snapshot = table.snapshot()
    if snapshot.chunks:
        stable_columns = ["file_path"] if from_files else list(position_defaults)
        existing_rejects = table.scan(snapshot.files).filter(
            _within_source_ranges(rows, stable_columns)
        )
        new_rejects = new_rejects.join(existing_rejects, "reject_id", "anti")
    return append_rows(snapshot, new_rejects, in_ranges=False)


def _with_reject_ids(
    rejects: DataFrame, lineage_columns: Sequence[str], from_files: bool
) -> DataFrame:
    if not from_files:
        return rejects.withColumn("reject_id", deterministic_id(*lineage_columns))
    hashed = rejects.withColumn(
        "_content", deterministic_id(*(c for c in lineage_columns if c != "line_id"))
    )
    block = expr(f"line_id div {_LINES_PER_BLOCK}")
    numbered = with_preceding_aggregates(
        hashed, ["_content"], ["line_id"], block, _equals=(F.sum, lit(1))
    )
    return numbered.withColumn("reject_id", deterministic_id("_content", "_equals"))


def _within_source_ranges(rows: DataFrame, columns: Sequence[str]) -> Column:
    condition = lit(True)
    stats = (
        struct(every(isnotnull(name)), F.min(name), F.max(name)) for name in columns
    )
    for name, (all_non_null, min_value, max_value) in zip(
        columns, rows.agg(*stats).first()
    ):
        if all_non_null:
            condition &= col(name).between(min_value, max_value)
    return condition
