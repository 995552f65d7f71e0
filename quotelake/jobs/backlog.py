"""Cap a feed's backlog, routing overflow rows to a dead-letter queue so that none are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit, raise_error, struct, upper

from quotelake.functions.json_values import to_json_line
from quotelake.operators.ordered import top_n_per_group
from quotelake.session import checkpointed
from quotelake.sources.dead_letters import append_dead_letters
from quotelake.sources.store import Store

BUFFER_KEY = ("provider", "symbol")


def bound_backlog(
    store: Store,
    name: str,
    feed_df: DataFrame,
    capacity: int,
    batch_id: str = "backlog",
) -> DataFrame:
    """Publish the latest `capacity` rows per provider and symbol, and return per-buffer counts.

    Retained rows go to the topic `name` and overflow rows to the dead-letter queue `name`. Writes
    are idempotent per `batch_id`. A row with a null `seq` fails the job.
    """
    seq = coalesce("seq", raise_error("a row of the backlog has no seq"))
    normalized_df = feed_df.withColumns({"seq": seq, "symbol": upper("symbol")})
    backlog_df = checkpointed(normalized_df.dropDuplicates(["seq"]))
    latest_df = top_n_per_group(backlog_df, BUFFER_KEY, [desc("seq")], capacity).drop(
        "place"
    )
    topic = store.topic(name)
    topic.append(batch_id, latest_df)

    retained_df = topic.read_batch(batch_id, backlog_df.schema.toDDL())
    buffer_stats_df = checkpointed(
        backlog_df.select(*BUFFER_KEY, "seq")
        .unionByName(
            retained_df.selectExpr(*BUFFER_KEY, "seq AS kept_seq"),
            allowMissingColumns=True,
        )
        .groupBy(*BUFFER_KEY)
        .agg(
            count("kept_seq").alias("kept_rows"),
            (count("seq") - count("kept_seq")).alias("dropped_rows"),
            F.min("kept_seq").alias("oldest_kept_seq"),
            F.max("kept_seq").alias("newest_kept_seq"),
        )
    )
    # Both sides are checkpointed, so AQE can split skewed join partitions caused by a hot key.
    join_key = struct(*BUFFER_KEY).alias("buffer")
    cutoffs_df = buffer_stats_df.filter("dropped_rows > 0").select(
        join_key, "oldest_kept_seq"
    )
    overflow_df = (
        backlog_df.select("*", join_key)
        .join(cutoffs_df, "buffer")
        .filter("seq < oldest_kept_seq")
        .withColumn("line_text", to_json_line(*feed_df.columns))
    )
    append_dead_letters(
        store.dead_letters(name), batch_id, overflow_df, lit("overflow"), BUFFER_KEY
    )
    return buffer_stats_df
