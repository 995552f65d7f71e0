"""News story operators. Producers send no id, so stories are identified by a natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from quotelake.functions.json_values import deterministic_id
from quotelake.operators.ordered import last_by

STORY_KEYS = ("published_at", "tenant_id", "vendor", "symbol", "title")


def with_row_ids(stories: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign ids to distinct `stories`: one row per stored match, or a new deterministic id.

    Uses an inner join and an anti join instead of one outer join, so that Spark can split a
    skewed story with many duplicates across several tasks.
    """
    join_key = struct(*STORY_KEYS).alias("story")
    incoming = stories.select("*", join_key)
    stored_ids = stored.select(join_key, "id")
    new_stories = incoming.join(stored_ids.select("story").distinct(), "story", "anti")
    return (
        incoming.join(stored_ids, "story")
        .unionByName(new_stories.withColumn("id", deterministic_id(*STORY_KEYS)))
        .drop("story")
    )


def deduplicate_stories(news: DataFrame) -> DataFrame:
    """Return the last updated row of each story, with its row count and first write time."""
    value_columns = [column for column in news.columns if column not in STORY_KEYS]
    return news.groupBy(*STORY_KEYS).agg(
        *last_by(value_columns, struct("updated_at", "id")),
        count("*").alias("copy_count"),
        F.min("created_at").alias("first_stored_at"),
    )
