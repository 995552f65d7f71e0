"""Read whole-file JSON documents laid out as FOLDER/NAME.json."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from quotelake.sources.folders import Folder
from quotelake.sources.rows import from_records


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `file_path`, relative to `path`, and its content as `line_text`."""
    files_df = spark.read.text(f"{path}/*/*.json", wholetext=True)
    encoded_path = substring_index("_metadata.file_path", "/", -2)
    documents_df = files_df.select(
        url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file_path"),
        col("value").alias("line_text"),
    )
    # Spark's readers ignore underscore-prefixed files, so read each `_metadata.json` on the driver.
    root = Folder(spark, path)
    metadata_files = filter(
        root.exists, (f"{folder}/_metadata.json" for folder in root.names())
    )
    metadata_rows = [
        {"file_path": name, "line_text": root.read_text(name)}
        for name in metadata_files
    ]
    return documents_df.union(
        from_records(spark, metadata_rows, "file_path string, line_text string")
    )
