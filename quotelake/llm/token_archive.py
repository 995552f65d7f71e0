"""A compressed archive of a corpus's token ids, sorted by ascending `doc_id`.

An archive is a directory with two Parquet tables. `blocks` has one row per range-coded block (see
`range_coder`), with the ids and lengths of its documents. `shards` stores the start offset of each
block file in the global token stream; it is written last, so it marks the archive as complete. Both
are written by Spark, which makes them safe against task failures on any file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotelake.llm.batches import from_buffers, lengths_to_offsets, slice_batches
from quotelake.llm.expressions import doc_id, text_or_empty
from quotelake.llm.range_coder import CorruptBlock, decode_block, encode_block
from quotelake.llm.tokenizing import create_worker_encoders
from quotelake.llm.vocabularies import ID_BYTES

BLOCK_IDS = 1 << 21

_BLOCK_SCHEMA = (
    "shard int, shard_offset long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "directory_crc32 long, block binary"
)
_SHARD_SCHEMA = "shard int, shard_start long"
# Blocks are large and already compressed; small row groups keep reader memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_Document = tuple[int | None, np.ndarray]


def write_token_archive(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory at `path`.

    A block holds whole documents and is flushed once it reaches `block_ids` tokens, so a very long
    text produces an oversized block. A null or empty text is encoded as just `end_id`. Null
    `doc_id`s sort first; rows with the same `doc_id` are all written, ordered by text. Other
    columns are ignored, and an empty input produces an empty archive.
    """
    spark = docs.sparkSession
    encoders = create_worker_encoders(spark, tokenizer_file)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        for batch in slice_batches(batches):
            offsets, token_ids = encoders.get().encode(batch["text"], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, tokens_written, tokens_seen = [], 0, 0
        for document in tokenize_documents(batches):
            buffer.append(document)
            tokens_seen += len(document[1])
            if tokens_seen - tokens_written >= block_ids:
                yield _build_block_row(buffer, tokens_written)
                buffer, tokens_written = [], tokens_seen
        if buffer:
            yield _build_block_row(buffer, tokens_written)

    sorted_df = (
        docs.select(doc_id(), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_df.mapInArrow(compress_partition, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    shard_sizes_df = (
        _blocks(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    running_total = F.sum("n_ids").over(Window.orderBy("shard"))
    shard_starts_df = shard_sizes_df.select(
        "shard", (running_total - col("n_ids")).alias("shard_start")
    )
    shard_starts_df.write.parquet(f"{path}/shards")


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as `doc_id`, `start` (global token offset) and `ids` (32-bit, little-endian).

    Blocks are decoded independently. A checksum mismatch fails the job with `CorruptBlock`.
    """
    shard_starts = dict(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").collect()
    )

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "block"):
            for row in batch.to_pylist():
                if _directory_crc32(row) != row["directory_crc32"]:
                    raise CorruptBlock(
                        "the documents of a token block do not match their checksum"
                    )
                token_ids = decode_block(row["block"])
                offsets = lengths_to_offsets(row["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": shard_starts[row["shard"]]
                        + row["shard_offset"]
                        + offsets[:-1],
                        "ids": from_buffers(offsets * ID_BYTES, token_ids).cast(
                            pa.binary()
                        ),
                    }
                )

    return _blocks(spark, path).mapInArrow(
        decompress_partition, "doc_id long, start long, ids binary"
    )


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _build_block_row(documents: list[_Document], shard_offset: int) -> pa.RecordBatch:
    doc_ids, token_arrays = map(list, zip(*documents))
    lengths = [len(tokens) for tokens in token_arrays]
    directory = {"shard_offset": shard_offset, "doc_ids": doc_ids, "lengths": lengths}
    return pa.record_batch(
        {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "shard_offset": [shard_offset],
            "n_ids": [sum(lengths)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [lengths],
            "directory_crc32": [_directory_crc32(directory)],
            "block": [encode_block(np.concatenate(token_arrays))],
        }
    )


def _directory_crc32(row: dict) -> int:
    values = [row["shard_offset"], *row["doc_ids"], *row["lengths"]]
    return zlib.crc32(",".join(map(str, values)).encode())
