"""Queries that run each operator with standard parameters: `(spark, data_dir) -> DataFrame`.

`data_dir` is read-only and contains the Parquet tables `documents` (doc_id, text, lang, source,
n_chars), `labels` (doc_id, quality, toxic) and `pages` (page_id, url, html). Tokenizer files are
loaded from TOKENIZER_DIR, and archives are written to new directories under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    when,
    xxhash64,
)

from quotelake.llm import (
    content_archive,
    domains,
    language_id,
    line_dedup,
    mixing,
    packing,
    quality,
    quality_classifier,
    simhash,
    token_archive,
    token_counts,
    warc,
)
from quotelake.llm.frames import fits_broadcast
from quotelake.session import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TRAINING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality, for use as training data."""
    trusted_ids_df = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    lookup_df = (
        broadcast(trusted_ids_df) if fits_broadcast(trusted_ids_df) else trusted_ids_df
    )
    return read_table(spark, data_dir, "documents").join(lookup_df, "doc_id", "semi")


def language_classifier(spark: SparkSession, data_dir: str) -> domains.DomainClassifier:
    """Fit a domain classifier on the trusted documents, using language as the domain."""
    labelled_df = trusted_documents(spark, data_dir).select(
        "text", col("lang").alias("domain")
    )
    return domains.fit_classifier(labelled_df, TRAINING_TOKENIZER)


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a range-coded token archive, then read back and summarize each one."""
    path = new_scratch_path(spark)
    docs_df = read_table(spark, data_dir, "documents")
    token_archive.write_token_archive(docs_df, path, TRAINING_TOKENIZER, end_id=2)
    return token_archive.read_token_archive(spark, path).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for the target `LANGUAGE_WEIGHTS`."""
    docs_df = read_table(spark, data_dir, "documents")
    mixture = mixing.fit_mixture(
        docs_df, language_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    )
    return mixture.rates.drop("row_key")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of documents and holding out the rest."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    language_samples = language_id.build_language_samples(docs_df.filter(~is_held_out))
    return language_id.identify_languages(docs_df, language_samples).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances from trusted text, and `kept` flag."""
    references = quality.build_language_references(trusted_documents(spark, data_dir))
    return quality.assess_quality(read_table(spark, data_dir, "documents"), references)


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 12_000
) -> DataFrame:
    """Predict the probability that each document is high quality.

    A quarter of the labels are held out, and the model trains on up to `max_examples` of the rest.
    """
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True))
    train_labels_df = labels_df.filter(~is_held_out & col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    sampled_labels_df = train_labels_df.orderBy(xxhash64("doc_id", "quality")).limit(
        max_examples
    )
    train_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    model = quality_classifier.fit_quality_model(
        train_df.withColumnRenamed("quality", "label")
    )
    return quality_classifier.score_quality(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    docs_df = read_table(spark, data_dir, "documents").select(*DOCUMENT_COLUMNS)
    return line_dedup.remove_boilerplate(docs_df, count_as="n_lines_removed")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as WARC records in a content-addressed archive, and read them back."""
    path = new_scratch_path(spark)
    records_df = warc.build_response_records(
        read_table(spark, data_dir, "pages"), "2025-07-01T00:00:00Z"
    )
    content_archive.write_archive(records_df, path)
    return content_archive.read_archive(spark, path).select(
        col("record_id").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        when(col("is_revisit"), "revisit")
        .otherwise(warc.field(col("header"), "WARC-Type"))
        .alias("record_type"),
        col("original_id").alias("refers_to"),
        crc32(warc.record_bytes(col("header"), col("payload"))).alias("record_crc32"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds 2,048 tokens."""
    docs_df = read_table(spark, data_dir, "documents")
    counts_df = token_counts.count_tokens(docs_df, "word_bpe_49k.json")
    return counts_df.withColumn("over_limit", col("n_tokens") > 2048)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    docs_df = read_table(spark, data_dir, "documents")
    return summarize_pieces(
        packing.pack_documents(docs_df, TRAINING_TOKENIZER, end_id=0)
    ).drop("ids")


def summarize_pieces(pieces_df: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
