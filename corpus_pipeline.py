"""Turn raw documents into packed training sequences using the `quotelake.llm` operators.

Each stage is a function of `(spark, docs, sf_dir)` that processes the full output of the previous
stage. All stages but the last return only the columns of `documents`. Nulls, empty and long texts,
ties and duplicate rows are handled as documented by each operator; an empty input produces an
empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import line_dedup, mixing, packing, quality, queries, simhash
from quotelake.llm.queries import DOCUMENT_COLUMNS
from quotelake.llm.stages import run_stages, with_stage_metadata
from quotelake.session import build_session, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or unlike trusted text.

    Each row is evaluated independently on its full text; duplicates and null ids are not special.
    """
    references = quality.build_language_references(
        queries.trusted_documents(spark, sf_dir)
    )
    return quality.filter_by_quality(docs.select(*DOCUMENT_COLUMNS), references)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, preserving one full copy of each shared article.

    Documents that fall below the minimum word count as a result are dropped. All other rows are
    kept, including those with a null text, id or source. Duplicate rows are cleaned identically.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    min_words = quality.QualityThresholds.min_words
    return line_dedup.remove_boilerplate(docs, spare_copies=True, min_words=min_words)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Identical rows form one cluster, as do all null and empty texts. Null ids sort last.
    """
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_bits=3
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target language weights, using the input token count as the budget.

    Overrepresented languages are downsampled and underrepresented ones are upsampled by at most 2x.
    Any remaining shortfall is reported in the stage metadata. Null and empty texts have no tokens
    and are dropped. Null ids and duplicate rows are sampled like any other row.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    classifier = queries.language_classifier(spark, sf_dir)
    mixture = mixing.fit_mixture(
        docs, classifier, queries.LANGUAGE_WEIGHTS, max_rate=2.0
    )
    return with_stage_metadata(
        mixing.apply_mixture(docs, mixture),
        expected_tokens=mixture.expected_tokens,
        shortfall_tokens=mixture.shortfall_tokens,
        converged=mixture.converged,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the document pieces with their ids.

    A null or empty text yields only the end token, long texts are split, and duplicate rows are
    each packed.
    """
    return queries.summarize_pieces(
        packing.pack_documents(docs, queries.TRAINING_TOKENIZER, end_id=0)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing each result below `spark.checkpoint.dir`."""
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark))[-1].read(spark)


def main() -> None:
    """Run or resume the pipeline in a work directory and print a summary of each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "work_dir", help="takes the results; all executors must share it"
    )
    args = parser.parse_args()
    for result in run_stages(build_session(), STAGES, args.data_dir, args.work_dir):
        print(
            f"{result.stage}: {result.rows} rows in {result.seconds} s, at {result.path}"
        )
        for name, value in result.remarks.items():
            print(f"  {name}: {value}")


if __name__ == "__main__":
    main()
