from collections import Counter

import pytest

import corpus_pipeline
from quotelake.llm import queries
from quotelake.llm.stages import run_stages
from tests.llm import corpus
from tests.llm.corpus import documents, reference_token_ids, generate_text


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns[:5] == list(queries.DOCUMENT_COLUMNS)
        result_df = stage(spark, docs, data_dir)
        results[name] = result_df.collect()
        docs = spark.createDataFrame(results[name], result_df.schema)
    return results


def test_each_stage_applies_its_transformation(spark, sample):
    langs = ["de"] * 10 + ["en"] * 90
    clean_rows = [(n, generate_text(n, 150, lang)) for n, lang in enumerate(langs)]
    rows = [
        (n, f"{text}\nAll rights reserved.", langs[n], f"site {n}")
        for n, text in clean_rows
    ]
    # Add a low-quality text, and a duplicate that is only detectable after boilerplate removal.
    rows += [
        (100, generate_text(100).replace(" ", "### "), "en", "a"),
        (101, clean_rows[50][1], "en", "a"),
    ]
    results = stage_results(spark, documents(spark, rows), sample)

    assert {row.doc_id for row in results["quality_rules"]} == {*range(100), 101}
    assert {row.text for row in results["line_dedup"]} == {
        text for _, text in clean_rows
    }
    assert sorted(row[:2] for row in results["simhash_near_dedup"]) == clean_rows
    lang_counts = Counter(row.lang for row in results["mixing"])
    assert lang_counts["de"] == 20 and 60 < lang_counts["en"] < 85
    copy_counts = Counter(row.doc_id for row in results["mixing"])
    packed_tokens = Counter()
    for piece in results["packing"]:
        packed_tokens[piece.doc_id] += piece.length
    assert packed_tokens == {
        n: count * (len(reference_token_ids(clean_rows[n][1])) + 1)
        for n, count in copy_counts.items()
    }
    assert packed_tokens.total() == pytest.approx(
        sum(len(reference_token_ids(text)) for _, text in clean_rows), rel=0.1
    )


def test_monolingual_corpus_keeps_row_count_and_reports_shortfall(
    spark, sample, tmp_path
):
    stages = [
        (
            "english",
            lambda spark, docs, data_dir: docs.filter("lang = 'en' AND text != ''"),
        )
    ]
    english_report, mixing_report = run_stages(
        spark, [*stages, corpus_pipeline.STAGES[3]], sample, str(tmp_path)
    )
    assert mixing_report.rows == pytest.approx(english_report.rows, rel=0.02)
    assert set(mixing_report.remarks["shortfall_tokens"]) == {"de", "es", "fr"}


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [-(2**62), None, 50, 50, 2**62 + 1, 2**62 + 1]),
        ("line_dedup", [row[0] for row in corpus.edge_case_rows()]),
        ("simhash_near_dedup", [0, *range(3, 10), -(2**62), None, 50, 50, 2**62 + 1]),
    ],
)
def test_cleaning_stages_handle_edge_case_rows(spark, sample, name, ids):
    docs = corpus.with_conflicting_columns(documents(spark, corpus.edge_case_rows()))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample)
    assert result_df.dtypes == docs.dtypes[:5]
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


def test_mixing_and_packing_stages_handle_edge_case_rows(spark, sample):
    docs = corpus.with_conflicting_columns(documents(spark, corpus.edge_case_rows()))
    mixed_df = corpus_pipeline.mix_languages(spark, docs, sample)
    assert mixed_df.dtypes == docs.dtypes[:5]
    assert Counter(row[:4] for row in mixed_df.collect()) <= Counter(
        corpus.edge_case_rows() * 2
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, sample)
    assert pieces_df.filter("start = 0").count() == docs.count()


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
