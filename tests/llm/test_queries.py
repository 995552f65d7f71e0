"""Check the standard queries on the sample corpus against the tokenizer library and brute force."""

import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotelake.llm import frames, queries
from quotelake.llm.quality import build_language_references
from tests.llm import test_line_dedup
from tests.llm.corpus import WORD_BPE, to_sorted_tuples, reference_token_ids
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import reference_connected_components, reference_simhash


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(sample):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    return [tuple(row.values())[:4] for row in table.to_pylist()]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_archived_tokens(spark, sample, rows):
    expected, start = [], 0
    for doc_id, text, *_ in rows:
        ids = [*reference_token_ids(text), 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(queries.archived_tokens(spark, sample).collect()) == expected


def test_packed_pieces(spark, sample, rows):
    ids = {doc_id: [*reference_token_ids(text), 0] for doc_id, text, *_ in rows}
    pieces = sorted(queries.packed_pieces(spark, sample).collect())
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert (
        0.99
        < packed_counts.total() / 1024 / len({piece.sequence_id for piece in pieces})
        <= 1
    )


def test_token_counts(spark, sample, rows):
    sizes = [
        (n, len((text or "").encode()), len(reference_token_ids(text, WORD_BPE)))
        for n, text, *_ in rows
    ]
    actual = queries.document_token_counts(spark, sample).collect()
    assert sorted(actual) == [(*size, size[2] > 2048) for size in sizes]


def test_near_duplicate_components(spark, sample, rows):
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    roots = reference_connected_components(np.array(fingerprints, np.uint64), 3)
    assert sorted(queries.near_duplicate_components(spark, sample).collect()) == [
        (row[0], f"{bits:016x}", rows[root][0])
        for row, bits, root in zip(rows, fingerprints, roots)
    ]


def test_documents_without_boilerplate(spark, sample, rows):
    actual = (
        queries.documents_without_boilerplate(spark, sample).drop("n_chars").collect()
    )
    expected = (
        (*row[:4], row[5]) for row in test_line_dedup.reference_line_dedup(rows, 5)
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_mixing_rates_match_target_language_weights(spark, sample, rows):
    tokens = Counter()
    for (_, _, lang, _), row in zip(
        rows, sorted(queries.mixing_rates(spark, sample).collect())
    ):
        tokens[lang] += row.rate * row.n_tokens
    shares = {lang: tokens[lang] / tokens.total() for lang in queries.LANGUAGE_WEIGHTS}
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.02)


def test_predicts_held_out_languages(spark, sample, rows):
    actual = sorted(queries.predicted_languages(spark, sample).collect())
    assert [row.held_out for row in actual] == [
        zlib.crc32(b"%d" % row[0]) % 5 == 0 for row in rows
    ]
    labelled = [
        (row, lang) for row, (_, text, lang, _) in zip(actual, rows) if text and lang
    ]
    assert mean(row.lang_pred == lang for row, lang in labelled if row.held_out) > 0.97


def test_predicts_held_out_quality_labels(spark, sample, rows):
    actual = sorted(queries.quality_scores(spark, sample).collect())
    assert [row.held_out for row in actual] == [
        zlib.crc32(b"%d" % row[0]) % 4 == 2 for row in rows
    ]
    labels = dict(
        queries.read_table(spark, sample, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    for quality in 0, 1:
        held_out = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert mean(row.predicted == quality for row in held_out) > 0.9


def test_quality_verdicts_match_reference_counts_and_labels(spark, sample, rows):
    actual = sorted(queries.quality_verdicts(spark, sample).collect())
    assert [row[:7] for row in actual] == [
        (doc_id, *reference_counts(text)) for doc_id, text, *_ in rows
    ]
    labels = dict(
        queries.read_table(spark, sample, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    low_quality_pass_rate, high_quality_pass_rate = (
        mean(
            row.kept
            for row in actual
            if labels.get(row.doc_id) == quality and not row.base_failed
        )
        for quality in (0, 1)
    )
    assert high_quality_pass_rate > 0.98 and low_quality_pass_rate < 0.15


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_references_count_every_trusted_document(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    ids_df = spark.range(6000).toDF("doc_id")
    text_expr = "if(doc_id < 100, 'copy', concat(if(doc_id < 1100, 'a ', 'the '), doc_id)) AS text"
    ids_df.selectExpr("doc_id", text_expr, "'en' AS lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = ids_df.selectExpr("doc_id", "int(doc_id < 5100) AS quality")
    labels_df.union(labels_df).write.parquet(f"{tmp_path}/labels.parquet")

    trusted_df = queries.trusted_documents(spark, str(tmp_path))
    assert trusted_df.count() == 5100
    (english,) = build_language_references(trusted_df)
    assert english.common == ["the", "a", "copy"]
    assert english.words == pytest.approx(
        [count / 10_008 for count in (4000, 1000, 8, 5000)]
    )
