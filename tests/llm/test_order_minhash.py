import random
import struct
from collections import Counter

import xxhash
from pyspark.sql.functions import col, lit

from quotelake.llm.order_minhash import (
    fingerprint_similarity,
    get_bin_order,
    with_fingerprint,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, split_words


def chained_hash(parts):
    """Hash each part with XXH64, seeded by the previous hash, and return a signed 64-bit int."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def reference_signature(text, k=5, tuple_size=2, entries=64):
    tokens = [
        token
        for word in split_words(text)
        for token in (word if len(word) > 32 else [word])
    ]
    padded = [token.encode() for token in [""] * (k - 1) + tokens + [""] * (k - 1)]
    kmers = [chained_hash(padded[i : i + k]) for i in range(len(padded) - k + 1)]
    occurrences, priorities = Counter(), []
    for kmer in (kmer_hash >> 31 << 31 for kmer_hash in kmers):
        occurrence_hash = chained_hash(
            [struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])]
        )
        priorities.append(occurrence_hash >> 31 << 31 if occurrences[kmer] else kmer)
        occurrences[kmer] += 1
    signature = ""
    bins = [(priority + 2**63) * entries >> 64 for priority in priorities]
    for entry_index in range(entries):
        bin_ranks = {
            bin_id: rank
            for rank, bin_id in enumerate(get_bin_order(entry_index, entries))
        }
        ranked_positions = sorted(
            range(len(kmers)), key=lambda i: (bin_ranks[bins[i]], priorities[i])
        )
        entry = chained_hash(
            struct.pack("<q", kmers[i]) for i in sorted(ranked_positions[:tuple_size])
        )
        signature += f"{entry % 2**64 >> 32:08x}"
    return signature


def compute_similarities(spark, text, candidates, **kwargs):
    pairs_df = spark.createDataFrame(
        [(text, candidate) for candidate in candidates], "a string, b string"
    )
    for column in "ab":
        pairs_df = with_fingerprint(pairs_df, column, column, entries=256, **kwargs)
    return [
        row[0]
        for row in pairs_df.select(fingerprint_similarity(col("a"), col("b"))).collect()
    ]


def test_edge_case_fingerprints_match_reference(spark):
    docs = corpus.with_conflicting_columns(documents(spark, corpus.edge_case_rows()))
    result_df = with_fingerprint(docs)
    rows = result_df.collect()
    assert [row.fingerprint for row in rows] == [
        reference_signature(row.text) for row in rows
    ]
    assert result_df.drop("fingerprint").collect() == docs.drop("fingerprint").collect()
    assert not corpus.uses_python_udf(
        result_df
    ) and "Exchange" not in corpus.get_physical_plan(result_df)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    words = generate_text(1, 2000).split()
    replacements = generate_text(2, 2000).split()
    edited = [
        " ".join(replacements[:count] + words[count:])
        for count in (0, 100, 500, 1000, 2000)
    ]
    scores = compute_similarities(spark, " ".join(words), edited)
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_reordering_and_repetition_lower_similarity_despite_shared_kmers(spark):
    parts = [generate_text(seed, 400) for seed in range(5)]
    reordered_score, doubled_score = compute_similarities(
        spark, " ".join(parts), [" ".join(reversed(parts)), " ".join(parts * 2)]
    )
    assert reordered_score < 0.35 and 0.1 < doubled_score < 0.4


def test_single_edit_keeps_high_similarity_for_long_text_without_spaces(spark):
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x5200), k=2000)))
    edited = [text[:-1] + "終", text[:1000] + text[1001:], text[::-1]]
    substitution_score, deletion_score, reversal_score = compute_similarities(
        spark, text, edited
    )
    assert min(substitution_score, deletion_score) > 0.9 and reversal_score == 0


def test_short_text_fingerprint_entries_are_sampled_independently(spark):
    fingerprint = (
        with_fingerprint(documents(spark, [(1, generate_text(1, 12))]))
        .first()
        .fingerprint
    )
    assert len({fingerprint[i : i + 8] for i in range(0, 512, 8)}) > 40


def test_similarity_to_null_fingerprint_is_null(spark):
    similarity = fingerprint_similarity(lit("0123abcd"), lit(None).cast("string"))
    assert spark.range(1).select(similarity).first()[0] is None


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
