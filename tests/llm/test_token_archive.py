import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from quotelake.llm.range_coder import MAX_ID, CorruptBlock, decode_block, encode_block
from quotelake.llm.token_archive import read_token_archive, write_token_archive
from tests.llm import corpus
from tests.llm.corpus import BYTE_BPE, documents, reference_token_ids, generate_text

RNG = np.random.default_rng(1)
NUM_TOKENS = 200_000


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=400))
def test_arbitrary_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


def test_extreme_alphabets_round_trip():
    assert bits_per_id(np.full(NUM_TOKENS, MAX_ID)) < 0.3
    assert bits_per_id(RNG.integers(0, MAX_ID, NUM_TOKENS)) > 17


def test_order_0_approaches_entropy_of_independent_ids():
    probs = 1 / np.arange(1, 2001)
    probs /= probs.sum()
    entropy = -(probs * np.log2(probs)).sum()
    assert bits_per_id(RNG.choice(2000, NUM_TOKENS, p=probs)) < entropy + 0.8


def test_order_1_learns_bigram_dependencies():
    random_walk = RNG.integers(1, 5, NUM_TOKENS).cumsum() % 128
    assert bits_per_id(random_walk) < 3


def test_order_2_learns_trigram_dependencies():
    first, second = RNG.integers(0, 32, (2, NUM_TOKENS // 3))
    triples = np.stack([first, 32 + second, 64 + (first + second) % 32], axis=1).ravel()
    shuffled = triples.copy()
    shuffled[2::3] = RNG.permutation(triples[2::3])
    assert bits_per_id(triples) < bits_per_id(shuffled) - 1.2


def test_detects_corruption_in_any_byte():
    # The block is corrupted on purpose.
    block = encode_block(np.arange(20))
    flipped = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupted in (b"", block[:-1], *flipped):
        with pytest.raises(CorruptBlock):
            decode_block(corrupted)


@pytest.mark.parametrize("ids", [[], [-1], [MAX_ID + 1]])
def test_rejects_empty_block_and_out_of_range_ids(ids):
    with pytest.raises(ValueError):
        encode_block(np.array(ids, int))


def test_edge_case_rows_round_trip_in_doc_id_order_across_shards_and_blocks(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = corpus.edge_case_rows() + [(1000 - i, generate_text(i)) for i in range(60)]
    docs = corpus.with_conflicting_columns(documents(session, rows))
    write_token_archive(docs, str(tmp_path), BYTE_BPE, end_id=2, block_ids=500)

    expected, start = [], 0
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    for doc_id, text, *_ in rows:
        expected.append(
            (doc_id, start, np.array([*reference_token_ids(text), 2], "<u4").tobytes())
        )
        start += len(expected[-1][2]) // 4
    assert (
        list(map(tuple, read_token_archive(spark, tmp_path).sort("start").collect()))
        == expected
    )
    blocks_df = spark.read.parquet(f"{tmp_path}/blocks")
    assert 1 < blocks_df.select("shard").distinct().count() < blocks_df.count()


def test_detects_modified_doc_ids(spark, tmp_path):
    write_token_archive(
        documents(spark, [(1, "one")]), f"{tmp_path}/a", BYTE_BPE, end_id=2
    )
    for table, overrides in ("shards", {}), ("blocks", {"doc_ids": expr("array(7L)")}):
        modified_df = spark.read.parquet(f"{tmp_path}/a/{table}").withColumns(overrides)
        modified_df.write.parquet(f"{tmp_path}/b/{table}")
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_archive(spark, f"{tmp_path}/b").collect()


def test_empty_input_yields_empty_archive(spark, tmp_path):
    write_token_archive(documents(spark, []), str(tmp_path), BYTE_BPE, end_id=2)
    assert read_token_archive(spark, tmp_path).collect() == []
