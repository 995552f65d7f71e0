import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotelake.llm.batches import MAX_SLICE_BYTES, slice_batches
from quotelake.llm.pre_tokens import PreTokenIndex, build_index_keys
from quotelake.llm.token_counts import count_tokens, build_token_count_table
from quotelake.llm.tokenizing import Encoder, read_tokenizer
from tests.llm import corpus
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    to_sorted_tuples,
    reference_token_ids,
    generate_text,
)

TOKENIZER_FILES = [BYTE_BPE, WORD_BPE, corpus.PIECE_BPE]
FRAGMENTS = [
    *"ab Z'1.<|>=\n\t\r\x0b\x1c\x85\xa0  　̸́éàßΣ日🙂",
    *(
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "endoftext",
        "▁",
        "<s>",
        "<0x41>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=25
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def file_and_encoder(request):
    return request.param, Encoder(read_tokenizer(request.param), cache_entries=64)


def encode_texts(encoder, texts, end_id=None):
    offsets, ids = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_ids_match_library_across_cache_evictions(file_and_encoder, texts):
    file, encoder = file_and_encoder
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, file) for text in texts
    ]


def test_ids_match_library_for_every_code_point_below_u0800(file_and_encoder):
    file, encoder = file_and_encoder
    texts = [
        f" in{chr(code_point)}ing {chr(code_point)}" for code_point in range(0x800)
    ]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, file) for text in texts
    ]


def test_appends_end_id_to_every_text(file_and_encoder):
    file, encoder = file_and_encoder
    expected = [
        [*reference_token_ids(text, file), 7] for text in corpus.EDGE_CASE_TEXTS
    ]
    assert encode_texts(encoder, corpus.EDGE_CASE_TEXTS, end_id=7) == expected


def test_splits_on_words_only_for_recognized_tokenizers():
    definition = json.loads(read_tokenizer(BYTE_BPE))
    text = "one, two\nthree"
    pre_tokens = Encoder(json.dumps(definition)).splitter.split(pa.array([text]))
    assert pre_tokens.distinct.to_pylist() == [b"one", b",", b" two", b"\nthree"]

    definition["pre_tokenizer"]["add_prefix_space"] = True
    unrecognized = json.dumps(definition)
    assert encode_texts(Encoder(unrecognized), [text]) == [
        Tokenizer.from_str(unrecognized).encode(text).ids
    ]


def test_splits_on_spaces_only_for_sentencepiece_models_that_preserve_whitespace():
    model = read_tokenizer(corpus.PIECE_BPE)
    texts = ["one,  two\nthree ", " ", ""]
    pre_tokens = Encoder(model, 8).splitter.split(pa.array(texts))
    assert pre_tokens.distinct.to_pylist() == [b" one,", b"  two\nthree", b" ", b"  "]

    # Synthetic model variant: the appended protobuf field enables `remove_extra_whitespaces`.
    trimming_model = model + b"\x1a\x02\x20\x01"
    expected = SentencePieceProcessor(model_proto=trimming_model).encode(texts)
    assert (
        encode_texts(Encoder(trimming_model, 8), texts)
        == expected
        != encode_texts(Encoder(model, 8), texts)
    )


def test_index_at_capacity_finds_exactly_the_inserted_keys():
    values = [b"a", b"a\0", b"x" * 23, *(b"%d" % i for i in range(1021))]
    index = PreTokenIndex(len(values))
    index.add(build_index_keys(pa.array(values))[0])
    keys, indexable = build_index_keys(
        pa.array([*values, b"a\0\0", b"x" * 24, b"x" * 99])
    )
    assert index.find(keys).tolist() == [*range(len(values)), -1, -1, -1]
    assert np.flatnonzero(~indexable).tolist() == [len(values) + 1, len(values) + 2]


def test_slices_are_bounded_and_keep_every_row():
    texts = ["x" * (MAX_SLICE_BYTES // 2)] * 5 + [None, "y" * 3 * MAX_SLICE_BYTES, "z"]
    slices = list(slice_batches([pa.record_batch({"text": texts})]))
    assert [len(batch) for batch in slices] == [2, 2, 3, 1]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_case_token_counts_match_library(spark, file):
    rows = corpus.edge_case_rows()
    counts_df = count_tokens(
        corpus.with_conflicting_columns(documents(spark, rows)), file
    )
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(
        (doc_id, len((text or "").encode()), len(reference_token_ids(text, file)))
        for doc_id, text, *_ in rows
    )
    assert "Exchange" not in corpus.get_physical_plan(counts_df)


def test_count_table_contains_most_frequent_pre_tokens_across_partitions(spark):
    docs = documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(30)])
    table = build_token_count_table(docs, WORD_BPE, entries=3)
    assert table.find(pa.array([" the", " of", ".", " for"])).tolist() == [1, 1, 1, -1]
    unseen_text = generate_text(0, lang="fr")
    row = count_tokens(documents(spark, [(1, unseen_text)]), WORD_BPE, table).first()
    assert row.n_tokens == len(reference_token_ids(unseen_text, WORD_BPE))


def test_empty_input_yields_no_counts(spark):
    assert count_tokens(documents(spark, []), WORD_BPE).collect() == []
