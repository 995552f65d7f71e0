"""A common interface to both tokenizer formats: a `splitter`, and `encode` for its pre-tokens.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotelake.llm.batches import (
    from_buffers,
    interleave_by_mask,
    lengths_to_offsets,
    to_buffers,
)
from quotelake.llm.pre_tokens import (
    is_plain_byte_level,
    build_space_splitter,
    build_word_splitter,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_PRE_TOKENS_PER_CALL = 256
# Latin, Greek or Cyrillic letters after an optional space, which byte-level patterns do not split.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+\z"
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = np.array(
    [
        0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
        for byte in range(256)
    ],
    "<u2",
)
# SentencePiece's space marker, and a probe string that each of its standard normalisations changes.
_PIECE_SPACE = "▁"
_NORMALISATION_PROBE = "  A  b\tﬁ\n① "


def load_vocabulary(
    definition: str | bytes,
) -> JsonVocabulary | SentencePieceVocabulary:
    """Load a `tokenizers` JSON definition from a string, or a SentencePiece model from bytes."""
    return (JsonVocabulary if isinstance(definition, str) else SentencePieceVocabulary)(
        definition
    )


class JsonVocabulary:
    """Encodes pre-tokens without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.splitter = build_word_splitter(config)
        self._is_byte_level = is_plain_byte_level(config)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        strings = pre_tokens.view(pa.large_string())
        is_plain = (
            pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN).to_numpy(False)
            & self._is_byte_level
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids = self._run_model(pre_tokens.take(plain_indices)), self._run_tokenizer(
            pre_tokens.take(other_indices)
        )
        return interleave_by_mask(is_plain, *ids)

    def _run_model(self, words: pa.Array) -> pa.Array:
        """Run only the model. Other tokenizer steps dominate runtime but are no-ops on plain words."""
        offsets, data = to_buffers(words)
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for start, end in itertools.pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(mapped_text[start:end])]
            id_offsets.append(len(ids))
        return from_buffers(np.array(id_offsets) * ID_BYTES, np.array(ids, ID_TYPE))

    def _run_tokenizer(self, pre_tokens: pa.Array) -> pa.Array:
        texts = [value.decode(errors="replace") for value in pre_tokens.to_numpy(False)]
        ids = [np.empty(0, ID_TYPE)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(texts), _PRE_TOKENS_PER_CALL):
            batch = texts[start : start + _PRE_TOKENS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return from_buffers(
            lengths_to_offsets(np.concatenate(counts)) * ID_BYTES, np.concatenate(ids)
        )


class SentencePieceVocabulary:
    """Encodes pre-tokens without BOS or EOS ids.

    Texts are split before spaces only if that cannot change their token ids: the model must apply
    no normalisation, prepend a space to every text, have no piece that spans two words, and use
    integer piece scores, as BPE does, so that floating-point rounding cannot break a tie.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        expected_probe = f" {_NORMALISATION_PROBE}".replace(" ", _PIECE_SPACE)
        self._space_id = self._model.piece_to_id(_PIECE_SPACE)
        self.splitter = build_space_splitter(
            self._model.normalize(_NORMALISATION_PROBE) == expected_probe
            and self._space_id != self._model.unk_id()
            and all(
                _PIECE_SPACE
                not in self._model.id_to_piece(piece_id).lstrip(_PIECE_SPACE)
                and self._model.get_score(piece_id).is_integer()
                for piece_id in range(len(self._model))
            )
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token after stripping its leading space, which the model adds back."""
        texts = [
            value[1:].decode(errors="replace") for value in pre_tokens.to_numpy(False)
        ]
        ids = [self._model.encode(text) if text else [self._space_id] for text in texts]
        offsets = lengths_to_offsets(
            np.array([len(token_ids) for token_ids in ids], np.int64)
        )
        return from_buffers(
            offsets * ID_BYTES, np.fromiter(itertools.chain(*ids), ID_TYPE)
        )
