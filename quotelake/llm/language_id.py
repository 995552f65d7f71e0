"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in each language's reference sample. Encoding a
phrase costs about log2(sample size) bits, so the phrase count times that cost estimates the cross
entropy even when samples differ in size. The language with the lowest cost is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from quotelake.llm.batches import (
    WorkerSingleton,
    sum_by_range,
    slice_batches,
    split_ranges,
    to_buffers,
)
from quotelake.llm.expressions import doc_id, text_or_empty
from quotelake.llm.suffix_automaton import PADDING_BYTE, CrossParser

UNDETERMINED = "und"

_PASSAGE_CHARS = 128
# Segments of this size are parsed in one vectorized pass. A phrase may span any number of segments.
_SEGMENT_BYTES = 256


def build_language_samples(
    labelled_docs: DataFrame, sample_chars: int = 1 << 17
) -> dict[str, str]:
    """Build a reference sample for each `lang`, using at most `sample_chars` characters in total.

    Texts are split into short passages, which are sampled by hash with the same limit for each
    language. The result depends only on `text` and `lang`, not on row order or duplicates. Rows
    with a null language or no letters contribute no passages, and empty input produces no samples.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    n_languages = texts.select("lang").distinct().count()
    passages_per_language = sample_chars // (_PASSAGE_CHARS + 1) // max(n_languages, 1)
    if not passages_per_language:
        raise ValueError(
            f"{sample_chars} characters are too few for {n_languages} languages"
        )

    passages = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}"), 0
    )
    passage_hash = xxhash64("passage")
    sampled_passages = (
        texts.select("lang", explode(passages).alias("passage"))
        .groupBy("lang", pmod(passage_hash, lit(passages_per_language)).alias("slot"))
        .agg(_normalize_letters(min_by("passage", passage_hash)))
    )
    passages_by_language: dict[str, list[str]] = {}
    for lang, _, passage in sorted(sampled_passages.collect()):
        passages_by_language.setdefault(lang, []).append(passage.strip())
    return {lang: " ".join(parts) for lang, parts in passages_by_language.items()}


def identify_languages(docs: DataFrame, samples: Mapping[str, str]) -> DataFrame:
    """Predict each document's language, using only its full text.

    Returns `doc_id`, `lang_pred`, `score` and `bits_per_byte`. `score` is the relative margin
    between the best and second-best costs: 0 for a tie, which is broken alphabetically, and 1 if
    `samples` has only one language. Texts that are null or have no letters get `und` with score 0,
    as do all texts if `samples` is empty. Rows with null or duplicate ids are preserved. Other
    columns are ignored, and empty input produces an empty result. No shuffle is required.
    """
    languages = sorted(samples)
    encoded_samples = [samples[lang].encode() for lang in languages] or [b""]
    parsers = WorkerSingleton(
        docs.sparkSession, lambda: [CrossParser(text) for text in encoded_samples]
    )
    labels = np.array([*languages, UNDETERMINED])

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            costs = _bits_per_byte(batch["text"], parsers.get())
            is_undetermined = ~batch["has_letter"].to_numpy(False) | (not languages)
            best, second_best = np.sort(
                np.vstack([costs, np.full(len(batch), np.inf)]), axis=0
            )[:2]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[
                        np.where(is_undetermined, -1, costs.argmin(axis=0))
                    ],
                    "score": np.where(is_undetermined, 0.0, 1 - best / second_best),
                    "bits_per_byte": pa.array(best, mask=is_undetermined),
                }
            )

    normalized_docs = docs.select(
        doc_id(),
        _normalize_letters(text_or_empty()).alias("text"),
        _has_letter(text_or_empty()).alias("has_letter"),
    )
    return normalized_docs.mapInArrow(
        identify_batches,
        "doc_id long, lang_pred string, score double, bits_per_byte double",
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_letters(text: Column) -> Column:
    """Lowercase `text` and keep only its alphabetic words, each surrounded by single spaces."""
    padded = concat(lit(" "), text, lit(" "))
    return lower(regexp_replace(padded, r"[^a-z\p{L}\p{M}]+", " "))


def _bits_per_byte(texts: pa.Array, parsers: Sequence[CrossParser]) -> np.ndarray:
    """Return a cost matrix with a row per parser and a column per text. Texts must be non-empty."""
    offsets, data = to_buffers(texts)
    segment_offsets, first_segments = split_ranges(offsets, _SEGMENT_BYTES)
    lengths = np.diff(segment_offsets)
    segments = np.full((len(lengths), _SEGMENT_BYTES), PADDING_BYTE, np.uint8)
    segments[np.arange(_SEGMENT_BYTES) < lengths[:, None]] = data
    columns = np.ascontiguousarray(segments.T)
    padding_lengths = _SEGMENT_BYTES - lengths
    is_continuation = np.ones(len(lengths), bool)
    is_continuation[first_segments[:-1]] = False
    phrase_counts = [
        parser.count_phrases(columns, is_continuation) - padding_lengths
        for parser in parsers
    ]
    # A phrase is encoded as a position in the sample or, if unmatched, as one of 256 literal bytes.
    phrase_bits = np.log2([parser.size + 256 for parser in parsers])
    return (
        sum_by_range(np.transpose(phrase_counts), first_segments) * phrase_bits
    ).T / np.diff(offsets)
