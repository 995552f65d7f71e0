"""Quality rules by distribution divergence, from built-in functions only.

Prose in a language has a stable mix of character classes and of that language's commonest words.
Tables, keyword lists, shouting and symbol noise do not. References for both histograms are learnt
from trusted documents. A document is compared with those of one language by the Jensen-Shannon
distance (base 2, so from 0 to 1), and stays if both are near enough. Short texts have noisy
histograms, so the limits widen as texts get shorter, and below a minimum length a histogram is not
judged at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    percentile,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotelake.functions.arrays import nested_literal
from quotelake.llm.expressions import (
    bind_once,
    doc_id,
    run_lengths,
    text_or_empty,
    words,
)
from quotelake.llm.frames import (
    fits_broadcast,
    skew_safe_left_join,
    with_barrier_column,
)
from quotelake.llm.text_statistics import STATISTICS, with_text_statistics
from quotelake.session import checkpointed

MAX_LANGUAGES = 1000

# Small and caseless letters, white space, capitals, digits and sentence punctuation. What none of
# them matches is the last class.
_CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\s\p{Z}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
)
_CHARACTER_BINS = len(_CHARACTER_CLASSES) + 1
# Weights are whole numbers, so that their sums do not depend on the order of the rows.
_FULL_WEIGHT = 10_000
_REFERENCE_SCHEMA = (
    "lang: string, chars: array<double>, common: array<string>, words: array<double>"
)


@dataclass(frozen=True)
class LanguageReference:
    """The shares of the character classes, and of the `common` words followed by all others."""

    lang: str
    chars: list[float]
    common: list[str]
    words: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """The base rules, the greatest distances of a long text, and the least lengths to judge."""

    min_words: int = 50
    max_repeat_percent: int = 50
    char_distance: float = 0.15
    word_distance: float = 0.2
    judged_from_chars: int = 100
    judged_from_words: int = 80


def build_language_references(
    trusted: DataFrame,
    common_words: int = 16,
    min_words: int = 1000,
    max_copies: int = 8,
) -> list[LanguageReference]:
    """A reference for each `lang` with at least `min_words` words in all the `trusted` documents.

    Character shares are medians over documents, so stray junk barely moves them, and a text with
    very many copies counts as `max_copies`, so it cannot redefine its language. Words count as they
    are written, in long texts too; equally common ones are taken in alphabetical order. Rows
    without `lang` or without text add nothing, other columns are ignored, and an empty table gives
    no references. More than `MAX_LANGUAGES` are an error.
    """
    labelled = trusted.select(col("lang").cast("string"), text_or_empty().alias("text"))
    texts = _downweight_duplicates(
        labelled.filter("lang IS NOT NULL AND text != ''"), max_copies
    )
    occurrences = texts.select(
        "lang", "weight", explode(words(col("text"))).alias("word")
    )
    counts = checkpointed(
        occurrences.groupBy("lang", "word").agg(F.sum("weight").alias("count"))
    )
    sizes = counts.groupBy("lang").agg(F.sum("count").alias("size"))
    n_words = dict(
        sizes.filter(col("size") >= min_words * _FULL_WEIGHT).take(MAX_LANGUAGES + 1)
    )
    if len(n_words) > MAX_LANGUAGES:
        raise ValueError(f"references are held for at most {MAX_LANGUAGES} languages")
    is_known = col("lang").isin(*n_words)

    common: dict[str, dict[str, int]] = {lang: {} for lang in n_words}
    by_count = Window.partitionBy("lang").orderBy(desc("count"), "word")
    ranked = counts.filter(is_known & col("word").rlike(r"^[\p{L}\p{M}]+\z")).select(
        row_number().over(by_count).alias("rank"), "lang", "word", "count"
    )
    for _, lang, word, count in sorted(
        ranked.filter(col("rank") <= common_words).collect()
    ):
        common[lang][word] = count

    classified = with_barrier_column(
        texts.filter(is_known), "classes", _count_character_classes(col("text"))
    )
    # Whole thousandths keep the state of an exact median small.
    thousandths = [
        col("classes")[n] / length("text") * 1000 for n in range(_CHARACTER_BINS)
    ]
    medians = classified.groupBy("lang").agg(
        array([percentile(F.round(it), 0.5, col("weight")) for it in thousandths])
    )

    def reference(lang: str, chars: list[float]) -> LanguageReference:
        by_word = [*common[lang].values(), n_words[lang] - sum(common[lang].values())]
        return LanguageReference(
            lang,
            _normalize_counts(chars),
            list(common[lang]),
            _normalize_counts(by_word),
        )

    return [reference(*row) for row in sorted(medians.collect())]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Per row: `doc_id`, the counts of `with_statistics`, `base_failed`, `kept`, and both distances
    from the language that it is `judged_as`.

    That is its own `lang`. If this is null or has no reference, it is the one language that suits
    both histograms best, the first in alphabetical order in a tie. So no label evades the rules.

    A null or empty text has no words and fails the base rules; a long one is measured whole. A
    distance is null, and rejects nothing, if the text is too short for it or if there are no
    references. Null and repeated ids each keep their row. Other columns are ignored, and an empty
    table gives an empty result. Nothing is shuffled.
    """
    return _compute_assessment(docs, struct(doc_id()), references, limits).select(
        "row.*", "assessment.*"
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns unchanged."""
    return (
        _compute_assessment(docs, struct("*"), references, limits)
        .filter("assessment.kept")
        .select("row.*")
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """The distance between a histogram that is not empty and a distribution over the same bins."""

    def term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def distance(histogram: Column) -> Column:
        own = bind_once(
            _array_sum(histogram),
            lambda total: transform(histogram, lambda n: n / total),
        )
        terms = zip_with(own, shares, lambda p, q: term(p, q) + term(q, p))
        return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))

    return bind_once(counts, distance)


def _downweight_duplicates(texts: DataFrame, max_copies: int) -> DataFrame:
    """Add a `weight` by which a large group of copies counts as `max_copies` documents.

    A group shares the least hash of its sentences, which most near copies do too.
    """
    sentences = F.filter(split("text", r"\."), lambda it: octet_length(it) >= 40)
    least = array_min(transform(sentences, lambda it: xxhash64(it)))
    grouped = texts.withColumn("group", coalesce(least, xxhash64("text")))
    sizes = grouped.groupBy("group").agg(F.count("*").alias("n_rows"))
    weight = ceil(_FULL_WEIGHT * max_copies / col("n_rows"))
    large = checkpointed(
        sizes.filter(col("n_rows") > max_copies).withColumn("weight", weight)
    )
    if fits_broadcast(large):
        sized = grouped.join(broadcast(large), "group", "left")
    else:
        numbered = checkpointed(
            grouped.withColumn("row", monotonically_increasing_id())
        )
        sized = skew_safe_left_join(numbered, large, "group", "row")
    return sized.select(
        *texts.columns, coalesce("weight", lit(_FULL_WEIGHT)).alias("weight")
    )


def _compute_assessment(
    docs: DataFrame,
    row: Column,
    references: Sequence[LanguageReference],
    limits: QualityThresholds,
) -> DataFrame:
    """The structs `row`, carried along, and `assessment`."""
    languages = nested_literal(
        [asdict(it) for it in references], f"array<struct<{_REFERENCE_SCHEMA}>>"
    )
    vocabulary = sorted({word for it in references for word in it.common})
    lang, n_words = col("lang"), col("n_words")
    own = F.filter(languages, lambda it: it["lang"] == lang)
    candidates = when(lang.isin(*(it.lang for it in references)), own).otherwise(
        languages
    )

    def distances(language: Column) -> Column:
        enough_chars = length("text") >= max(limits.judged_from_chars, 1)
        enough_words = n_words >= max(limits.judged_from_words, 1)
        return array(
            when(
                enough_chars, jensen_shannon_distance(col("classes"), language["chars"])
            ),
            when(enough_words, _word_js_distance(col("common"), n_words, language)),
        )

    def fit(language: Column, found: Column) -> Column:
        # The characters of one word are alike, so words are the samples of both histograms.
        strain = greatest(
            found[0]
            / _adjust_limit_for_sample_size(
                limits.char_distance, size(language["chars"]), n_words
            ),
            found[1]
            / _adjust_limit_for_sample_size(
                limits.word_distance, size(language["words"]), n_words
            ),
        )
        return struct(
            strain.alias("strain"),
            language["lang"].alias("judged_as"),
            found[0].alias("char_distance"),
            found[1].alias("word_distance"),
        )

    rows = docs.select(
        row.alias("row"), lang.cast("string"), text_or_empty().alias("text")
    )
    rows = with_barrier_column(
        with_text_statistics(rows), "classes", _count_character_classes(col("text"))
    )
    rows = with_barrier_column(
        rows, "common", _count_vocabulary_words(col("words"), vocabulary)
    )
    fits = zip_with(candidates, transform(candidates, distances), fit)
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    rows = with_barrier_column(rows, "best", array_min(fits)).withColumn(
        "base_failed", (n_words < limits.min_words) | repetitive
    )
    kept = ~(col("base_failed") | (col("best.strain") > 1)).eqNullSafe(True)
    found = (f"best.{name}" for name in ("char_distance", "word_distance", "judged_as"))
    fields = (*STATISTICS, "base_failed", kept.alias("kept"), *found)
    return with_barrier_column(rows, "assessment", struct(*fields))


def _adjust_limit_for_sample_size(
    limit: float, bins: Column, samples: Column
) -> Column:
    """`limit`, with room for twice the divergence that chance gives so few samples on average."""
    by_chance = (bins - 1) / (8 * math.log(2)) / greatest(samples, lit(1))
    return sqrt(limit**2 + 2 * by_chance)


def _count_character_classes(text: Column) -> Column:
    """The number of characters in each class.

    Spaces and a-z, the bulk of most texts, are counted first; the patterns see only the rest.
    """

    def counts(rest: Column) -> Column:
        letters, blanks, *others = (
            length(rest) - length(regexp_replace(rest, pattern, ""))
            for pattern in _CHARACTER_CLASSES
        )
        return bind_once(
            length(replace(text, lit(" "))),
            lambda unspaced: array(
                letters + unspaced - length(rest),
                blanks + length(text) - unspaced,
                *others,
            ),
        )

    classified = bind_once(regexp_replace(text, "[a-z ]+", ""), counts)
    return bind_once(classified, lambda it: _append_other_count(it, length(text)))


def _count_vocabulary_words(all_words: Column, vocabulary: Sequence[str]) -> Column:
    """A map from the words of `vocabulary` that are among `all_words` to how often they are."""
    found = sort_array(F.filter(all_words, lambda word: word.isin(*vocabulary)))
    return bind_once(
        found, lambda it: map_from_arrays(array_distinct(it), run_lengths(it))
    )


def _word_js_distance(counts: Column, n_words: Column, language: Column) -> Column:
    common = transform(language["common"], lambda word: coalesce(counts[word], lit(0)))
    histogram = bind_once(common, lambda it: _append_other_count(it, n_words))
    return jensen_shannon_distance(histogram, language["words"])


def _append_other_count(counts: Column, total: Column) -> Column:
    return concat(counts, array(total - _array_sum(counts)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Sequence[float]) -> list[float]:
    total = sum(counts) or 1
    return [count / total for count in counts]
