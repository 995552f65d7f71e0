"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotelake.llm.tokenizing import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Per language: its stopwords, and the syllables used to generate all other words.
LANGUAGES = {
    "en": (
        "the of and to a in is that it for",
        "th er on an re he in ed nd ha at ing tion ly",
    ),
    "de": (
        "der die und in den von zu das mit für",
        "sch ein ung keit ver ge be lich ü ß tz au",
    ),
    "fr": (
        "de la le et les des en un du une",
        "eau oi ou aux é è ment que elle ier ç vi",
    ),
    "es": (
        "el los que y se del las por con una",
        "ción ado ñ ez os ía rr ja mi ar bo lli",
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  leading and   trailing \n\n spaces   and  wide　 ones\x85 too\x1c x ",
    "It's they'll I'M don't 'tis x'ed a.'s 1's end<|endoftext|>start <|startoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ǅ STRASSE ß é ́x a≠ 한국어 日本語の文章。🙂👍🏽 \x00 nul",
    "12345 67.8% $9 #1 <a|b> *&",
    "x" * 5000,
]


def generate_text(seed, n_words=120, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    stopwords, syllables = (entry.split() for entry in LANGUAGES[lang])

    def generate_word():
        if rng.random() < 0.35:
            return rng.choices(
                stopwords, [1 / rank for rank in range(1, len(stopwords) + 1)]
            )[0]
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    sentences = (" ".join(words[i : i + 12]) for i in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    with_defaults = [(*row, *("en", "site")[len(row) - 2 :]) for row in rows]
    with_n_chars = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(with_n_chars, 3), SCHEMA
    )


def edge_case_rows():
    """Return rows with unusual and very long texts, nulls in every column, and duplicates.

    The duplicates cover both a duplicate id with different texts and an exact duplicate row.
    """
    return [
        *((doc_id, text, "en", "site") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (-(2**62), generate_text("long", 30_000), "en", "site"),
        (None, generate_text("no id"), None, None),
        (None, None, None, None),
        (50, generate_text("same id"), "en", "site"),
        (50, generate_text("other text"), "en", "site"),
        (2**62 + 1, generate_text("twice"), "en", "site"),
        (2**62 + 1, generate_text("twice"), "en", "site"),
    ]


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "row_key Row_Key_ row words windows classes assessment kept n_words fingerprint root nth "
        "component_id removed_lines line line_hash site n_rows copies rate n_tokens ids start "
        "score lang_pred fingerprint_words fingerprint_kmers digest header_ _salt _hot a.b"
    )
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names.split()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _reference_encoder(file):
    if file.endswith(".model"):
        return SentencePieceProcessor(model_proto=read_tokenizer(file)).encode
    tokenizer = Tokenizer.from_str(read_tokenizer(file))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_ids(text, file=BYTE_BPE):
    return _reference_encoder(file)(text or "")


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df)))
