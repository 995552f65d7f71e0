import hashlib
import random
from collections import defaultdict

from quotelake.llm.line_dedup import compute_line_frequencies, remove_boilerplate
from tests.llm import corpus
from tests.llm.corpus import documents, to_sorted_tuples, generate_text, split_words


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and split_words(line):
                sites_by_line[line].add(site)
    for doc_id, text, lang, site in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if len(sites_by_line[line]) < min_sites]
        cleaned_text = None if text is None else "\n".join(kept_lines)
        n_chars = None if text is None else len(cleaned_text)
        yield doc_id, cleaned_text, lang, site, n_chars, len(lines) - len(kept_lines)


def test_removes_only_lines_on_at_least_min_distinct_sites(spark):
    rows = [
        (1, "menu\nown\n\nmenu\nlocal", "en", "a"),
        (2, "local\n\nmenu\ntwo sites", "en", "a"),
        (3, "menu", "en", "b"),
        (4, "two sites\n\nmenu\nMenu\nmenu \n", "en", "c"),
        (5, "menu\ntwo sites\nlocal", "en", None),
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=3)
    assert [(row.text, row.n_chars) for row in cleaned_df.sort("doc_id").collect()] == [
        ("own\n\nlocal", 10),
        ("local\n\ntwo sites", 16),
        ("", 0),
        ("two sites\n\nMenu\nmenu \n", 22),
        ("two sites\nlocal", 15),
    ]
    assert not corpus.uses_python_udf(cleaned_df)


def test_spare_copies_keeps_one_duplicate_intact(spark):
    rows = [
        (1, "menu\n\nstory", "en", "a"),
        (2, "menu\nstory", "en", "b"),
        (3, "menu\nown"),
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows), 2, count_as="n", spare_copies=True
    )
    assert [(row.text, row.n) for row in cleaned_df.sort("doc_id").collect()] == [
        ("menu\n\nstory", 0),
        ("", 2),
        ("own", 1),
    ]


def test_syndicated_article_is_kept_once_and_fragments_are_dropped(spark):
    lines = [generate_text(seed, 60) for seed in range(8)]
    rows = [
        (n, "\n".join([f"Posted by user {n}", *lines]), "en", f"site {n}")
        for n in range(1, 7)
    ]
    excerpt_row = (0, lines[0], "en", "site 0")
    short_row = (None, "Never long.", "en", None)
    docs = corpus.with_conflicting_columns(
        documents(spark, [*rows, rows[3], excerpt_row, short_row])
    )
    cleaned_df = remove_boilerplate(docs, spare_copies=True, min_words=50)
    assert to_sorted_tuples(row[:4] for row in cleaned_df.collect()) == [
        rows[0],
        short_row,
    ]
    assert not corpus.uses_python_udf(cleaned_df)


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(1)
    lines = ["", " ", *(f"line {n}" for n in range(150))]
    sites = [None, *"abcdefghij"]
    rows = corpus.edge_case_rows() + [
        (
            rng.choice([None, 1, n]),
            "\n".join(rng.choices(lines, k=8)),
            "en",
            rng.choice(sites),
        )
        for n in range(120)
    ]
    rows += [*rows[-5:], (0, "\n".join(rng.choices(lines, k=50_000)), "en", "a")]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_boilerplate(docs, count_as="n_removed")
    actual = cleaned_df.collect()
    assert to_sorted_tuples((*row[:5], row[-1]) for row in actual) == to_sorted_tuples(
        reference_line_dedup(rows, 5)
    )
    assert cleaned_df.columns[:-1] == docs.columns
    assert {row[5:-1] for row in actual} == {tuple(docs.columns[5:])}


def test_counts_near_threshold_are_exact_despite_sketch_error(spark):
    site_counts = [20, *range(290, 311), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            "en",
            f"site {site}",
        )
        for site in range(900)
    ]
    frequencies = compute_line_frequencies(
        documents(spark, rows), min_sites=300, sketch_bits=8
    ).collect()
    by_hash = {bytes(row.line_hash): row for row in frequencies}
    actual = [
        by_hash[hashlib.md5(f"on {n} sites".encode()).digest()] for n in site_counts
    ]
    assert [row.is_boilerplate for row in actual] == [n >= 300 for n in site_counts]
    assert [row.n_sites for row in actual if row.is_exact] == site_counts[1:-1]
    assert actual[-1].n_sites != 900


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
