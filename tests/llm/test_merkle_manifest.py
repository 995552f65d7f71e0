import hashlib
from itertools import groupby

import pytest

from quotelake.llm.merkle_manifest import (
    read_manifest,
    verify_documents,
    write_manifest,
)
from tests.llm import corpus
from tests.llm.corpus import documents, to_sorted_tuples

# Sources with 1, 2, 3, 4 and 10 rows, whose names sort differently in UTF-8 and UTF-16.
ROWS = corpus.edge_case_rows() + [
    (100 * size + i, f"text {i}\nof {source}", "de", source)
    for source, size in {"": 1, "Z": 2, "é": 3, "￮": 4, "🙂": 10}.items()
    for i in range(size)
]


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, *n_chars):
    values = (
        doc_id,
        source,
        lang,
        *(n_chars or [None if text is None else len(text)]),
        text,
    )
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(digests, arity):
    """Return the Merkle root and each digest's proof (its sibling hashes from leaf to root)."""
    if len(digests) == 1:
        return digests[0], [[]]
    groups = [digests[i : i + arity] for i in range(0, len(digests), arity)]
    root, parent_proofs = tree([sha256_hex(*group) for group in groups], arity)
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def reference_proofs(stored_rows, rows_to_verify, arity=3):
    def sort_key(row):
        source_key = row[3] is not None, (row[3] or "").encode()
        return *source_key, row[0] is not None, row[0], hash_leaf(*row)

    source_groups = [
        list(rows)
        for _, rows in groupby(sorted(stored_rows, key=sort_key), lambda row: row[3])
    ]
    subtrees = [
        tree([hash_leaf(*row) for row in rows], arity) for rows in source_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    proofs_by_key = {}
    for rows, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(rows, proofs):
            for key in row[0], hash_leaf(*row):
                proofs_by_key.setdefault(
                    key, (hash_leaf(*row), subroot, proof + subroot_proof)
                )
    for row in rows_to_verify:
        digest = hash_leaf(*row)
        leaf, subroot, proof = (
            proofs_by_key.get(digest) or proofs_by_key.get(row[0]) or (None, None, [])
        )
        for left_siblings, right_siblings in proof:
            digest = sha256_hex(left_siblings, digest, right_siblings)
        yield row[0], leaf, subroot, root, proof, leaf and digest, bool(
            leaf
        ) and digest == root


def collect_proofs(spark, rows, manifest):
    result_df = verify_documents(
        corpus.with_conflicting_columns(documents(spark, rows)), manifest
    )
    return to_sorted_tuples(
        (*row[:4], list(map(tuple, row.proof)), *row[5:]) for row in result_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest") / "nodes")
    write_manifest(corpus.with_conflicting_columns(documents(spark, ROWS)), path)
    return read_manifest(spark, path)


def test_proofs_for_edge_case_and_tampered_rows_match_reference(spark, manifest):
    # These rows are deliberately tampered with.
    tampered_rows = [
        (0, "", "en", "site"),
        (100, "x", "de", ""),
        (50, "y", "en", "site"),
    ]
    tampered_rows += [
        (None, "z", None, None),
        (*ROWS[-1][:3], "moved"),
        (999, "unknown", "en", "site"),
    ]
    actual = collect_proofs(spark, ROWS + tampered_rows, manifest)
    assert actual == to_sorted_tuples(reference_proofs(ROWS, ROWS + tampered_rows))
    assert sum(row[-1] for row in actual) == len(ROWS)


def test_parent_digest_is_hash_of_its_children(manifest):
    nodes = {row.node: row for row in manifest.nodes.collect()}
    assert len(nodes) == manifest.nodes.count()
    (root,) = (node for node in nodes.values() if node.parent is None)
    assert (root.digest.hex(), root.n_leaves) == (manifest.root(), len(ROWS))
    for node in nodes.values():
        if node is not root:
            child_digests = node.earlier + node.digest + node.later
            assert nodes[node.parent].digest.hex() == sha256_hex(child_digests.hex())
    leaf_counts = {row.source: row.n_leaves for row in manifest.sources().collect()}
    assert leaf_counts == {None: 2, "": 1, "Z": 2, "site": 15, "é": 3, "￮": 4, "🙂": 10}


def test_verification_uses_recursive_cte_without_python_udfs(spark, manifest):
    result_df = verify_documents(documents(spark, []), manifest)
    assert "UnionLoop" in corpus.get_physical_plan(
        result_df
    ) and not corpus.uses_python_udf(result_df)
    assert result_df.collect() == []


def test_verifies_skewed_source_beyond_cte_recursion_row_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i * 7919 % 1000, "same", "en", "hot") for i in range(1000)]
    manifest = write_manifest(documents(session, rows), f"{tmp_path}/nodes", arity=8)
    assert collect_proofs(session, rows, manifest) == to_sorted_tuples(
        reference_proofs(rows, rows, arity=8)
    )


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    row = (7, "é", None, "web")
    manifest = write_manifest(documents(spark, [row]), f"{tmp_path}/nodes")
    leaf = sha256_hex("1:7", "3:web", "-", "1:1", "2:é")
    tampered_leaf = sha256_hex("1:7", "3:web", "---")
    assert collect_proofs(
        spark, [row, (7, None, None, "web")], manifest
    ) == to_sorted_tuples(
        [
            (7, leaf, leaf, leaf, [], leaf, True),
            (7, leaf, leaf, leaf, [], tampered_leaf, False),
        ]
    )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    manifest = write_manifest(documents(spark, []), f"{tmp_path}/nodes")
    assert manifest.root() is None
    assert collect_proofs(spark, [(1, "text")], manifest) == [
        (1, None, None, None, [], None, False)
    ]
