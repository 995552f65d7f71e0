"""A Merkle manifest: a root digest for a dataset and a short inclusion proof for each row.

Each source's rows form a Merkle tree, and the per-source subroots form a top-level tree, so changing
a source affects only its subroot and that subroot's ancestors. Levels are built by grouping
consecutive nodes, and each node is stored as a row with its parent id and sibling digests. A
recursive CTE traverses from each leaf to the root, several levels per step. Each step emits its
siblings as a separate proof row and carries forward only the running digest, so shuffled rows do
not grow with the length of the path.

Digests are SHA-256. They are stored as bytes, but always hashed and returned as lowercase hex.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from quotelake.llm.expressions import doc_id
from quotelake.llm.frames import skew_safe_left_join
from quotelake.operators.ordered import with_preceding_aggregates
from quotelake.session import checkpointed, checkpoint_with_metrics

HASHED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_SCHEMA = (
    "node long, digest binary, n_leaves long, is_leaf boolean, doc_id long, is_subroot boolean, "
    "source string, parent long, parent_leaves long, earlier binary, later binary"
)
_DIGEST_BYTES = 32
# A parent's id is its first child's id plus one, so leaf ids are spaced apart to avoid collisions.
_MAX_TREE_HEIGHT = 128
# Nodes near the root are hot join keys, so each node is replicated once per this many leaves.
_LEAVES_PER_REPLICA = 128
# Each step of a recursive CTE shuffles all its rows twice, so follow several parent links per step.
_LINKS_PER_STEP = 3

_PROOF_PATH_SQL = """
WITH RECURSIVE climb AS (
    SELECT claim, 0 AS step, parent, parent_copies, subroot, siblings,
           aggregate(siblings, leaf,
               (own, it) -> unhex(sha2(lower(hex(it.earlier || own || it.later)), 256))) AS folded
    FROM {leaves}
    UNION ALL
    SELECT claim, step + 1, node.parent, node.parent_copies, node.subroot, node.siblings,
           aggregate(node.siblings, folded,
               (own, it) -> unhex(sha2(lower(hex(it.earlier || own || it.later)), 256)))
    FROM climb JOIN {inner_nodes} AS node
      ON node.node = climb.parent AND node.copy = pmod(xxhash64(claim), climb.parent_copies)
)
SELECT claim, step, siblings, subroot, IF(parent IS NULL, folded, NULL) AS folded_root
FROM climb LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """The persisted nodes of a dataset's Merkle trees.

    Each row has `node` and `parent` ids (`parent` is null for the root), a `digest`, and the digests
    of its left (`earlier`) and right (`later`) siblings. Leaves also have a `doc_id`, and subroots
    a `source`.
    """

    nodes: DataFrame

    def root(self) -> str | None:
        """Return the root digest, or None if the dataset is empty."""
        root_rows = (
            self.nodes.filter("parent IS NULL").select(_to_hex("digest")).collect()
        )
        return root_rows[0][0] if root_rows else None

    def sources(self) -> DataFrame:
        """Return `source`, `n_leaves` and `subroot` for each source, for diffing two manifests."""
        subroots = self.nodes.filter("is_subroot")
        return subroots.select("source", "n_leaves", _to_hex("digest").alias("subroot"))


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    return Manifest(spark.read.schema(_NODE_SCHEMA).parquet(path))


def write_manifest(
    docs: DataFrame, path: str, columns: Sequence[str] = HASHED_COLUMNS, arity: int = 3
) -> Manifest:
    """Build the manifest of `docs` and write it to a new directory at `path`.

    Each leaf hashes `columns`, serialized as `-` if null and otherwise as the UTF-8 byte length, `:`
    and the value. Null and empty strings therefore differ, and long values are not truncated. Leaves
    are sorted by `doc_id` within each source, and subroots by source, nulls first. Until one node
    remains, each group of `arity` consecutive nodes is hashed into a parent, including a final
    partial group, even if it has only one node.

    Every row becomes a leaf, including duplicates; ties on id are ordered by digest. Other columns
    are ignored, and empty input produces no nodes. Sources may be arbitrarily skewed in size.
    """
    if arity < 2:
        raise ValueError("a node has room for at least two children")
    leaves = docs.select(
        doc_id(),
        col("source").cast("string").alias("tree"),
        _hash_leaf(columns).alias("digest"),
        lit(1).cast("long").alias("n_leaves"),
        lit(True).alias("is_leaf"),
    )
    ids = {"node": monotonically_increasing_id() * _MAX_TREE_HEIGHT}
    lower_nodes, subroots = _build_trees(
        _numbered(leaves, ["doc_id", "digest"], **ids), arity
    )
    subroot_columns = {"source": col("tree"), "tree": lit(""), "is_subroot": lit(True)}
    upper_nodes, root = _build_trees(
        _numbered(subroots.withColumns(subroot_columns), ["source"]), arity
    )
    nodes = (
        _union_by_name([lower_nodes, upper_nodes, root])
        .drop("tree")
        .fillna(False, ["is_leaf", "is_subroot"])
    )
    nodes.write.parquet(path)
    return read_manifest(docs.sparkSession, path)


def verify_documents(
    docs: DataFrame, manifest: Manifest, columns: Sequence[str] = HASHED_COLUMNS
) -> DataFrame:
    """Verify each row of `docs`, which may be any subset of the dataset, against `manifest`.

    The result has `doc_id`; the manifest's `leaf`, `subroot` and `root`; `proof`, the `earlier` and
    `later` siblings at each level from leaf to root; `folded_root`, the root recomputed from the
    row's current values and its proof; and `verified`, whether `folded_root` equals `root`.

    A row is matched to an identical leaf or, if it was modified, to a leaf with the same id. Id
    matching is null-safe, and the first leaf is used if several match. A row with an unknown id has
    no leaf, proof or `folded_root`, and fails verification. Duplicate rows are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    nodes = manifest.nodes
    root = lit(manifest.root()).cast("string")
    matches = _match_rows_to_leaves(
        docs.select(doc_id(), _hash_leaf(columns).alias("leaf")),
        nodes.filter("is_leaf"),
    )
    proof_steps = docs.sparkSession.sql(
        _PROOF_PATH_SQL,
        leaves=matches.filter("node IS NOT NULL").select(
            "claim", "leaf", *_parent_link_columns()
        ),
        inner_nodes=_steps(nodes.filter("NOT is_leaf")),
    )
    match_metadata = matches.select("claim", "doc_id", "repeats", "digest")
    step = when(col("step").isNotNull(), struct("step", "siblings"))
    proof = transform(
        flatten(sort_array(collect_list(step))["siblings"]),
        lambda siblings: struct(
            *(_to_hex(siblings[side]).alias(side) for side in ("earlier", "later"))
        ),
    )
    return (
        _union_by_name([proof_steps, match_metadata])
        .repartition("claim")
        .groupBy("claim")
        .agg(
            F.max("doc_id").alias("doc_id"),
            _to_hex(F.max("digest")).alias("leaf"),
            _to_hex(F.max("subroot")).alias("subroot"),
            root.alias("root"),
            proof.alias("proof"),
            _to_hex(max_by("folded_root", "step")).alias("folded_root"),
            F.max("repeats").alias("repeats"),
        )
        .withColumn("verified", (col("folded_root") == col("root")).eqNullSafe(True))
        .withColumn("repeats", explode(sequence(lit(1), "repeats")))
        .drop("claim", "repeats")
    )


def _hash_leaf(columns: Sequence[str]) -> Column:
    values = (col(name).cast("string") for name in columns)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return unhex(
        sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)
    )


def _numbered(nodes: DataFrame, order: Sequence[str], **ids: Column) -> DataFrame:
    """Add `place`, each node's zero-based index within its `tree`.

    Nodes are range-partitioned so that a large tree is indexed in parallel.
    """
    partitioned = checkpointed(nodes).repartitionByRange("tree", *order)
    sorted_nodes = partitioned.sortWithinPartitions("tree", *order)
    materialized = checkpointed(
        sorted_nodes.withColumns({"range": spark_partition_id(), **ids})
    )
    indexed = with_preceding_aggregates(
        materialized, ["tree"], order, col("range"), place=(F.sum, lit(1))
    )
    return indexed.drop("range").fillna(0, ["place"])


def _build_trees(level: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build trees bottom-up from indexed nodes, returning the non-root nodes and the roots."""
    group_index = expr(f"place div {arity}").alias("place")
    first_child = col("members")[0]
    has_parent = (col("place") > 0) | (size("members") > 1)
    digests = concat(
        *(coalesce(get("members", i).digest, lit(b"")) for i in range(arity))
    )
    link_columns = {
        "parent": first_child.node + 1,
        "parent_leaves": col("n_leaves"),
        "earlier": substr(digests, lit(1), col("nth") * _DIGEST_BYTES),
        "later": substr(digests, (col("nth") + 1) * _DIGEST_BYTES + 1),
    }
    n_partitions = int(level.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels, has_next_level = [], True
    while has_next_level:
        member = struct(
            "place", *(name for name in level.columns if name not in ("tree", "place"))
        )
        grouped = level.groupBy("tree", group_index).agg(
            sort_array(collect_list(member)).alias("members"),
            F.sum("n_leaves").alias("n_leaves"),
        )
        sibling_groups, (has_next_level,) = checkpoint_with_metrics(
            grouped, count_if(has_parent)
        )
        # Each level is smaller than the last, so coalesce to reduce the number of tasks and files.
        sibling_groups = sibling_groups.coalesce(
            math.ceil(n_partitions / arity ** len(levels))
        )
        levels.append(
            sibling_groups.select("*", posexplode("members").alias("nth", "member"))
            .select(
                "tree",
                "member.*",
                *(
                    when(has_parent, link_columns[name]).alias(name)
                    for name in link_columns
                ),
            )
            .drop("place")
        )
        level = sibling_groups.filter(has_parent).select(
            "tree",
            "place",
            link_columns["parent"].alias("node"),
            unhex(sha2(_to_hex(digests), 256)).alias("digest"),
            "n_leaves",
        )
    nodes = _union_by_name(levels)
    return nodes.filter("parent IS NOT NULL"), nodes.filter("parent IS NULL").drop(
        *link_columns
    )


def _match_rows_to_leaves(hashed_docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Deduplicate `hashed_docs`, adding a unique `claim` id and the matching leaf's columns."""
    leaf_struct = struct(
        "node", "digest", "is_subroot", "parent", "parent_leaves", "earlier", "later"
    )
    manifest_leaves = leaves.select(
        "doc_id", col("digest").alias("leaf"), leaf_struct.alias("place")
    )
    merged = checkpointed(
        _union_by_name([hashed_docs, manifest_leaves])
        .groupBy(struct("doc_id").alias("id"), "leaf")
        .agg(
            count_if(col("place").isNull()).alias("repeats"),
            F.min("place").alias("place"),
        )
    )
    is_unmatched = col("place").isNull()
    leaves_by_id = merged.groupBy("id").agg(
        count_if(is_unmatched).alias("n_rows"), F.min("place").alias("place")
    )
    unmatched = merged.filter(is_unmatched).drop("place")
    id_matches = skew_safe_left_join(
        unmatched, checkpointed(leaves_by_id.filter("n_rows > 0")), "id", "leaf"
    )
    matches = merged.filter(~is_unmatched & (col("repeats") > 0)).unionByName(
        id_matches
    )
    match_id = monotonically_increasing_id().alias("claim")
    return checkpointed(
        matches.select(match_id, "id.doc_id", "leaf", "repeats", "place.*")
    )


def _steps(inner_nodes: DataFrame) -> DataFrame:
    """Precompute each node's ancestor `_LINKS_PER_STEP` levels up and the siblings along that path.

    Returns one row per node replica.
    """
    steps = inner_nodes.select("node", "n_leaves", *_parent_link_columns())
    links = inner_nodes.select(
        col("node").alias("parent"), struct(*_parent_link_columns()).alias("next")
    )
    for _ in range(_LINKS_PER_STEP - 1):
        steps = steps.join(links, "parent", "left").selectExpr(
            "node",
            "n_leaves",
            "next.parent",
            "next.parent_copies",
            "nvl(subroot, next.subroot) AS subroot",
            "nvl(siblings || next.siblings, siblings) AS siblings",
        )
    replica_index = explode(sequence(lit(0), _replica_count("n_leaves") - 1))
    return checkpointed(steps).withColumn("copy", replica_index)


def _parent_link_columns() -> list[Column | str]:
    return [
        "parent",
        _replica_count("parent_leaves").alias("parent_copies"),
        expr("if(is_subroot, digest, NULL) AS subroot"),
        expr("if(parent IS NULL, array(), array(struct(earlier, later))) AS siblings"),
    ]


def _replica_count(leaf_count_column: str) -> Column:
    return ceil(col(leaf_count_column) / _LEAVES_PER_REPLICA)


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
