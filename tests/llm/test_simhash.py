import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from quotelake.llm import vantage_tree
from quotelake.llm.components import connected_components
from quotelake.llm.frames import MAX_HOT_KEYS, skew_safe_left_join
from quotelake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import corpus
from tests.llm.corpus import documents, to_sorted_tuples, generate_text, split_words


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(points, max_distance):
    """Label each point with the smallest index in its component, comparing all pairs."""
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    labels = np.arange(len(points))
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    return labels


def generate_cluster(count, flip_rate):
    """Generate distinct points by flipping each bit of a centre with probability `flip_rate`."""
    rng = np.random.default_rng(1)
    flips = np.packbits(rng.random(64 * count) < flip_rate).view(np.uint64)
    return rng.permutation(np.unique(flips)) ^ np.uint64(0xF00DFACE12345678)


def generate_clustered_points():
    """Generate two dense clusters plus chains whose consecutive points differ by 1 to 5 bits."""
    rng = random.Random(1)
    points = [rng.getrandbits(12) for _ in range(900)] + generate_cluster(
        1500, 0.06
    ).tolist()
    for _ in range(400):
        points.append(rng.getrandbits(64))
        for _ in range(rng.randrange(10)):
            flipped = rng.sample(range(64), rng.randint(1, 5))
            points.append(points[-1] ^ sum(1 << n for n in flipped))
    return np.unique(np.array(points, np.uint64).view(np.int64)).view(np.uint64)


def generate_near_duplicate_rows():
    """Generate edge-case rows plus chains of texts that each change one word of the previous text."""
    rng = random.Random(1)
    rows = corpus.edge_case_rows()
    for chain in range(6):
        words = generate_text(chain, 200).split()
        for _ in range(10):
            words[rng.randrange(200)] = "changed"
            rows.append((rng.randrange(100, 10**6), " ".join(words), "en", "site"))
    return rows


@pytest.mark.parametrize("reach", [0, 3, 6])
def test_tree_near_pairs_match_brute_force(reach):
    points = generate_clustered_points()
    is_near = np.triu(np.bitwise_count(points[:, None] ^ points) <= reach, 1)
    actual = {
        pair
        for pairs in vantage_tree.find_near_pairs(points, reach)
        for pair in zip(*pairs)
    }
    assert actual == set(zip(*np.nonzero(is_near)))
    assert np.array_equal(
        vantage_tree.find_connected_components(points, reach),
        reference_connected_components(points, reach),
    )


@pytest.mark.parametrize("flip_rate", [0.5, 0.1])
def test_tree_limits_shard_size_and_comparisons_even_in_dense_cluster(flip_rate):
    points = generate_cluster(50_000, flip_rate)
    zero_bounds = np.zeros_like(points)
    tree = vantage_tree.fit_tree(
        points[:3000], zero_bounds[:3000], reach=3, leaf_size=50
    )
    primaries = [
        routed[bounds == 0]
        for _, routed, bounds in vantage_tree.route_points(tree, points, zero_bounds, 3)
    ]
    assert np.array_equal(np.sort(np.concatenate(primaries)), np.sort(points))
    assert max(map(len, primaries)) < len(points) / 20

    def comparison_ratio(subset):
        comparisons = sum(
            len(members) * len(primary)
            for members, primary in vantage_tree.iter_leaves(subset, 3)
        )
        return comparisons / len(subset) ** 2

    assert comparison_ratio(points) < min(1 / 10, comparison_ratio(points[:5000]) / 2.5)


@pytest.mark.parametrize("max_shrink", [64, 4])
def test_one_and_three_level_sharding_preserve_connectivity(spark, max_shrink):
    points = generate_clustered_points()
    values = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges_df = vantage_tree.build_hamming_edges(fingerprints_df, 3, 100, max_shrink)
    roots = dict(connected_components(edges_df).collect())
    assert [roots.get(v, v) for v in values] == [
        values[n] for n in reference_connected_components(points, 3)
    ]


def test_multi_level_shards_are_small_and_independent_of_partitioning(spark):
    def collect_assignments(num_partitions):
        df = spark.range(0, 30_000, 1, num_partitions).select(
            xxhash64("id").alias("fingerprint")
        )
        rows = vantage_tree.assign_shards(
            df, 3, shard_size=1000, max_shrink=6
        ).toArrow()
        return rows.sort_by([("shard", "ascending"), ("fingerprint", "ascending")])

    rows = collect_assignments(1)
    assert rows == collect_assignments(7)
    primaries = rows.filter(rows["bounds"].to_numpy() == 0)
    assert len(primaries) == len(primaries["fingerprint"].unique()) == 30_000
    assert np.unique(primaries["shard"], return_counts=True)[1].max() < 2000


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 999)),
        (-5, -5),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    expected = dict.fromkeys(range(200), 0) | dict.fromkeys(range(300, 1000), 300)
    assert dict(components_df.collect()) == expected


def test_skew_safe_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4 * MAX_HOT_KEYS).selectExpr("id", "id * (id % 2) AS key")
    lookup_df = (
        skewed_df.filter("key != 1").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    joined_df = skew_safe_left_join(
        skewed_df, lookup_df.withColumn("value", -col("key")), "key", "id"
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.value == (None if row.key == 1 else -row.key) for row in actual)
    assert len(actual) == 4 * MAX_HOT_KEYS
    assert np.bincount([row.task for row in actual]).max() < len(actual) / 6


def test_edge_case_groups_match_brute_force(spark):
    rows = generate_near_duplicate_rows()
    fingerprints = np.array([reference_simhash(row[1]) for row in rows], np.uint64)
    groups = reference_connected_components(fingerprints, 3).tolist()
    min_doc_ids = {
        group: min(
            (
                {row[0] for row, row_group in zip(rows, groups) if row_group == group}
                - {None}
            )
            or [None]
        )
        for group in groups
    }
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    assert to_sorted_tuples(near_duplicate_groups(docs).collect()) == to_sorted_tuples(
        zip(
            (row[0] for row in rows),
            fingerprints.view(np.int64).tolist(),
            map(min_doc_ids.get, groups),
        )
    )

    deduped_df = drop_near_duplicates(docs)
    actual = deduped_df.collect()
    group_by_text = {row[1]: group for row, group in zip(rows, groups)}
    assert sorted((group_by_text[row.text], row.doc_id) for row in actual) == sorted(
        min_doc_ids.items()
    )
    assert deduped_df.columns == docs.columns and {row[5:] for row in actual} == {
        tuple(docs.columns[5:])
    }


def test_empty_input_yields_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
