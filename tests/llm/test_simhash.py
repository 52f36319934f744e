import random

import numpy as np
import pytest
import xxhash

from draftwatch.llm import queries
from draftwatch.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
)
from draftwatch.llm.vantage_tree import (
    find_close_pairs,
    build_shard_tree,
    route_to_shards,
)
from tests.llm.support import (
    make_corpus,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_vault_path


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingle_starts = range(max(1, len(words) - 2)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_pairs(points, max_bits):
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_bits, 1)
    return sorted(sorted(pair) for pair in points[np.argwhere(is_close)].tolist())


def reference_groups(rows, max_bits=2):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {value: {value} for _, value in fingerprints}
    for left, right in reference_pairs(np.array(list(groups), np.uint64), max_bits):
        merged = groups[left] | groups[right]
        groups |= dict.fromkeys(merged, merged)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other in fingerprints
            if other in groups[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(ids, default=None)


def generate_clustered_points(count):
    """Generate random points and near-neighbor chains, with about a third clustered around one point."""
    rng, points = random.Random(count), [0, 2**64 - 1]
    while len(points) < count:
        center = rng.choice([rng.getrandbits(64), rng.choice(points), 12345])
        points.append(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return np.unique(np.array(points, np.uint64))


def test_query_matches_brute_force(spark):
    expected = reference_groups(read_sample_rows("documents", "doc_id", "text"))
    assert_rows(queries.near_duplicates(spark, sample_vault_path("sf0.001")), expected)


@pytest.mark.parametrize("max_bits", [1, 2, 5])
def test_sharded_search_finds_each_close_pair_exactly_once(max_bits):
    points = generate_clustered_points(3000)
    tree, num_shards = build_shard_tree(points[::10], 40)
    routed = list(route_to_shards(tree, points, np.ones(len(points), bool), max_bits))
    assert num_shards >= 7 and sum(
        is_primary.sum() for _, _, is_primary in routed
    ) == len(points)
    pair_batches = [
        pairs for _, *shard in routed for pairs in find_close_pairs(*shard, max_bits)
    ]
    assert sorted(map(sorted, np.hstack(pair_batches).T.tolist())) == reference_pairs(
        points, max_bits
    )


def test_cross_shard_replication_is_bounded():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    tree, num_shards = build_shard_tree(points[:4096], 64)
    sizes = [
        len(shard_points)
        for _, shard_points, _ in route_to_shards(
            tree, points, np.ones(len(points), bool), 2
        )
    ]
    assert (
        num_shards >= 64
        and sum(sizes) < 5 * len(points)
        and max(sizes) < len(points) / 5
    )


def test_pairs_are_exact_across_spark_tasks(spark):
    points = generate_clustered_points(1500)
    rows = [(value,) for value in [*points.view(np.int64).tolist() * 2, None]]
    pairs = find_similar_fingerprints(
        make_df(spark, rows, fingerprint="bigint"), shard_size=150
    ).collect()
    unsigned_pairs = [sorted(value % 2**64 for value in pair) for pair in pairs]
    assert sorted(unsigned_pairs) == reference_pairs(points, 2)


def test_edge_case_rows_and_transitive_duplicates_match_brute_force(spark):
    words = generate_text(9, 700).split()
    rows = edge_case_rows() + [
        (200 - n, " ".join(words[n : n + 600])) for n in range(80)
    ]
    groups = group_near_duplicates(
        with_clashing_columns(make_corpus(spark, rows)), max_bits=3
    )
    expected = list(reference_groups(rows, 3))
    assert_rows(groups, expected)
    assert len({row[2] for row in expected}) + 20 < len({row[1] for row in expected})


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    expected = [
        (2, text_a.upper()),
        (5, text_b),
        (None, text_c),
        (7, None),
        (5, "same id, other text"),
    ]
    duplicates = [(3, text_a), (None, text_a), (5, text_b), (None, text_c), (8, " \n")]
    docs = with_clashing_columns(make_corpus(spark, duplicates + expected))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_empty_table_yields_no_groups(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []
