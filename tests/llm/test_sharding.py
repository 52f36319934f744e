import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id

from draftwatch.llm import queries
from draftwatch.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    find_shard_moves,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, physical_plan, sample_vault_path, settings


def reference_shard(key, weights):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(struct.pack("<Q", key_hash), 42)

    def score_shard(shard):
        shard_hash = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed)
        return weights[shard] / -math.log(((shard_hash >> 12) + 0.5) / 2**52)

    return max(weights, key=score_shard)


def reference_layout(rows):
    for key, text in rows:
        content = (text or "").encode()
        shards = [
            reference_shard(key, uniform_shard_weights(num_shards))
            for num_shards in (40, 41)
        ]
        yield key, len(content) + 16, zlib.crc32(content), "key", *shards


def assert_slots_have_no_gaps(layout):
    slots_by_shard = defaultdict(list)
    for row in layout.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_matches_reference_rendezvous_hashing_without_python_udfs(spark):
    layout = queries.shard_layout(spark, sample_vault_path("sf0.01"))
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert_rows(layout.drop("slot"), reference_layout(rows))
    assert_slots_have_no_gaps(layout)
    assert not any(
        operator in physical_plan(layout)
        for operator in ("Python", "Arrow", "SinglePartition")
    )


def test_query_handles_edge_case_rows(spark, tmp_path):
    with_clashing_columns(make_corpus(spark, edge_case_rows())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    layout = queries.shard_layout(spark, str(tmp_path))
    assert_rows(layout.drop("slot"), reference_layout(edge_case_rows()))
    assert_slots_have_no_gaps(layout)


def test_resharding_overwrites_assignments_and_preserves_other_columns(spark):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    layout = assign_shards(
        assign_shards(docs, uniform_shard_weights(9)),
        uniform_shard_weights(2),
        stripes=3,
    )
    assert layout.columns == [*docs.columns, "shard", "slot"]
    assert_rows(layout.drop("shard", "slot"), docs.collect())
    assert_slots_have_no_gaps(layout)


def test_assignments_are_independent_of_partitioning_and_integer_key_type(spark):
    keys = spark.range(500).toDF("doc_id")
    int_keys = keys.repartition(7).select(col("doc_id").cast("int"))
    expected = assign_shards(keys, uniform_shard_weights(3)).collect()
    assert_rows(assign_shards(int_keys, uniform_shard_weights(3)), expected)


def test_slot_assignment_distributes_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("draftwatch.llm.sharding.CROWDED_ROWS", 100)
    keys = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        layout = assign_shards(keys, uniform_shard_weights(4), stripes=64)
        assert_slots_have_no_gaps(layout)
        rows = layout.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 9000 / 4


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1.0, 8: 2.0, 20: 5.0}
    shards = spark.range(40_000).select(rendezvous_shard(col("id"), weights))
    for shard, count in Counter(row[0] for row in shards.collect()).items():
        assert count == pytest.approx(5000 * weights[shard], rel=0.05)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (uniform_shard_weights(11), "to_shard", 10, 1 / 11),
        (uniform_shard_weights(9), "from_shard", 9, 1 / 10),
        (uniform_shard_weights(10) | {4: 2.0}, "to_shard", 4, 2 / 11 - 1 / 10),
    ],
)
def test_rebalancing_minimizes_data_movement(spark, after, side, shard, share):
    moves = find_shard_moves(
        spark.range(20_000), uniform_shard_weights(10), after, key="id"
    ).collect()
    assert {row[side] for row in moves} == {shard}
    assert len(moves) == pytest.approx(20_000 * share, rel=0.1)


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: 1.0, 1: math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard(lit(1), weights)


def test_empty_table_yields_empty_layout(spark):
    assert (
        assign_shards(make_corpus(spark, []), uniform_shard_weights(4)).collect() == []
    )
