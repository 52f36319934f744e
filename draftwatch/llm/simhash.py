"""Group near duplicates by an exact search over their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so any number of copies is a single point. The top levels of
a vantage-point tree, built from a bounded sample, partition the distinct fingerprints into shards
and replicate those near a boundary. Each shard builds the rest of the tree to find its close
pairs. The sample only affects shard balance; the pairs are exact for any sample.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lower, lpad, struct

from draftwatch.llm.corpus import (
    ROW_KEY_FIELD,
    deterministic_sample,
    row_key,
    unique_column_name,
    text_or_empty,
)
from draftwatch.llm.tasks import map_groups, map_slices
from draftwatch.llm.vantage_tree import (
    find_close_pairs,
    build_shard_tree,
    route_to_shards,
)
from draftwatch.operators.graphs import attach_component
from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

# Target maximum number of fingerprints per shard, excluding replicas.
SHARD_SIZE = 1_000_000
# Fingerprints sampled per shard, and the cap on the total sample size.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 2_000_000
# Batch sizes: hashes per bit-counting block, and leaves whose pairs are merged at once.
HASHES_PER_BLOCK, LEAVES_PER_MERGE = 65_535, 512


def fingerprint_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's ``row_key`` and its ``fingerprint``, a signed 64-bit integer.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, so a tie
    leaves it clear. Only A to Z are lower-cased. A text with too few words is a single shingle.
    Null texts and texts with no words have the fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> tuple:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return batch["row_key"], [
            _compute_simhash(text, shingle_words) for text in texts
        ]

    texts = docs.select(row_key().alias("row_key"), text_or_empty())
    return map_slices(texts, fingerprint_batch, f"{ROW_KEY_FIELD}, fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint`` in hex and its ``component_id``.

    The id is the smallest ``doc_id`` in the connected component, where edges join fingerprints at
    most ``max_bits`` apart. Documents with null ids still form edges; a component containing only
    null ids has a null id.
    """
    members = _assign_components(docs, shingle_words, max_bits, shard_size)
    component_ids = members.groupBy("component").agg(
        F.min("row_key.doc_id").alias("component_id")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    labelled = skew_join(members, component_ids, "component")
    return labelled.select("row_key.doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, by smallest ``doc_id`` with nulls last."""
    members = _assign_components(docs, shingle_words, max_bits, SHARD_SIZE)
    key_col = unique_column_name(docs, "row_key")
    min_key = F.min(struct(isnull("row_key.doc_id"), "row_key"))["row_key"]
    canonical_keys = materialize(
        members.groupBy("component").agg(min_key.alias(key_col)).select(key_col)
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return unique pairs of distinct fingerprints within ``max_bits`` as ``one`` and ``other``."""
    return _search_shards(fingerprints, max_bits, shard_size, _all_pairs)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_bits: int, shard_size: int
) -> DataFrame:
    fingerprints = materialize(fingerprint_texts(docs, shingle_words))
    edges = _search_shards(fingerprints, max_bits, shard_size, _spanning_pairs)
    return materialize(attach_component(fingerprints, "fingerprint", edges))


def _search_shards(
    fingerprints: DataFrame,
    max_bits: int,
    shard_size: int,
    reduce_pairs: Callable[[np.ndarray, Iterator[np.ndarray]], np.ndarray],
) -> DataFrame:
    """Shard the fingerprints and apply ``reduce_pairs`` to each shard's points and close pairs."""
    sc = fingerprints.sparkSession.sparkContext
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    target_shards = max(
        math.ceil(distinct_df.count() / shard_size), sc.defaultParallelism
    )
    sample = _to_fingerprint_array(
        deterministic_sample(
            distinct_df, min(target_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
        ).toArrow()
    )
    tree, num_shards = build_shard_tree(sample, max(1, len(sample) // target_shards))
    broadcast_tree = sc.broadcast(tree)

    def route_batch(batch: pa.RecordBatch) -> tuple:
        parts = route_to_shards(
            broadcast_tree.value,
            _to_fingerprint_array(batch),
            np.ones(len(batch), bool),
            max_bits,
        )
        shard_ids, points, is_primary = map(np.concatenate, zip(*parts, strict=True))
        return shard_ids, points.view(np.int64), is_primary

    def search_shard(shard: pa.Table) -> np.ndarray:
        shard = shard.sort_by("fingerprint")
        points = _to_fingerprint_array(shard)
        pairs = find_close_pairs(points, shard["at_home"].to_numpy(), max_bits)
        return reduce_pairs(points, pairs).view(np.int64)

    sharded_df = map_slices(
        distinct_df, route_batch, "shard long, fingerprint long, at_home boolean"
    )
    return map_groups(
        sharded_df, "shard", num_shards, search_shard, "one long, other long"
    )


def _all_pairs(points: np.ndarray, pairs: Iterator[np.ndarray]) -> np.ndarray:
    return np.hstack([np.empty((2, 0), points.dtype), *pairs])


def _spanning_pairs(points: np.ndarray, pairs: Iterator[np.ndarray]) -> np.ndarray:
    """Reduce the pairs to at most one edge per point with union-find, preserving connectivity."""
    points = np.sort(points)
    parent = np.arange(len(points))
    while pair_batch := list(islice(pairs, LEAVES_PER_MERGE)):
        endpoints = np.searchsorted(points, np.hstack(pair_batch))
        while np.not_equal(*parent[endpoints]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
    is_child = points != points[parent]
    return np.stack([points[is_child], points[parent[is_child]]])


def _to_fingerprint_array(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BLOCK):
        block = hashes[start : start + HASHES_PER_BLOCK].view(np.uint8)
        bit_counts += (
            np.unpackbits(block, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    majority = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)
