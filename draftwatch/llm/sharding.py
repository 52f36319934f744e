"""Assign records to weighted shards by rendezvous hashing, using native Spark expressions.

Each record is scored against every shard by hashing its key with the shard id and scaling by the
shard's weight, and goes to the highest-scoring shard. Scores are independent of the other shards,
so adding or upweighting a shard only moves records into it, and removing one only moves its own.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from draftwatch.llm.corpus import quoted_columns, unique_column_name
from draftwatch.session import materialize

# Stripes (hash buckets) per shard for row numbering, so that no task sorts a whole shard.
NUM_STRIPES = 1024
# A stripe is skewed if it exceeds both this row count and this multiple of its shard's stripe mean.
CROWDED_ROWS, CROWDED_FACTOR = 100_000, 4

ShardWeights = Mapping[int, float]


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: ShardWeights) -> Column:
    """Return the shard for a key. Each shard receives keys in proportion to its weight.

    The key is hashed as a string, so widening its type does not change its shard. Null is treated
    as a regular key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    key_hash = _stable_hash(key)

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2.0**52
        return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

    shard_ids = lit(list(weights))
    shard_weights = lit([float(weight) for weight in weights.values()])
    return array_max(zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    weights: ShardWeights,
    key: str = "doc_id",
    stripes: int = NUM_STRIPES,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are based on the key hash, so the order is pseudorandom but reproducible. Rows with
    duplicate or null keys share a shard and get distinct slots. If they skew their stripe, its
    rows are redistributed round-robin across all stripes in nondeterministic order. Existing
    ``shard`` or ``slot`` columns are replaced.
    """
    df = df.withColumn("shard", rendezvous_shard(col(key), weights)).drop("slot")
    stripe_col = unique_column_name(df, "stripe")
    offset_col = unique_column_name(df, "first_slot")
    key_hash = _stable_hash(col(key))
    striped_df = df.withColumn(stripe_col, pmod(key_hash, lit(stripes)))
    stripe_counts = materialize(striped_df.groupBy("shard", stripe_col).count())
    if skewed_stripes := _find_skewed_stripes(stripe_counts, stripe_col, stripes):
        round_robin = when(
            col(stripe_col).isin(skewed_stripes),
            monotonically_increasing_id() % stripes,
        )
        striped_df = materialize(
            striped_df.withColumn(stripe_col, round_robin.otherwise(col(stripe_col)))
        )
        stripe_counts = striped_df.groupBy("shard", stripe_col).count()

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(stripe_col))
    offsets = stripe_counts.select(
        "shard", stripe_col, (running_total - col("count")).alias(offset_col)
    )

    stripe_window = Window.partitionBy("shard", stripe_col).orderBy(key_hash, key)
    slot = col(offset_col) + row_number().over(stripe_window) - 1
    return striped_df.join(offsets, ["shard", stripe_col]).select(
        *quoted_columns(df), slot.alias("slot")
    )


def find_shard_moves(
    df: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows reassigned by a change of weights, with ``from_shard`` and ``to_shard``."""
    layouts = {"from_shard": old_weights, "to_shard": new_weights}
    shard_cols = {
        name: rendezvous_shard(col(key), weights) for name, weights in layouts.items()
    }
    return df.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))


def _find_skewed_stripes(
    stripe_counts: DataFrame, stripe_col: str, stripes: int
) -> list[int]:
    mean_count = F.sum("count").over(Window.partitionBy("shard")) / stripes
    threshold = greatest(CROWDED_FACTOR * mean_count, lit(CROWDED_ROWS))
    skewed_df = stripe_counts.withColumn("limit", threshold).filter(
        col("count") > col("limit")
    )
    return [row[0] for row in skewed_df.select(stripe_col).distinct().take(stripes)]


def _stable_hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))
