"""Joins that handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

# Number of salt buckets per hot key in a salted join.
SALTS = 64


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join in which adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a key only if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. That excludes the most common case, a join with an aggregate on
    the same key. Adding a copy of the key to the join keys forces a dedicated shuffle.
    Spark still broadcasts a side that turns out to be small at runtime.
    """
    join_keys = [on] if isinstance(on, str) else on
    left, right = (
        df.withColumn("_key_copy", col(join_keys[0])) for df in (left, right)
    )
    return left.join(right, [*join_keys, "_key_copy"], how).drop("_key_copy")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: list | None
) -> DataFrame:
    """Run an inner ``skew_join``, salting ``hot_keys`` so they are always spread across tasks.

    AQE detects skew from the bytes a task reads, so it misses keys that are below its threshold
    or skewed only in the join output. For each hot key, left rows are assigned to salt buckets
    by a hash of their values, and right rows are replicated to every bucket.
    """
    if not hot_keys:
        return skew_join(left, right, key)
    num_salts = when(col(key).isin(hot_keys), SALTS).otherwise(1)
    salted_left = left.withColumn("_salt", pmod(F.hash(*left.columns), num_salts))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return skew_join(salted_left, replicated_right, [key, "_salt"]).drop("_salt")


def flag_members(
    df: DataFrame, members: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's key exists in ``members``."""
    member_keys = members.select(key).distinct().withColumn(flag_column, lit(True))
    return df.join(member_keys, key, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )
