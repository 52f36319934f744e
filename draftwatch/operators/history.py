"""Reduce the history tables to the current state of each document.

History tables can be heavily skewed towards one document, so these operators pre-aggregate
before shuffling by document.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from draftwatch.functions.dates import to_calendar_date, days_between
from draftwatch.operators.filters import filter_equals
from draftwatch.operators.joins import SALTS, skew_join
from draftwatch.operators.lookups import find_hot_keys

# Documents with more history rows than this are broadcast-joined to avoid a shuffle.
LONG_HISTORY = 100_000
# Maximum number of row copies generated by exploding a single array.
COPIES_PER_STEP = 65_536


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Keep the rows with the highest sequence number per key, including ties and duplicates."""
    first_copy = col("_first_copy")
    copies = col("_copies")
    step = lit(COPIES_PER_STEP)
    return (
        _latest_with_counts(df, keys, sequence_column)
        .withColumn("_first_copy", explode(sequence(lit(1), copies, step)))
        .withColumn(
            "_copy", explode(sequence(first_copy, least(first_copy + step - 1, copies)))
        )
        .select(df.columns)
    )


def distinct_latest(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the deduplicated rows of ``latest_per_key``."""
    return _latest_with_counts(df, keys, sequence_column).select(df.columns).distinct()


def _latest_with_counts(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the latest rows per key in a single scan, with duplicate counts in ``_copies``.

    Spark also applies each rank filter before its shuffle, so a task emits only its own latest
    rows. These are first grouped by salted key and deduplicated within each salt bucket, so that
    no task receives all copies of a row.
    """

    def filter_latest(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(*partition_columns).orderBy(desc(sequence_column))
        )
        return (
            candidates.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
        )

    non_null = df.filter(reduce(and_, map(isnotnull, [*keys, sequence_column])))
    salted = non_null.withColumn("_share", spark_partition_id() % SALTS)
    grouped = filter_latest(salted, *keys, "_share").groupBy("_share", *df.columns)
    return filter_latest(grouped.agg(count("*").alias("_copies")).drop("_share"), *keys)


def join_history(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Inner join documents to their history rows.

    History rows for hot keys are not shuffled: the matching documents are broadcast instead.
    The hot key lookup caps how many such documents there can be.
    """
    is_hot_key = col("document_id").isin(
        find_hot_keys(history, "document_id", LONG_HISTORY) or []
    )
    hot_key_rows = history.filter(is_hot_key).join(
        broadcast(documents.filter(is_hot_key)), "document_id"
    )
    return skew_join(history.filter(~is_hot_key), documents, "document_id").union(
        hot_key_rows
    )


def get_latest_status_days(transitions: DataFrame) -> DataFrame:
    """Return the distinct ``status_day`` values of each document's latest transitions.

    Latest means the highest ``transition_nr``, regardless of timestamp. A null timestamp gives a
    null ``status_day``. Documents without a numbered transition are omitted.
    """
    status_days = transitions.select(
        "document_id", "transition_nr", to_calendar_date("ts").alias("status_day")
    )
    return distinct_latest(status_days, ["document_id"], "transition_nr").drop(
        "transition_nr"
    )


def get_max_delays(transitions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the maximum age in days of each document's latest transitions as ``delay``.

    The delay is null if none of them has a timestamp. When only the maximum is needed, this takes
    one shuffle fewer than ``get_latest_status_days``.
    """
    sort_key = struct("transition_nr", days_between("ts", as_of).alias("age"))
    numbered = transitions.filter(isnotnull("transition_nr"))
    return numbered.groupBy("document_id").agg(F.max(sort_key).age.alias("delay"))


def last_saves(user_revisions: DataFrame, name: str = "last_ts") -> DataFrame:
    """Return the latest non-null save timestamp for each document that has one."""
    timestamped = user_revisions.filter(isnotnull("ts"))
    return timestamped.groupBy("document_id").agg(F.max("ts").alias(name))


def attach_last_activity(
    documents: DataFrame, user_revisions: DataFrame, name: str = "last_ts"
) -> DataFrame:
    """Add each document's latest save timestamp, or null if it has none."""
    return documents.join(last_saves(user_revisions, name), "document_id", "left")


def has_revision_by_known_user(
    documents: DataFrame, revisions: DataFrame, users: DataFrame, rev_nr: int = 1
) -> DataFrame:
    """Keep documents whose revision ``rev_nr`` was saved by a user account that still exists."""
    known_user_revisions = filter_equals(revisions, rev_nr=rev_nr).join(
        users, "user_id", "left_semi"
    )
    return documents.join(
        known_user_revisions.select("document_id").distinct(),
        "document_id",
        "left_semi",
    )
