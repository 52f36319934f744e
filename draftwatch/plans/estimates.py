"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_date,
)

from draftwatch.functions.dates import to_calendar_date, days_between
from draftwatch.operators.hierarchy import get_folder_ancestors
from draftwatch.operators.joins import skew_join
from draftwatch.vault import Vault

# Log2 of the HyperLogLog register count; gives a standard error of 1.1%.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Frequent-item sketches are merged in this many groups first, so that no task merges them all.
MERGE_GROUPS = 64
ACTIVE_WINDOW_DAYS = 30


def approx_age_quantiles(vault: Vault, as_of: datetime) -> DataFrame:
    """Estimate quantiles of days since the latest transition, per project and current status."""
    ages = (
        vault.transitions.filter(isnotnull("transition_nr"))
        .groupBy("document_id")
        .agg(F.max(struct("transition_nr", "ts")).alias("latest"))
        .select("document_id", days_between("latest.ts", as_of).alias("age"))
        .filter(isnotnull("age"))
    )
    documents = vault.live_documents.select("document_id", "status_id").join(
        ages, "document_id"
    )
    quantiles = percentile_approx("age", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        vault.with_projects(documents)
        .groupBy("project_id", "status_id")
        .agg(
            count("*").alias("documents"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )


def approx_active_documents(vault: Vault) -> DataFrame:
    """Estimate daily and rolling 30-day distinct counts of saved documents for each active day.

    Each save is added to one daily sketch, and the rolling count unions those sketches. The window
    is partitioned into 30-day periods, with each day replicated into the next period for lookback.
    """
    epoch_day = unix_date("activity_date")
    base_period = floor(epoch_day / ACTIVE_WINDOW_DAYS)
    window = (
        Window.partitionBy("period")
        .orderBy(epoch_day)
        .rangeBetween(1 - ACTIVE_WINDOW_DAYS, 0)
    )
    return (
        vault.user_revisions.filter(isnotnull("ts"))
        .groupBy(to_calendar_date("ts").alias("activity_date"))
        .agg(
            count("*").alias("revision_rows"),
            hll_sketch_agg("document_id", HLL_PRECISION).alias("sketch"),
        )
        .withColumn("period", explode(array(base_period, base_period + 1)))
        .withColumn("recent_sketch", hll_union_agg("sketch").over(window))
        .filter(col("period") == base_period)
        .select(
            "activity_date",
            "revision_rows",
            hll_sketch_estimate("sketch").alias("active_1d"),
            hll_sketch_estimate("recent_sketch").alias("active_30d"),
        )
    )


def approx_folder_contributors(vault: Vault) -> DataFrame:
    """Estimate the distinct known users who revised a live document in each folder's subtree.

    Building one sketch per document avoids a user-by-folder join fan-out. The sketches are then
    merged per folder, so only one per folder is rolled up to its ancestors.
    """
    document_sketches = (
        vault.revisions.join(vault.users, "user_id", "left_semi")
        .groupBy("document_id")
        .agg(hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"))
        .join(vault.live_documents, "document_id", "left_semi")
    )
    folder_sketches = (
        skew_join(vault.document_folders.distinct(), document_sketches, "document_id")
        .groupBy("folder_id")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return (
        skew_join(
            get_folder_ancestors(vault.folder_closure, vault.folders),
            folder_sketches,
            "folder_id",
        )
        .groupBy(col("ancestor_id").alias("folder_id"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("contributors"))
    )


def approx_busiest_documents(vault: Vault, min_share: float = 0.0005) -> DataFrame:
    """Find documents that account for at least ``min_share`` of all transitions, in one pass.

    A frequent-items sketch never undercounts, and at this size it overcounts by less than a third
    of ``min_share``. The result therefore includes every qualifying document and none below half
    the threshold, without shuffling per-document counts.
    """
    max_items = lit(math.ceil(10 / min_share))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("document_id"), max_items
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    counts = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return (
        vault.transitions.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows instead of a row without a sketch.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(inline(counts).alias("document_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
