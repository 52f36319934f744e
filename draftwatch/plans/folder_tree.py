"""Folder hierarchy paths, and validation and repair of the closure table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    ifnull,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from draftwatch.operators.filters import filter_equals
from draftwatch.operators.graphs import shortest_paths
from draftwatch.operators.joins import flag_members, skew_join
from draftwatch.vault import Vault


def folder_paths(vault: Vault) -> DataFrame:
    """Build each folder's path from its known ancestors in the stored closure table.

    Null folder names become empty path segments.
    """
    names = vault.folders.select("folder_id", ifnull("name", lit("")).alias("name"))
    ancestors = (
        vault.folder_closure.filter(isnotnull("level"))
        .filter(col("ancestor_id") != col("folder_id"))
        .groupBy("folder_id", "ancestor_id")
        .agg(F.min("level").alias("level"))
        .join(names.withColumnRenamed("folder_id", "ancestor_id"), "ancestor_id")
        .groupBy("folder_id")
        .agg(
            sort_array(collect_list(struct("level", "ancestor_id", "name"))).alias(
                "above"
            )
        )
    )
    return names.join(ancestors, "folder_id", "left").select(
        "folder_id",
        concat_ws("/", "above.name", "name").alias("path"),
        ifnull(array_size("above"), lit(0)).alias("ancestors"),
    )


def closure_defects(vault: Vault) -> DataFrame:
    """Return closure table defects that cause a folder's documents to be dropped or duplicated."""
    ancestor_checks = (
        vault.folder_closure.groupBy("folder_id", "ancestor_id")
        .count()
        .groupBy("folder_id")
        .agg(
            bool_and(col("ancestor_id") != col("folder_id")).alias("no_self_row"),
            (F.max("count") > 1).alias("repeated_ancestor"),
        )
    )
    level = col("level")
    level_checks = (
        vault.folder_closure.groupBy("folder_id", "level")
        .agg((F.min("ancestor_id") != F.max("ancestor_id")).alias("contested"))
        .groupBy("folder_id")
        .agg(
            bool_or(level.isNull()).alias("null_level"),
            bool_or(level.isNotNull() & col("contested")).alias("rival_ancestors"),
            (count_if(level >= 0) <= F.max(level)).alias("level_gap"),
        )
    )
    return (
        vault.folders.select("folder_id")
        .join(ancestor_checks, "folder_id", "left")
        .join(level_checks, "folder_id", "left")
        .fillna({"no_self_row": True})
        .unpivot("folder_id", None, "defect", "found")
        .filter("found")
        .drop("found")
    )


def completed_closure(vault: Vault) -> DataFrame:
    """Compute the transitive closure of the stored rows, with a self pair for every folder id.

    ``hops`` is the shortest path length from the ancestor to the folder, and ``stored`` flags
    pairs that already existed. All stored pairs are preserved, and cycles are handled safely.
    """
    closure = vault.folder_closure
    paths = shortest_paths(closure.select("ancestor_id", "folder_id"))
    pairs = paths.toDF("ancestor_id", "folder_id", "hops").withColumn(
        "stored", col("hops") == 1
    )
    referenced_ids = closure.select(
        explode(array("ancestor_id", "folder_id")).alias("id"),
        (col("ancestor_id") == col("folder_id")).alias("stored"),
    )
    self_pairs = (
        referenced_ids.union(vault.folders.select("folder_id", lit(False)))
        .groupBy(col("id").alias("folder_id"))
        .agg(bool_or("stored").alias("stored"))
        .withColumns({"ancestor_id": col("folder_id"), "hops": lit(0)})
    )
    levels = closure.groupBy("ancestor_id").agg(F.min("level").alias("level"))
    return skew_join(
        pairs.unionByName(self_pairs), levels, "ancestor_id", "left"
    ).select("ancestor_id", "folder_id", "level", "hops", "stored")


def misplaced_projects(vault: Vault) -> DataFrame:
    """Return folders reported as projects despite being deleted or outside the anchor folder."""
    under_anchor = filter_equals(vault.folder_closure, ancestor_id=vault.anchor_id)
    misplaced = (
        flag_members(vault.folders, under_anchor, "folder_id", "under_anchor")
        .select(
            col("folder_id").alias("project_id"),
            col("name").alias("project_name"),
            (~col("deleted").eqNullSafe(0)).alias("is_deleted"),
            (~col("under_anchor")).alias("outside_anchor"),
        )
        .filter(col("is_deleted") | col("outside_anchor"))
    )
    document_counts = (
        vault.with_projects(vault.documents.select("document_id", "deleted"))
        .groupBy("project_id")
        .agg(count_if(col("deleted") == 0).alias("live_documents"))
    )
    return misplaced.join(document_counts, "project_id")
