"""Traverse the folder tree through its closure table, using joins instead of recursion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from draftwatch.operators.filters import filter_equals
from draftwatch.operators.joins import skew_join


def get_child_level(folder_closure: DataFrame, folder_id: int | None) -> DataFrame:
    """Return one row with the folder's maximum closure ``level`` plus one, null if it has none."""
    closure_rows = filter_equals(folder_closure, folder_id=folder_id)
    return closure_rows.agg((F.max("level") + 1).alias("level"))


def select_project_names(folders: DataFrame) -> DataFrame:
    """Select each folder's id and name as ``project_id`` and ``project_name``."""
    return folders.select(
        col("folder_id").alias("project_id"), col("name").alias("project_name")
    )


def get_ancestors_at_level(
    folder_closure: DataFrame, folders: DataFrame, level: int | None
) -> DataFrame:
    """Return each folder's known ancestors at ``level`` as ``project_id`` and ``project_name``."""
    return (
        filter_equals(folder_closure, level=level)
        .select("folder_id", col("ancestor_id").alias("project_id"))
        .distinct()
        .join(select_project_names(folders), "project_id")
        .select("folder_id", "project_id", "project_name")
    )


def attach_placements(
    documents: DataFrame, document_folders: DataFrame, projects: DataFrame
) -> DataFrame:
    """Join each document row to its folders and to each folder's ``projects``.

    Unmatched rows are dropped, and duplicate rows and placements are removed. Deduplication runs
    after the folder join, when only the placements of these documents remain.
    """
    placements = skew_join(document_folders, documents, "document_id").distinct()
    return skew_join(placements, projects, "folder_id").select(
        *documents.columns, "folder_id", "project_id", "project_name"
    )


def get_folder_ancestors(folder_closure: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the distinct (``folder_id``, ``ancestor_id``) pairs whose ancestor is in ``folders``.

    Every folder in ``folders`` is its own ancestor, even if the closure table lacks that row.
    """
    known_ids = folders.select(col("folder_id").alias("ancestor_id"))
    closure_pairs = folder_closure.join(known_ids, "ancestor_id", "left_semi").drop(
        "level"
    )
    return closure_pairs.unionByName(
        known_ids.withColumn("folder_id", col("ancestor_id"))
    ).distinct()
