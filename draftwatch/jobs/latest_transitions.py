"""Maintain a table of each document's latest transitions so reports can avoid scanning the log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from draftwatch.operators.history import distinct_latest
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.tables import KeyedTable


def latest_transitions_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table. It has the log's schema, so the overdue report can read it instead."""
    return KeyedTable(spark, path, SCHEMAS["transitions"], ["document_id"])


def merge_transitions(table: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert a batch, keeping each document's distinct rows with the highest ``transition_nr``.

    The merge is idempotent and independent of batch order.
    """
    candidates_df = table.rows_for(batch_df).unionByName(batch_df)
    table.upsert(distinct_latest(candidates_df, ["document_id"], "transition_nr"))


def merge_latest_transitions(
    spark: SparkSession, path: str, batches: Iterable[DataFrame]
) -> DataFrame:
    """Merge the batches sequentially into the table at ``path``, creating it if needed."""
    table = latest_transitions_table(spark, path)
    for batch_df in batches:
        merge_transitions(table, batch_df)
    return table.read()
