"""Data quality checks for issues in the vault that the reports silently ignore."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from draftwatch.vault import Vault

# Maps each (table, primary key) to the (table, foreign key) pairs that reference it.
FOREIGN_KEYS = {
    ("vault_documents", "document_id"): (
        ("document_folders", "document_id"),
        ("transitions", "document_id"),
        ("user_revisions", "document_id"),
        ("revisions", "document_id"),
        ("attribute_values", "document_id"),
    ),
    ("folders", "folder_id"): (
        ("document_folders", "folder_id"),
        ("folder_closure", "ancestor_id"),
        ("folder_closure", "folder_id"),
    ),
    ("statuses", "status_id"): (
        ("vault_documents", "status_id"),
        ("transitions", "to_status_id"),
    ),
    ("users", "user_id"): (("revisions", "user_id"),),
    ("vault_attributes", "attribute_id"): (("attribute_values", "attribute_id"),),
}


def orphan_references(vault: Vault) -> DataFrame:
    """Return foreign key values missing from their parent table, with referencing row counts."""
    orphans = []
    for (parent_table, primary_key), foreign_keys in FOREIGN_KEYS.items():
        references = (
            vault.table(table).select(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                col(column).alias("missing_id"),
            )
            for table, column in foreign_keys
        )
        parent_ids = vault.table(parent_table).select(
            col(primary_key).alias("missing_id")
        )
        orphans.append(
            reduce(DataFrame.union, references)
            .filter(isnotnull("missing_id"))
            .groupBy("table_name", "column_name", "missing_id")
            .agg(count("*").alias("row_count"))
            .join(parent_ids, "missing_id", "left_anti")
            .select("table_name", "column_name", "missing_id", "row_count")
        )
    return reduce(DataFrame.union, orphans)


def history_anomalies(vault: Vault) -> DataFrame:
    """Count transition history anomalies for each affected document.

    Checks for duplicate rows, null numbers or timestamps, tied numbers, sequence gaps and
    out-of-order timestamps.
    """
    transition_nr = col("transition_nr")
    transition_stats = (
        vault.transitions.groupBy(vault.transitions.columns)
        .count()
        .groupBy("document_id", "transition_nr")
        .agg(
            F.sum(col("count") - 1).alias("repeats"),
            count_if(transition_nr.isNull() | isnull("ts")).alias("incomplete"),
            count(transition_nr).alias("rivals"),
            F.max("ts").alias("ts"),
        )
    )
    event = when(
        transition_nr.isNotNull() & isnotnull("ts"), struct("transition_nr", "ts")
    )
    expected_count = F.max(transition_nr).cast("long") - F.min(transition_nr) + 1
    anomaly_counts = (
        vault.history_window.running_max(
            transition_stats, "previous", event, inclusive=False
        )
        .groupBy("document_id")
        .agg(
            F.sum("repeats").alias("repeated_rows"),
            F.sum("incomplete").alias("incomplete_rows"),
            count_if(col("rivals") > 1).alias("tied_numbers"),
            ifnull(expected_count - count(transition_nr), lit(0)).alias(
                "missing_numbers"
            ),
            count_if(col("ts") < col("previous.ts")).alias("backward_steps"),
        )
    )
    return anomaly_counts.filter(greatest(*anomaly_counts.columns[1:]) > 0)


def status_mismatches(vault: Vault) -> DataFrame:
    """Return live documents whose current status matches none of their latest transitions.

    The overdue report measures delay from the latest transition, so their delay may be wrong.
    """
    latest_per_status = (
        vault.transitions.filter(isnotnull("transition_nr"))
        .groupBy("document_id", "to_status_id")
        .agg(F.max("transition_nr").alias("transition_nr"))
    )
    entered_current_nr = when(
        col("to_status_id") == col("status_id"), col("transition_nr")
    )
    return (
        vault.live_documents.join(latest_per_status, "document_id")
        .groupBy("document_id", "status_id")
        .agg(
            F.max(struct("transition_nr", "to_status_id")).alias("latest"),
            F.max(entered_current_nr).alias("entered_current_nr"),
        )
        .filter(~col("entered_current_nr").eqNullSafe(col("latest.transition_nr")))
        .select(
            "document_id",
            "status_id",
            "latest.transition_nr",
            col("latest.to_status_id").alias("history_status_id"),
            vault.is_correction("status_id").alias("in_correction"),
        )
    )
