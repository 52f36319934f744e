"""Document-level views and table statistics for the vault."""

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import case_delay, days_between, format_report_date
from draftwatch.operators.attributes import get_current_values
from draftwatch.operators.history import (
    attach_last_activity,
    join_history,
    latest_per_key,
)
from draftwatch.operators.joins import skew_join
from draftwatch.operators.windows import window_by_number
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.vault import Vault


def table_sizes(vault: Vault) -> DataFrame:
    """Return each table's row count. Loading the tables also validates every declared schema."""
    counts = (
        vault.table(name).select(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in SCHEMAS
    )
    return reduce(DataFrame.union, counts)


def document_projects(vault: Vault) -> DataFrame:
    """Return each document's folders and the projects they roll up to."""
    return vault.with_placements(vault.documents.select("document_id"))


def document_designers(vault: Vault) -> DataFrame:
    """Return each document with its current designer, or null if none is set."""
    return vault.with_designer(vault.documents.select("document_id"))


def current_attribute_values(vault: Vault) -> DataFrame:
    """Return the current value per document and attribute, excluding orphaned rows."""
    return (
        get_current_values(vault.attribute_values, "document_id", "attribute_id")
        .join(
            vault.attributes.withColumnRenamed("name", "attribute_name"), "attribute_id"
        )
        .join(vault.documents, "document_id", "left_semi")
        .select("document_id", "attribute_id", "attribute_name", "rev_nr", "value")
    )


def attribute_history(vault: Vault) -> DataFrame:
    """Return SCD Type 2 attribute history: one row per revision range with an unchanged value.

    Orphaned rows are excluded, and null or empty values do not close a range. Conflicting values
    within a revision resolve to the minimum, and null revisions sort first. ``changed_by`` is the
    smallest user id among the authors of ``from_rev``.
    """
    non_empty = vault.attribute_values.filter(col("value") != "")
    versions = (
        non_empty.groupBy("document_id", "attribute_id", "rev_nr")
        .agg(F.min("value").alias("value"))
        .join(vault.attributes, "attribute_id", "left_semi")
        .withColumn("subject", struct("document_id", "attribute_id"))
    )
    window = replace(
        window_by_number(non_empty, "document_id", "rev_nr"), key="subject"
    )
    lagged = window.running_max(
        versions, "before", struct("rev_nr", "value"), inclusive=False
    )
    changes = window.row_number(
        lagged.filter("before.value IS DISTINCT FROM value"), "change_nr"
    )
    ranges = window.reversed().running_min(
        changes, "to_rev", col("rev_nr"), inclusive=False
    )

    revision_keys = ["document_id", "rev_nr"]
    authors = vault.revisions.groupBy(*revision_keys).agg(
        F.min("user_id").alias("changed_by")
    )
    valid_ranges = skew_join(ranges, vault.documents, "document_id", "left_semi")
    return valid_ranges.join(authors, revision_keys, "left").select(
        "document_id",
        "attribute_id",
        "change_nr",
        col("rev_nr").alias("from_rev"),
        "to_rev",
        "value",
        col("before.value").alias("previous_value"),
        "changed_by",
    )


def last_activity(vault: Vault, as_of: datetime) -> DataFrame:
    """Return each document's last save time and the number of days since."""
    activity = attach_last_activity(
        vault.documents.select("document_id"), vault.user_revisions
    )
    return activity.withColumn("idle_days", days_between("last_ts", as_of))


def latest_transitions(vault: Vault) -> DataFrame:
    """Return each document's highest-numbered transitions, including ties and duplicates."""
    return latest_per_key(vault.transitions, ["document_id"], "transition_nr")


def transition_delays(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """The age, delay and printed date that the overdue report would give each transition."""
    age = days_between("ts", as_of)
    return join_history(
        vault.documents.select("document_id"), vault.transitions
    ).select(
        "document_id",
        "transition_nr",
        "ts",
        age.alias("age"),
        case_delay(age, grace_days).alias("delay"),
        format_report_date("ts").alias("status_date"),
    )
