"""The overdue report: documents that have stayed in a correction status for too long."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, lower, when

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import days_between, format_report_date, resolve_as_of
from draftwatch.functions.names import is_excluded
from draftwatch.operators.filters import exclude_patterns, filter_older_than
from draftwatch.operators.history import get_max_delays, get_latest_status_days
from draftwatch.operators.joins import flag_members
from draftwatch.vault import Vault

REPORT_SCHEMA = {
    "file_name": "string",
    "status_date": "string",
    "delay": "int",
    "document_id": "bigint",
    "designer": "string",
    "folder_id": "bigint",
    "project_id": "bigint",
    "project_name": "string",
}


def overdue_in_status(
    vault: Vault, as_of: datetime | None = None, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return documents in correction whose latest transition is more than ``grace_days`` days old.

    The result has one row per document, folder, project and transition date, ordered by delay
    and designer. The delay is the full age, including the grace period. ``as_of`` defaults to now
    and is only used to compute ages: an earlier value does not filter out later history.
    """
    as_of = resolve_as_of(vault.spark, as_of)
    vault = filter_vault_to_corrections(vault)
    delays = overdue_delays(
        documents_in_correction(vault), status_days(vault), as_of, grace_days
    )
    report = vault.with_placements(vault.with_designer(delays))
    return in_report_order(report.select(*REPORT_SCHEMA))


def filter_vault_to_corrections(vault: Vault) -> Vault:
    """Prefilter the vault to documents in correction; affects performance, not report results."""
    return vault.narrowed_to(vault.is_correction("status_id"))


def documents_in_correction(vault: Vault) -> DataFrame:
    """Return live documents currently in a correction status, skipping excluded file names."""
    in_correction = vault.live_documents.filter(vault.is_correction("status_id"))
    eligible = exclude_patterns(
        in_correction, "file_name", vault.conventions.overdue_exclusions
    )
    return eligible.select("document_id", "file_name")


def status_days(vault: Vault) -> DataFrame:
    """Return the dates of each document's latest transitions."""
    return vault.per_document(
        lambda subset: get_latest_status_days(subset.transition_times)
    )


def document_delays(vault: Vault, as_of: datetime) -> DataFrame:
    """Return each document's maximum ``delay`` across its latest transitions, overdue or not."""
    return vault.per_document(
        lambda subset: get_max_delays(subset.transition_times, as_of)
    )


def overdue_delays(
    documents: DataFrame, days: DataFrame, as_of: datetime, grace_days: int
) -> DataFrame:
    """Return one row per document and overdue status date in ``days``, with its ``delay``."""
    joined = documents.join(days, "document_id")
    return filter_older_than(joined, "status_day", as_of, grace_days).select(
        *documents.columns,
        format_report_date("status_day").alias("status_date"),
        days_between("status_day", as_of).alias("delay"),
    )


def overdue_documents(vault: Vault, as_of: datetime, grace_days: int) -> DataFrame:
    """Return one row per overdue document with its maximum ``delay``, even if it has no project."""
    delays = document_delays(vault, as_of).filter(col("delay") > grace_days)
    return documents_in_correction(vault).join(delays, "document_id")


def in_report_order(df: DataFrame) -> DataFrame:
    """Sort by delay, then case-insensitively by designer, with nulls first."""
    return df.orderBy("delay", lower("designer"))


def overdue_exclusion_reasons(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return the first rule that excludes each document from the report, or ``reported``."""
    correction_vault = filter_vault_to_corrections(vault)
    delays = document_delays(correction_vault, as_of).withColumn(
        "has_history", lit(True)
    )
    joined = vault.documents.join(delays, "document_id", "left")
    enriched = flag_members(
        joined, correction_vault.placed_document_ids, "document_id", "has_project"
    )
    reason = (
        when(~col("deleted").eqNullSafe(0), "deleted")
        .when(~vault.is_correction("status_id"), "other_status")
        .when(
            is_excluded("file_name", vault.conventions.overdue_exclusions),
            "excluded_name",
        )
        .when(isnull("has_history"), "no_history")
        .when(isnull("delay"), "undated")
        .when(col("delay") <= grace_days, "within_grace")
        .when(~col("has_project"), "no_project")
        .otherwise("reported")
    )
    return enriched.select("document_id", reason.alias("reason"))
