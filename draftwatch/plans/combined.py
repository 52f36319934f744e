"""Views that combine both reports. The staging length limits do not apply to them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import days_between
from draftwatch.operators.windows import number_rows
from draftwatch.plans.overdue import filter_vault_to_corrections, overdue_documents
from draftwatch.plans.stale import stale_documents
from draftwatch.vault import Vault


def project_scorecard(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return per-project counts of live documents and of those flagged by the reports."""
    flagged = _get_flagged_documents(vault, as_of, grace_days).drop("file_name")
    documents = vault.live_documents.join(flagged, "document_id", "left").select(
        "document_id",
        vault.is_correction("status_id").alias("in_correction"),
        isnotnull("overdue_delay").alias("overdue"),
        isnotnull("stale_delay").alias("stale"),
    )
    counts = (
        vault.with_projects(documents)
        .groupBy("project_id")
        .agg(
            count("*").alias("documents"),
            count_if("in_correction").alias("in_correction"),
            count_if("overdue").alias("overdue"),
            count_if("stale").alias("stale"),
            count_if(col("overdue") | col("stale")).alias("flagged"),
        )
    )
    flagged_share = col("flagged") / col("documents")
    return vault.with_project_name(counts).withColumn("flagged_share", flagged_share)


def designer_worklists(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Rank each designer's reported documents by descending delay, with the rank in ``place``."""
    reported = vault.with_designer(
        vault.in_any_project(_get_flagged_documents(vault, as_of, grace_days))
    )
    max_delay = greatest("overdue_delay", "stale_delay")
    return number_rows(
        reported, "place", ["designer"], [max_delay.desc(), "document_id"]
    ).select(
        "designer", "place", "document_id", "file_name", "overdue_delay", "stale_delay"
    )


def _get_flagged_documents(vault: Vault, as_of: datetime, grace_days: int) -> DataFrame:
    """Return one row per overdue or stale document; a delay is null if its rule does not apply."""
    overdue = overdue_documents(filter_vault_to_corrections(vault), as_of, grace_days)
    stale = stale_documents(vault).select(
        "document_id",
        "file_name",
        days_between("companion_ts", as_of).alias("stale_delay"),
    )
    return (
        overdue.unionByName(stale, allowMissingColumns=True)
        .groupBy("document_id", "file_name")
        .agg(
            F.max("delay").alias("overdue_delay"),
            F.max("stale_delay").alias("stale_delay"),
        )
    )
