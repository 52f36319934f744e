"""Follow-up analyses for the overdue and companion reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import days_between
from draftwatch.operators.companions import get_companion_drawings, is_stale
from draftwatch.operators.history import attach_last_activity
from draftwatch.operators.joins import skew_join
from draftwatch.plans.overdue import (
    filter_vault_to_corrections,
    documents_in_correction,
    overdue_documents,
)
from draftwatch.plans.stale import get_candidates_with_timestamps
from draftwatch.plans.workflow import episodes
from draftwatch.vault import Vault


def untouched_corrections(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return reported overdue documents with no saves since the day their delay began.

    The report alone cannot distinguish a long-running correction from one that was never started.
    """
    vault = filter_vault_to_corrections(vault)
    reported = vault.in_any_project(overdue_documents(vault, as_of, grace_days))
    inactive = attach_last_activity(reported, vault.user_revisions).filter(
        isnull("last_ts") | (days_between("last_ts", as_of) > col("delay"))
    )
    return vault.with_designer(inactive)


def understated_delays(
    vault: Vault, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return documents that have been in correction longer than their latest transition suggests.

    A transition between correction statuses resets the reported delay and may drop the document
    from the report. ``shown_delay`` is measured from that transition, and ``true_delay`` from the
    start of the correction episode.
    """
    vault = filter_vault_to_corrections(vault)
    delays = (
        episodes(vault)
        .filter(isnull("end_ts"))
        .select(
            "document_id",
            days_between("last_move_ts", as_of).alias("shown_delay"),
            days_between("start_ts", as_of).alias("true_delay"),
        )
    )
    understated = delays.filter(
        col("true_delay") > greatest("shown_delay", lit(grace_days))
    )
    return documents_in_correction(vault).join(understated, "document_id")


def masked_stale_documents(vault: Vault) -> DataFrame:
    """Return candidates that pass the companion report only due to a drawing outside their project.

    The report uses the latest drawing in the whole vault, so a recent copy elsewhere can mask
    stale drawings in the document's own project. Drawings without a timestamp are ignored.
    """
    drawings = get_companion_drawings(vault.documents, vault.conventions).drop(
        "file_name"
    )
    project_drawings = (
        vault.with_placements(attach_last_activity(drawings, vault.user_revisions))
        .groupBy("designation", "project_id")
        .agg(F.max("last_ts").alias("own_drawing_ts"))
    )
    passing = get_candidates_with_timestamps(vault).filter(
        ~is_stale("document_ts", "companion_ts")
    )
    joined = skew_join(
        vault.with_projects(passing), project_drawings, ["designation", "project_id"]
    )
    return joined.filter(is_stale("document_ts", "own_drawing_ts")).select(
        "document_id",
        "project_id",
        "file_name",
        "document_ts",
        "own_drawing_ts",
        "companion_ts",
    )
