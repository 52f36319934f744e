"""Build the companion report in two persisted steps so its staging table can be inspected."""

from pyspark.sql import DataFrame

from draftwatch.operators.history import attach_last_activity
from draftwatch.plans import stale
from draftwatch.sources.tables import SnapshotTable, emit_report
from draftwatch.vault import Vault


def stage_companion_candidates(vault: Vault, path: str) -> DataFrame:
    """Overwrite the staging table with the current candidates, leaving ``companion_ts`` null.

    Nothing is written if any row violates a constraint.
    """
    candidates_df = attach_last_activity(
        stale.candidates(vault), vault.user_revisions, "document_ts"
    )
    return emit_report(stale.stage(vault, candidates_df), path)


def update_companion_dates(vault: Vault, path: str) -> DataFrame:
    """Set each staged row's ``companion_ts`` to the latest save time of its matching drawings."""
    staged_df = SnapshotTable(vault.spark, path).read().drop("companion_ts")
    updated_df = stale.with_drawings(vault, staged_df, "companion_pattern")
    return emit_report(updated_df.select(*stale.STAGING_SCHEMA), path)
