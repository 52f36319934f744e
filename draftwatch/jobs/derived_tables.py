"""Write cleaned versions of the vault's tables for downstream consumers."""

from pyspark.sql import DataFrame

from draftwatch.plans.folder_tree import completed_closure
from draftwatch.plans.workflow import status_intervals
from draftwatch.sources.tables import emit_report
from draftwatch.vault import Vault


def write_status_history(vault: Vault, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with status intervals rebuilt from the transition log."""
    return emit_report(status_intervals(vault), path)


def write_repaired_closure(vault: Vault, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the completed folder closure; the vault is unchanged."""
    return emit_report(completed_closure(vault), path)
