"""Backfill overdue snapshots for past dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from draftwatch.conventions import GRACE_DAYS
from draftwatch.plans.backlog import overdue_snapshots
from draftwatch.sources.tables import DatePartitionedTable
from draftwatch.vault import Vault

SNAPSHOT_SCHEMA = {
    "snapshot_date": "date",
    "document_id": "bigint",
    "status_id": "bigint",
    "delay": "int",
}


def backfill_overdue(
    vault: Vault,
    path: str,
    dates: Sequence[date],
    grace_days: int = GRACE_DAYS,
    only_missing: bool = False,
) -> DataFrame:
    """Write the snapshots for ``dates`` in one pass over the history and return the full table.

    Partitions for other dates are unchanged. With ``only_missing``, existing dates are skipped.
    """
    table = DatePartitionedTable(vault.spark, path, SNAPSHOT_SCHEMA, "snapshot_date")
    pending_dates = sorted(set(dates) - table.dates() if only_missing else dates)
    if pending_dates:
        table.replace_dates(
            overdue_snapshots(vault, pending_dates, grace_days), pending_dates
        )
    return table.read()
