"""Maintain a register that tracks new, ongoing and resolved overdue cases."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, ifnull, isnotnull, isnull, lit, when

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import to_calendar_date
from draftwatch.plans.backlog import overdue_snapshots
from draftwatch.session import materialize
from draftwatch.sources.tables import KeyedTable
from draftwatch.vault import Vault

logger = logging.getLogger(__name__)

REGISTER_SCHEMA = {
    "document_id": "bigint",
    "first_seen": "date",
    "last_seen": "date",
    "times_listed": "int",
    "delay": "int",
    "resolved_on": "date",
}


def merge_overdue_register(
    vault: Vault, path: str, run_dates: Sequence[date], grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Upsert the overdue snapshots for ``run_dates`` in date order and return the register.

    Each run date is committed atomically with its changes, and dates at or before the register's
    high-water mark are skipped, so interrupted or repeated runs never double-count a case.
    """
    register = KeyedTable(vault.spark, path, REGISTER_SCHEMA, ["document_id"])
    pending_dates = sorted(
        {day for day in run_dates if not register.has_reached(day.toordinal())}
    )
    for day in sorted(set(run_dates).difference(pending_dates)):
        logger.warning(
            "the register at %s has already reached %s; skipping that run", path, day
        )
    if pending_dates:
        snapshots_df = materialize(overdue_snapshots(vault, pending_dates, grace_days))
        for day in pending_dates:
            overdue_df = snapshots_df.filter(
                col("snapshot_date") == to_calendar_date(day)
            )
            register.upsert(
                _changed_cases(register.read(), overdue_df, day),
                position=day.toordinal(),
            )
    return register.read()


def _changed_cases(
    register_df: DataFrame, overdue_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the rows to upsert for cases that are new, ongoing, reopened or resolved in a run."""
    run_date_col = to_calendar_date(run_date)
    is_overdue = isnotnull("listed_delay")
    delays_df = overdue_df.select("document_id", col("delay").alias("listed_delay"))
    return (
        register_df.join(delays_df, "document_id", "full")
        .filter(is_overdue | isnull("resolved_on"))
        .select(
            "document_id",
            coalesce("first_seen", run_date_col).alias("first_seen"),
            when(is_overdue, run_date_col)
            .otherwise(col("last_seen"))
            .alias("last_seen"),
            (ifnull("times_listed", lit(0)) + is_overdue.cast("int")).alias(
                "times_listed"
            ),
            coalesce("listed_delay", "delay").alias("delay"),
            when(~is_overdue, run_date_col).alias("resolved_on"),
        )
    )
