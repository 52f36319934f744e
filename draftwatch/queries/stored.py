"""Queries that run a batch job from scratch and read back its output table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import timestamp_ntz_literal
from draftwatch.jobs import (
    backfill,
    delivery,
    derived_tables,
    latest_transitions,
    publish,
    register,
    repair,
    retention,
    staging,
)
from draftwatch.plans import backlog
from draftwatch.queries import AS_OF, FIRST_DAY
from draftwatch.session import new_work_path
from draftwatch.vault import Source, Vault


def publish_reports(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Publish both reports with the same as-of timestamp."""
    output_dir = new_work_path(spark, "reports")
    return publish.publish_reports(
        Vault.of(spark, source), output_dir, as_of, grace_days
    )


def stage_companion_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Write the companion report's staging table, without the drawing dates."""
    path = new_work_path(spark, "staging")
    return staging.stage_companion_candidates(Vault.of(spark, source), path)


def update_companion_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Write the staging table, then update it with the drawing dates."""
    vault = Vault.of(spark, source)
    path = new_work_path(spark, "staging")
    staging.stage_companion_candidates(vault, path)
    return staging.update_companion_dates(vault, path)


def status_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Write the status history, with a start and end time for each status interval."""
    path = new_work_path(spark, "status-history")
    return derived_tables.write_status_history(Vault.of(spark, source), path)


def closure_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Write the full transitive closure of the folder hierarchy to a new table."""
    path = new_work_path(spark, "closure")
    return derived_tables.write_repaired_closure(Vault.of(spark, source), path)


def overdue_backfill(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Backfill an overdue snapshot for every past month end."""
    path = new_work_path(spark, "snapshots")
    dates = backlog.month_ends(FIRST_DAY, as_of.date())
    return backfill.backfill_overdue(Vault.of(spark, source), path, dates, grace_days)


def merge_latest_transitions(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the latest transitions in batches: prior years, this year onward, null timestamps."""
    transitions = Vault.of(spark, source).transitions
    is_recent = col("ts") >= timestamp_ntz_literal(datetime(as_of.year, 1, 1))
    batches = [
        transitions.filter(~is_recent),
        transitions.filter(is_recent),
        transitions.filter(isnull("ts")),
    ]
    path = new_work_path(spark, "latest-transitions")
    return latest_transitions.merge_latest_transitions(spark, path, batches)


def merge_overdue_register(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Merge the last three weekly runs into the register of overdue cases."""
    path = new_work_path(spark, "register")
    run_dates = [as_of.date() - timedelta(weeks=weeks) for weeks in (2, 1, 0)]
    return register.merge_overdue_register(
        Vault.of(spark, source), path, run_dates, grace_days
    )


def deliver_project_reports(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Export both reports' findings to one CSV file per project and read them back."""
    output_dir = new_work_path(spark, "deliveries")
    return delivery.deliver_project_reports(
        Vault.of(spark, source), output_dir, as_of, grace_days
    )


def repair_vault(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Repair mistyped names and the folder hierarchy, and return the findings that change."""
    return repair.repair_vault(
        Vault.of(spark, source), new_work_path(spark, "repaired"), as_of
    )


def archive_vault_history(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Split the history tables into a working set and a prior-year archive; return a summary."""
    output_dir = new_work_path(spark, "history")
    cutoff = datetime(as_of.year, 1, 1)
    return retention.archive_vault_history(
        Vault.of(spark, source), output_dir, cutoff, as_of
    )
