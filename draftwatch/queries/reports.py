"""The overdue and companion reports, with their summary and diagnostic views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draftwatch.conventions import GRACE_DAYS
from draftwatch.plans import combined, follow_ups, overdue, overdue_summaries, stale
from draftwatch.queries import AS_OF
from draftwatch.vault import Source, Vault


def overdue_in_status(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return documents that have been in correction longer than the grace period."""
    return overdue.overdue_in_status(Vault.of(spark, source), as_of, grace_days)


def overdue_exclusion_reasons(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Why each document is or is not in the overdue report."""
    return overdue.overdue_exclusion_reasons(Vault.of(spark, source), as_of, grace_days)


def overdue_by_project(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Count overdue documents per project in aging buckets."""
    return overdue_summaries.overdue_by_project(
        Vault.of(spark, source), as_of, grace_days
    )


def overdue_by_designer(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Rank designers by overdue document count."""
    return overdue_summaries.overdue_by_designer(
        Vault.of(spark, source), as_of, grace_days
    )


def overdue_top_per_project(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return the ten most overdue documents per project."""
    return overdue_summaries.overdue_top_per_project(
        Vault.of(spark, source), as_of, grace_days
    )


def overdue_grace_sweep(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """How the overdue report's size depends on the grace period."""
    return overdue_summaries.overdue_grace_sweep(Vault.of(spark, source), as_of)


def overdue_folder_rollup(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Count the live and overdue documents in each folder's subtree."""
    return overdue_summaries.overdue_folder_rollup(
        Vault.of(spark, source), as_of, grace_days
    )


def stale_companions(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return text documents revised on a later day than their assembly drawings."""
    return stale.stale_companions(Vault.of(spark, source), as_of)


def stale_exclusion_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reason each text document is included in or excluded from the companion report."""
    return stale.stale_exclusion_reasons(Vault.of(spark, source))


def companion_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count documents per project whose drawings are missing, undated, up to date or stale."""
    return stale.companion_coverage(Vault.of(spark, source))


def drawings_to_update(spark: SparkSession, source: Source) -> DataFrame:
    """Return the drawings of documents in the companion report, with each drawing's designer."""
    return stale.drawings_to_update(Vault.of(spark, source))


def project_scorecard(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return one row per project with its size and metrics from both reports."""
    return combined.project_scorecard(Vault.of(spark, source), as_of, grace_days)


def designer_worklists(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Combine both reports into one prioritized worklist per designer."""
    return combined.designer_worklists(Vault.of(spark, source), as_of, grace_days)


def untouched_corrections(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Find overdue documents with no revisions since their delay began."""
    return follow_ups.untouched_corrections(Vault.of(spark, source), as_of, grace_days)


def understated_delays(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Find documents whose delay was reset by a transition between correction statuses."""
    return follow_ups.understated_delays(Vault.of(spark, source), as_of, grace_days)


def masked_stale_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Find documents whose stale drawings are masked by a newer drawing outside their project."""
    return follow_ups.masked_stale_documents(Vault.of(spark, source))
