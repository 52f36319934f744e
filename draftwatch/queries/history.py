"""Queries on document workflow history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draftwatch.conventions import GRACE_DAYS
from draftwatch.plans import backlog, documents, workflow
from draftwatch.queries import AS_OF, FIRST_DAY
from draftwatch.vault import Source, Vault


def latest_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's highest-numbered transitions."""
    return documents.latest_transitions(Vault.of(spark, source))


def transition_delays(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return the age, delay and formatted date of each transition."""
    return documents.transition_delays(Vault.of(spark, source), as_of, grace_days)


def status_dwell_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute dwell time statistics for each status."""
    return workflow.status_dwell_times(Vault.of(spark, source))


def status_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count the transitions between each pair of statuses."""
    return workflow.status_flows(Vault.of(spark, source))


def correction_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each continuous period that a document spent in correction."""
    return workflow.correction_episodes(Vault.of(spark, source))


def correction_survival(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the probability that a correction is still open after a given number of days."""
    return workflow.correction_survival(Vault.of(spark, source), as_of)


def rework_by_designer(spark: SparkSession, source: Source) -> DataFrame:
    """Compute correction frequency and mean duration for each designer's documents."""
    return workflow.rework_by_designer(Vault.of(spark, source))


def status_at_revision(spark: SparkSession, source: Source) -> DataFrame:
    """Return the document's status as of each revision."""
    return workflow.status_at_revision(Vault.of(spark, source))


def project_monthly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count revisions, transitions and correction entries per project and month."""
    return workflow.project_monthly_activity(Vault.of(spark, source))


def overdue_backlog_daily(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return daily counts of documents in correction and overdue documents."""
    vault = Vault.of(spark, source)
    return backlog.overdue_backlog_daily(vault, FIRST_DAY, as_of.date(), grace_days)


def workflow_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status sequences that documents follow, with the mean duration of each step."""
    return workflow.workflow_routes(Vault.of(spark, source))


def attribute_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document attribute's values with their revision ranges and who changed them."""
    return documents.attribute_history(Vault.of(spark, source))
