"""Queries that run a streaming job from scratch until all available files are processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draftwatch.conventions import GRACE_DAYS
from draftwatch.queries import AS_OF
from draftwatch.session import new_work_path
from draftwatch.streaming.archive import TransitionArchive
from draftwatch.streaming.daily_corrections import DailyCorrections
from draftwatch.streaming.job import Feed
from draftwatch.streaming.responses import CorrectionResponses
from draftwatch.streaming.sessions import RevisionSessions
from draftwatch.streaming.watches import OverdueReportJob, StaleReportJob
from draftwatch.vault import Source


def stream_transition_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly counts of archived and quarantined transitions."""
    work_dir = new_work_path(spark, "archive")
    return TransitionArchive(Feed(spark, source), work_dir).catch_up()


def stream_overdue_watch(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """The overdue report, kept current as transitions arrive."""
    work_dir = new_work_path(spark, "overdue-watch")
    return OverdueReportJob(Feed(spark, source), work_dir, as_of, grace_days).catch_up()


def stream_stale_companions(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the companion report, updated incrementally as save events arrive."""
    work_dir = new_work_path(spark, "stale-watch")
    return StaleReportJob(Feed(spark, source), work_dir, as_of).catch_up()


def stream_daily_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate returns for correction by project and day."""
    work_dir = new_work_path(spark, "daily-corrections")
    return DailyCorrections(Feed(spark, source), work_dir).catch_up()


def stream_revision_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each document's save events."""
    work_dir = new_work_path(spark, "sessions")
    return RevisionSessions(Feed(spark, source), work_dir).catch_up()


def stream_correction_response(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each return for correction was followed by a save within a week."""
    work_dir = new_work_path(spark, "responses")
    return CorrectionResponses(Feed(spark, source), work_dir).catch_up()
