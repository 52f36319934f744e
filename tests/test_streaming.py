"""Tests for streaming jobs with late and duplicate rows, multiple batches, crashes and restarts."""

import os
import random
from datetime import timedelta
from functools import partial

import pytest

from draftwatch import SchemaError, StagingError
from draftwatch.queries import AS_OF
from draftwatch.streaming.archive import TransitionArchive
from draftwatch.streaming.daily_corrections import DailyCorrections
from draftwatch.streaming.job import Feed
from draftwatch.streaming.responses import CorrectionResponses
from draftwatch.streaming.sessions import RevisionSessions
from draftwatch.streaming.watches import OverdueReportJob, StaleReportJob
from tests.golden import (
    GOLDEN_OVERDUE,
    GOLDEN_STALE,
    GOLDEN_TABLES,
    golden_with_added_rows,
)
from tests.support import (
    assert_rows,
    at,
    append_file,
    append_file_without_column,
    write_vault,
)

STREAMED_TABLES = ("transitions", "user_revisions")

# Maps each job's SQL query name to (job factory, commits per micro-batch).
JOBS = {
    "stream_transition_archive": (TransitionArchive, 2),
    "stream_overdue_watch": (partial(OverdueReportJob, as_of=AS_OF), 2),
    "stream_stale_companions": (partial(StaleReportJob, as_of=AS_OF), 2),
    "stream_daily_corrections": (DailyCorrections, 2),
    "stream_revision_sessions": (RevisionSessions, 2),
    "stream_correction_response": (CorrectionResponses, 2),
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "vault"


@pytest.fixture
def start(spark, inbox, tmp_path):
    """Return a factory that creates each job on the same folders to simulate a restart."""
    return lambda job_factory, **options: job_factory(
        Feed(spark, str(inbox), 1), str(tmp_path / "job"), **options
    )


def exclude_streamed_tables(tables):
    return {name: rows for name, rows in tables.items() if name not in STREAMED_TABLES}


def stop_after_first_batch(job):
    """Run a job and interrupt it after the first batch is written but before Spark commits it."""
    original_apply = job.apply

    def apply_and_stop(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    job.apply = apply_and_stop
    with pytest.raises(Exception, match="stopped by the test"):
        job.catch_up()


def test_higher_transition_number_removes_document_from_overdue_report(inbox, start):
    write_vault(inbox, GOLDEN_TABLES)
    assert_rows(start(OverdueReportJob, as_of=AS_OF).catch_up(), GOLDEN_OVERDUE)
    append_file(
        inbox, "transitions", [(2, 2, "2024-03-14", 1), (1, 1, "2024-03-15", 4)]
    )
    assert_rows(start(OverdueReportJob, as_of=AS_OF).catch_up(), GOLDEN_OVERDUE[2:])


def test_later_as_of_increases_delays_without_new_batches(inbox, start):
    write_vault(inbox, GOLDEN_TABLES)
    start(StaleReportJob, as_of=AS_OF).catch_up()
    updated_df = start(StaleReportJob, as_of=AS_OF + timedelta(days=3)).catch_up()
    assert_rows(updated_df, [(*row[:-1], row[-1] + 3) for row in GOLDEN_STALE])


def test_drawing_revisions_add_and_remove_stale_documents(inbox, start):
    write_vault(inbox, exclude_streamed_tables(GOLDEN_TABLES))
    job = start(StaleReportJob, as_of=AS_OF)
    query = job.follow("0 seconds")
    try:
        append_file(inbox, "user_revisions", [(201, "2024-03-01"), (101, "2024-03-02")])
        query.processAllAvailable()
        assert_rows(job.result().select("document_id", "delay"), [(101, 14), (110, 14)])
        append_file(inbox, "user_revisions", [(202, "2024-03-02")])
        query.processAllAvailable()
        assert_rows(job.result().select("document_id", "delay"), [(110, 13)])
    finally:
        query.stop()


def test_stale_report_job_fails_when_value_exceeds_length_limit(inbox, start):
    write_vault(
        inbox, golden_with_added_rows(attribute_values=[(105, 47, 1, "я" * 101)])
    )
    with pytest.raises(StagingError):
        start(StaleReportJob).catch_up()


def test_late_revision_merges_two_sessions(inbox, start):
    timestamps = ["2024-03-09 23:30", "2024-03-10 00:30", "2024-03-10 01:00:00.000001"]
    write_vault(inbox, {"user_revisions": [(1, ts) for ts in timestamps]})
    assert start(RevisionSessions).catch_up().count() == 3
    append_file(inbox, "user_revisions", [(1, "2024-03-10 00:00"), (1, timestamps[0])])
    first, second, third = map(at, timestamps)
    assert_rows(
        start(RevisionSessions).catch_up(),
        [(1, first, second, 3), (1, third, third, 1)],
    )


def test_file_with_missing_column_fails_running_and_restarted_streams(inbox, start):
    write_vault(inbox, GOLDEN_TABLES)
    running_job = start(TransitionArchive)
    changes_df = running_job.changes()
    running_job.changes = lambda: changes_df
    append_file_without_column(inbox, "transitions", "ts")
    for job in (running_job, start(TransitionArchive)):
        with pytest.raises(
            SchemaError, match="table transitions has no column ts in .*short"
        ):
            job.catch_up()
        assert job.quarantine.read().isEmpty()


def test_resume_fails_when_tables_exist_without_checkpoint(inbox, start, tmp_path):
    write_vault(inbox, {})
    (tmp_path / "job" / "sessions").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        start(RevisionSessions).catch_up()


def test_late_file_with_old_modification_time_is_processed(inbox, start):
    write_vault(inbox, {"user_revisions": [(1, "2024-03-01")]})
    start(RevisionSessions).catch_up()
    old_mtime = at("2020-01-01").timestamp()
    os.utime(
        append_file(inbox, "user_revisions", [(2, "2020-01-01")]),
        (old_mtime, old_mtime),
    )
    assert_rows(start(RevisionSessions).catch_up().select("document_id"), [(1,), (2,)])


def test_revision_marks_corrections_answered_within_one_week_inclusive(inbox, start):
    timestamps = [
        "2024-03-05 11:59:59.999999",
        "2024-03-05 12:00",
        "2024-03-12 12:00",
        "2024-03-13",
    ]
    transitions = [(1, 1, ts, 1) for ts in timestamps]
    write_vault(
        inbox, exclude_streamed_tables(GOLDEN_TABLES) | {"transitions": transitions}
    )
    assert start(CorrectionResponses).catch_up().filter("answered").isEmpty()
    append_file(inbox, "user_revisions", [(1, "2024-03-12 12:00")])
    responses_df = start(CorrectionResponses).catch_up().select("entry_ts", "answered")
    assert_rows(
        responses_df, zip(map(at, timestamps), [False, True, True, False], strict=True)
    )


def test_invalid_rows_are_quarantined_with_first_failed_check(inbox, start, tmp_path):
    input_rows = [
        (5, 1, "2024-03-02", None),
        (9999, None, None, 1),
        (9999, 1, "2024-03-02", 1),
    ]
    write_vault(inbox, GOLDEN_TABLES | {"transitions": input_rows})
    job = start(TransitionArchive)
    job.catch_up()
    assert_rows(job.archive.read().select("document_id"), [(5,)])
    assert_rows(
        job.quarantine.read().select("outcome"),
        [("null_number",), ("unknown_document",)],
    )
    assert list(tmp_path.glob("job/archive/*/month_start=2024-03-01"))
