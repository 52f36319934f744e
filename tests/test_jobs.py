"""Tests for batch job idempotency and recovery after interruption."""

import csv
import random
from datetime import date, timedelta

import pytest

from draftwatch import ReconciliationError, StagingError, Vault
from draftwatch.jobs import retention, staging
from draftwatch.jobs.backfill import backfill_overdue
from draftwatch.jobs.delivery import deliver_project_reports, read_delivered
from draftwatch.jobs.derived_tables import write_repaired_closure
from draftwatch.jobs.latest_transitions import merge_latest_transitions
from draftwatch.jobs.publish import publish_reports, read_published
from draftwatch.jobs.register import merge_overdue_register
from draftwatch.jobs.repair import read_repaired, repair_vault
from draftwatch.queries import AS_OF
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.tables import SnapshotTable
from tests.golden import (
    GOLDEN_OVERDUE,
    GOLDEN_STALE,
    GOLDEN_TABLES,
    golden_with_added_rows,
    golden_with_replaced_rows,
)
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_vault,
    settings,
    stop_at_commit,
)

OVERLONG_VALUE_TABLES = golden_with_added_rows(
    attribute_values=[(101, 47, 2, "я" * 101)]
)
RUN_DATES = [date(2024, 3, 1), date(2024, 3, 8), date(2024, 3, 15)]


@pytest.fixture
def golden(spark):
    return make_vault(spark, GOLDEN_TABLES)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path)


def make_vault_with_transitions(spark, transitions):
    return make_vault(spark, GOLDEN_TABLES | {"transitions": transitions})


def test_republish_overwrites_only_target_date(spark, golden, path):
    tomorrow = AS_OF + timedelta(days=1)
    publish_reports(golden, path, AS_OF)
    publish_reports(golden, path, tomorrow)
    publish_reports(golden, path, tomorrow, grace_days=100)
    assert_rows(read_published(spark, path, tomorrow.date())["overdue"], [])
    assert_rows(read_published(spark, path, AS_OF.date())["overdue"], GOLDEN_OVERDUE)
    assert_rows(read_published(spark, path, AS_OF.date())["stale"], GOLDEN_STALE)


def test_interrupted_publish_preserves_previous_version(spark, golden, path):
    publish_reports(golden, path, AS_OF)
    with stop_at_commit(1):
        publish_reports(golden, path, AS_OF, grace_days=100)
    assert_rows(read_published(spark, path, AS_OF.date())["overdue"], GOLDEN_OVERDUE)


def test_publish_writes_nothing_if_one_report_fails(spark, tmp_path):
    with pytest.raises(StagingError):
        publish_reports(make_vault(spark, OVERLONG_VALUE_TABLES), str(tmp_path), AS_OF)
    assert list(tmp_path.iterdir()) == []


def test_staging_writes_nothing_on_constraint_violation(spark, tmp_path):
    with pytest.raises(StagingError, match="document_id=101"):
        staging.stage_companion_candidates(
            make_vault(spark, OVERLONG_VALUE_TABLES), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_staging_update_is_atomic_and_idempotent(spark, golden, golden_folder, path):
    staging.stage_companion_candidates(golden, path)
    with stop_at_commit(1):
        staging.update_companion_dates(golden, path)
    staged_df = SnapshotTable(spark, path).read()
    assert_matches_sql(staged_df, golden_folder, "stage_companion_candidates")
    staging.update_companion_dates(golden, path)
    rerun_df = staging.update_companion_dates(golden, path)
    assert_matches_sql(rerun_df, golden_folder, "update_companion_dates")


def test_closure_repair_is_idempotent(spark, messy_folder, path):
    vault = Vault.from_folder(spark, messy_folder)
    repaired_df = write_repaired_closure(vault, path)
    rerun_df = write_repaired_closure(
        vault.with_tables(folder_closure=repaired_df), path
    )
    assert not all(row.stored for row in repaired_df.collect())
    assert_rows(
        rerun_df.drop("hops"), [(*row[:3], True) for row in repaired_df.collect()]
    )


def test_backdated_transition_with_higher_number_ends_earlier_correction(spark, path):
    history = [
        (1, 1, "2024-01-01", 1),
        (1, 2, "2024-03-01", 2),
        (1, 3, "2024-02-01", 4),
    ]
    dates = [date(2024, 1, 2), date(2024, 1, 31), date(2024, 2, 1), date(2024, 3, 31)]
    assert_rows(
        backfill_overdue(make_vault_with_transitions(spark, history), path, dates),
        [(dates[1], 1, 1, 30)],
    )


def test_backfill_fills_missing_dates_or_overwrites_requested_dates(spark, path):
    first_date, second_date = RUN_DATES[:2]
    old_vault = make_vault_with_transitions(spark, [(1, 1, "2024-02-20", 1)])
    new_vault = make_vault_with_transitions(spark, [(2, 1, "2024-02-20", 2)])
    backfill_overdue(old_vault, path, [first_date])
    with stop_at_commit(1):
        backfill_overdue(new_vault, path, [first_date, second_date])
    backfilled_df = backfill_overdue(
        new_vault, path, [first_date, second_date], only_missing=True
    )
    assert_rows(backfilled_df, [(first_date, 1, 1, 10), (second_date, 2, 2, 17)])
    assert_rows(
        backfill_overdue(new_vault, path, [first_date]),
        [(first_date, 2, 2, 10), (second_date, 2, 2, 17)],
    )


def test_transition_merge_is_unaffected_by_batching_replays_and_interruptions(
    spark, messy_folder, path
):
    transitions = generate_messy_tables()["transitions"]
    random.Random(0).shuffle(transitions)
    batch_a, batch_b, batch_c = (
        make_df(spark, transitions[start::3], **SCHEMAS["transitions"])
        for start in range(3)
    )
    with stop_at_commit(2):
        merge_latest_transitions(spark, path, [batch_c, batch_a])
    merged_df = merge_latest_transitions(spark, path, [batch_a, batch_b, batch_c])
    assert_matches_sql(merged_df, messy_folder, "merge_latest_transitions")


def test_cases_are_opened_resolved_and_reopened(spark, path):
    reopened = [
        (1, 1, "2024-02-20", 1),
        (1, 2, "2024-03-05", 4),
        (1, 3, "2024-03-10", 1),
    ]
    resolved = [(2, 1, "2024-02-27", 1), (2, 2, "2024-03-08", 4)]
    first_date, second_date, third_date = RUN_DATES
    assert_rows(
        merge_overdue_register(
            make_vault_with_transitions(spark, reopened + resolved), path, RUN_DATES
        ),
        [
            (1, first_date, third_date, 2, 5, None),
            (2, first_date, first_date, 1, 3, second_date),
        ],
    )


def test_register_merge_does_not_double_count_runs(spark, messy_folder, path):
    vault = Vault.from_folder(spark, messy_folder)
    with stop_at_commit(3):
        merge_overdue_register(vault, path, RUN_DATES)
    merge_overdue_register(vault, path, RUN_DATES)
    rerun_df = merge_overdue_register(vault, path, RUN_DATES[-1:])
    assert_matches_sql(rerun_df, messy_folder, "merge_overdue_register")


def test_read_published_preserves_sort_order(spark, golden, path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        publish_reports(golden, path, AS_OF)
    reports = read_published(spark, path, AS_OF.date())
    assert [row.document_id for row in reports["overdue"].collect()] == [
        2,
        2,
        10,
        1,
        10,
    ]
    assert reports["stale"].collect() == GOLDEN_STALE


def test_backfill_includes_only_dates_after_grace_period_and_before_interval_end(
    spark, path
):
    history = [
        (1, 1, "2024-01-10", 1),
        (1, 2, "2024-01-14", 4),
        (2, 1, "2024-01-17", 1),
    ]
    history += [
        (3, 1, "2020-01-01", 1),
        (3, 2, "2024-01-10", 4),
        (10, 1, "2030-01-01", 1),
    ]
    dates = [date(2024, 1, day) for day in (9, 11, 12, 13, 14, 18, 19)]
    overdue_rows = backfill_overdue(
        make_vault_with_transitions(spark, history), path, dates
    ).collect()
    document_days = sorted(
        (row.document_id, row.snapshot_date.day) for row in overdue_rows
    )
    assert document_days == [(1, 12), (1, 13), (2, 19), (3, 9)]


def test_delivered_csv_preserves_order_and_special_characters_without_spark(
    spark, tmp_path
):
    names = ['a,"b"\\', " c\r\nd ", "e\rf\n", '""', "#g", "\\"]
    tables = golden_with_replaced_rows("folders", (10, "", 0), (11, None, 0))
    added_ids = range(20, 20 + len(names))
    tables = tables | {
        "vault_documents": tables["vault_documents"]
        + [(n, names[n - 20], 1, 0) for n in added_ids],
        "transitions": tables["transitions"]
        + [(n, 1, f"2024-01-{50 - n}", 1) for n in added_ids],
        "document_folders": tables["document_folders"] + [(n, 10) for n in added_ids],
    }
    delivered_df = deliver_project_reports(
        make_vault(spark, tables), str(tmp_path), AS_OF
    )
    expected = ["Корпус.sldprt", "Вал.sldprt", *names, GOLDEN_STALE[1][2]]
    first_project_df = delivered_df.filter("project_id = 10")
    assert_rows(first_project_df.select("row_nr", "file_name"), enumerate(expected, 1))
    projects_df = delivered_df.select("project_id", "project_name").distinct()
    assert_rows(projects_df, [(10, ""), (11, None), (12, "Старое")])
    (csv_path,) = tmp_path.glob("2024-03-15/v000001/project_id=10/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [record["file_name"] for record in csv.DictReader(csv_file)] == expected


def test_redelivery_omits_projects_without_findings(spark, golden, path):
    deliver_project_reports(golden, path, AS_OF)
    with stop_at_commit(1):
        deliver_project_reports(golden, path, AS_OF, grace_days=100)
    assert read_delivered(spark, path, AS_OF.date()).count() == 7
    redelivered_df = deliver_project_reports(golden, path, AS_OF, grace_days=100)
    assert_rows(
        redelivered_df.select("project_id", "row_nr", "report"),
        [(n, 1, "stale") for n in (10, 11)],
    )


def test_vault_repair_logs_changes_and_is_idempotent(spark, path):
    # The file name deliberately has an underscore in place of a dot.
    mistyped = "ИГТ_100005.001.01.001СБ.slddrw"
    repaired = "ИГТ.100005.001.01.001СБ.slddrw"
    added_rows = {
        "vault_documents": [(301, mistyped, 4, 0)],
        "user_revisions": [(301, "2024-03-01")],
    }
    vault = make_vault(
        spark,
        golden_with_added_rows(**added_rows, folder_closure=[(3, 30, 7), (30, 30, 2)]),
    )
    assert_rows(
        repair_vault(vault, path, AS_OF), [("stale", 105, "added", 0, 1, None, 14)]
    )
    log_path = f"{path}/v000001/log"
    assert_rows(
        spark.read.parquet(f"{log_path}/renamed_files"),
        [(301, mistyped, repaired, "drawing")],
    )
    expected_changes = [(1, 30, 0, None, "added"), (3, 30, 1, 7, "changed")]
    assert_rows(spark.read.parquet(f"{log_path}/closure_changes"), expected_changes)
    assert_rows(repair_vault(read_repaired(spark, path), path, AS_OF), [])


def test_archive_reconciliation_failure_preserves_previous_version(
    golden, path, monkeypatch
):
    retention.archive_vault_history(golden, path, AS_OF, AS_OF)
    monkeypatch.setattr(retention, "WORKING_OUTCOMES", ("recent",))
    with pytest.raises(ReconciliationError, match="overdue report"):
        retention.archive_vault_history(golden, path, AS_OF, AS_OF)
    assert retention.with_working_set(golden, path).transitions.count() == 14
