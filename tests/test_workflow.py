"""Tests comparing the status history and derived reports to hand-computed results."""

from datetime import date, timedelta

import pytest

from draftwatch import Vault
from draftwatch.plans import audits, backlog, workflow
from draftwatch.queries import AS_OF
from tests.golden import GOLDEN_TABLES
from tests.support import assert_rows, at, make_vault, sql_rows

# Statuses 1 and 2 are correction statuses. Document 1 has a duplicate row, a tie and a large gap
# in its transition numbers, a null timestamp and an out-of-order timestamp.
TRANSITION_LOG = [
    (1, 1, "2024-01-01", 4),
    (1, 2, "2024-01-03", 1),
    (1, 2, "2024-01-03", 1),
    (1, 2, "2024-01-02", 4),
    (1, 200_000, "2024-01-06", 2),
    (1, 200_001, None, 4),
    (1, 200_002, "2024-01-08", None),
    (1, 200_003, "2024-01-07", 1),
    (2, 1, "2024-03-01", 1),
    (2, 2, "2024-03-03", 4),
    (3, 1, "2024-03-12", 1),
]


@pytest.fixture(scope="module")
def vault(spark):
    return make_vault(spark, GOLDEN_TABLES | {"transitions": TRANSITION_LOG})


def test_status_interval_ends_at_next_transition_regardless_of_timestamp_order(vault):
    intervals_df = workflow.status_intervals(vault).filter("document_id = 1")
    assert_rows(
        intervals_df.select("transition_nr", "status_id", "days"),
        [
            (1, 4, 2),
            (2, 1, 3),
            (200_000, 2, 2),
            (200_002, None, -1),
            (200_003, 1, None),
        ],
    )


def test_episode_spans_sequence_gaps_and_consecutive_correction_statuses(vault):
    assert_rows(
        workflow.correction_episodes(vault)
        .filter("document_id = 1")
        .drop("document_id"),
        [
            (1, 1, at("2024-01-03"), at("2024-01-08"), 2, 5),
            (2, 1, at("2024-01-07"), None, 1, None),
        ],
    )


def test_open_episodes_are_right_censored(vault):
    expected_curve = [(1, 2, 4, 1, 3 / 4), (1, 5, 2, 1, 3 / 4 * 1 / 2)]
    assert_rows(workflow.correction_survival(vault, AS_OF), expected_curve)


def test_counts_each_anomaly_type(vault):
    assert_rows(audits.history_anomalies(vault), [(1, 1, 1, 1, 199_997, 1)])


def test_detects_mismatch_between_current_status_and_history(vault):
    assert_rows(audits.status_mismatches(vault), [(2, 2, 2, 4, True)])


def test_daily_backlog_matches_brute_force(spark, messy_folder):
    active_ids = {row[0] for row in sql_rows(messy_folder, "filter_equals")}
    intervals = sorted(
        row
        for row in sql_rows(messy_folder, "status_intervals")
        if row[0] in active_ids
    )
    days = [date(2024, 1, 20) + timedelta(days=offset) for offset in range(60)]
    expected = []
    for day in days:
        states = {
            row[0]: (row[2], row[3].date()) for row in intervals if row[3].date() <= day
        }
        ages = [
            (day - entry_date).days
            for status, entry_date in states.values()
            if status in (1, 2)
        ]
        expected.append((day, len(ages), sum(age > 3 for age in ages)))
    vault = Vault.from_folder(spark, messy_folder)
    assert_rows(
        backlog.overdue_backlog_daily(vault, days[0], days[-1], grace_days=3), expected
    )
