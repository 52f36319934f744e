"""Tests for both reports and their diagnostic views against hand-computed results."""

from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from draftwatch import (
    AmbiguousLookupError,
    Conventions,
    StagingError,
    Vault,
    overdue_in_status,
    stale_companions,
)
from draftwatch.plans import follow_ups
from draftwatch.plans.overdue import overdue_exclusion_reasons
from draftwatch.plans.stale import stage_limit_violations, stale_exclusion_reasons
from draftwatch.queries import AS_OF
from tests.golden import (
    GOLDEN_OVERDUE,
    GOLDEN_STALE,
    GOLDEN_TABLES,
    golden_with_added_rows,
    golden_with_replaced_rows,
)
from tests.support import assert_rows, at, make_vault, sample_vault_path, settings

parametrize_reports = pytest.mark.parametrize(
    "report", [overdue_in_status, stale_companions]
)


@pytest.fixture
def golden(spark):
    return make_vault(spark, GOLDEN_TABLES)


def test_overdue_report(golden):
    rows = [tuple(row) for row in overdue_in_status(golden, AS_OF).collect()]
    assert sorted(rows[:2]) == GOLDEN_OVERDUE[:2]
    assert rows[2:] == GOLDEN_OVERDUE[2:]


def test_companion_report(golden):
    assert [
        tuple(row) for row in stale_companions(golden, AS_OF).collect()
    ] == GOLDEN_STALE


def test_overdue_rows_are_ordered_by_delay_and_designer_ignoring_case(spark):
    rows = overdue_in_status(
        Vault.from_folder(spark, sample_vault_path("sf0.01")), AS_OF
    ).collect()
    sort_keys = [
        (row.delay, row.designer is not None, (row.designer or "").lower())
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_one_day_delay_is_overdue_with_zero_grace_period(golden):
    one_day_delay_row = ("Гайка.sldprt", "14.03.2024  ", 1, 3, None, 20, 10, "Насос")
    assert_rows(
        overdue_in_status(golden, AS_OF, grace_days=0),
        [*GOLDEN_OVERDUE, one_day_delay_row],
    )


def test_delay_equal_to_grace_period_is_not_overdue(golden):
    assert_rows(overdue_in_status(golden, AS_OF, grace_days=5), GOLDEN_OVERDUE[-1:])


def test_as_of_defaults_to_now_in_session_time_zone(spark, golden):
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    start_date = datetime.now(zone).date()
    delay = stale_companions(golden).first().delay
    assert delay in {
        (day - AS_OF.date()).days + 2 for day in (start_date, datetime.now(zone).date())
    }


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_session_time_zone_does_not_affect_reports(spark, golden_folder, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        vault = Vault.from_folder(spark, golden_folder)
        assert_rows(overdue_in_status(vault, AS_OF), GOLDEN_OVERDUE)
        assert_rows(stale_companions(vault, AS_OF), GOLDEN_STALE)


def test_duplicate_rows_do_not_affect_reports(spark):
    tables_to_duplicate = [
        "transitions",
        "user_revisions",
        "revisions",
        "attribute_values",
    ]
    tables_to_duplicate += ["document_folders", "folder_closure"]
    vault = make_vault(
        spark,
        golden_with_added_rows(
            **{name: GOLDEN_TABLES[name] for name in tables_to_duplicate}
        ),
    )
    assert_rows(overdue_in_status(vault, AS_OF), GOLDEN_OVERDUE)
    assert_rows(stale_companions(vault, AS_OF), GOLDEN_STALE)


def test_transition_with_null_number_is_never_latest(spark):
    vault = make_vault(
        spark, golden_with_added_rows(transitions=[(12, None, "2024-01-01", 1)])
    )
    assert_rows(overdue_in_status(vault, AS_OF), GOLDEN_OVERDUE)


def test_latest_transition_with_null_timestamp_supersedes_earlier_ones(spark):
    vault = make_vault(spark, golden_with_added_rows(transitions=[(2, 2, None, 1)]))
    assert_rows(overdue_in_status(vault, AS_OF), GOLDEN_OVERDUE[2:])


@parametrize_reports
def test_report_is_empty_without_active_anchor_folder(spark, report):
    assert_rows(
        report(
            make_vault(spark, golden_with_replaced_rows("folders", (2, "Проекты", 1))),
            AS_OF,
        ),
        [],
    )


@parametrize_reports
def test_report_raises_on_ambiguous_anchor_folder(spark, report):
    with pytest.raises(AmbiguousLookupError, match=r"anchor folder.*\[2, 4\]"):
        report(
            make_vault(spark, golden_with_replaced_rows("folders", (4, "ПРОЕКТЫ", 0))),
            AS_OF,
        )


@parametrize_reports
def test_report_raises_on_ambiguous_designer_attribute(spark, report):
    with pytest.raises(AmbiguousLookupError, match="attribute"):
        report(
            make_vault(
                spark, golden_with_added_rows(vault_attributes=[(49, "П_РАЗРАБ ")])
            ),
            AS_OF,
        )


def test_designers_are_null_without_designer_attribute(spark):
    vault = make_vault(
        spark, golden_with_replaced_rows("vault_attributes", (47, "п.Разраб"))
    )
    expected = [(*row[:4], None, *row[5:]) for row in GOLDEN_OVERDUE]
    assert_rows(overdue_in_status(vault, AS_OF), expected)


@pytest.mark.parametrize(
    ("tables", "field", "blocks_by_document"),
    [
        (
            golden_with_added_rows(attribute_values=[(105, 47, 1, "я" * 100 + " ")]),
            "designer",
            {105: True},
        ),
        (
            golden_with_replaced_rows("folders", (11, "я" * 256, 0)),
            "project_name",
            {2: False, 103: True},
        ),
        (
            golden_with_replaced_rows(
                "vault_documents",
                (102, f"ИГТ.100002.001.01.001И1{'я' * 228}.docx", 4, 0),
            ),
            "file_name",
            {102: True},
        ),
    ],
)
def test_companion_report_raises_on_length_violation(
    spark, tables, field, blocks_by_document
):
    vault = make_vault(spark, tables)
    with pytest.raises(StagingError, match=f"{field} is longer"):
        stale_companions(vault, AS_OF)
    assert_rows(
        stage_limit_violations(vault).select("field", "document_id", "blocks_report"),
        [(field, *violation) for violation in blocks_by_document.items()],
    )


def test_companion_report_allows_max_length_values_and_non_candidate_violations(spark):
    values = [(105, 47, 1, "😀" * 100), (108, 47, 1, "я" * 101)]
    vault = make_vault(spark, golden_with_added_rows(attribute_values=values))
    assert_rows(stale_companions(vault, AS_OF), GOLDEN_STALE)
    assert_rows(stage_limit_violations(vault), [(108, "designer", 101, 100, False)])


def test_reports_support_custom_conventions(spark):
    conventions = Conventions(
        anchor_folder="Хранилище",
        correction_status="утвержден_",
        overdue_exclusions=("%.doc_", "%.slddrw", "a\\%"),
        designation_form="A\\##",
        document_suffix="-spec.odt",
        companion_suffix="%.dwg",
    )
    renamed = [(101, "a\\07-SPEC.odt", 4, 0), (201, "A\\07 top.dwg", 4, 0)]
    vault = make_vault(
        spark, golden_with_replaced_rows("vault_documents", *renamed), conventions
    )
    assert_rows(
        stale_companions(vault, AS_OF),
        [(101, 20, renamed[0][1], "Проекты", "Иванов", 10)],
    )
    assert_rows(
        overdue_in_status(vault, AS_OF).select("document_id", "project_id"), [(14, 2)]
    )


def test_overdue_report_exclusion_reasons(golden):
    reasons = dict(
        overdue_exclusion_reasons(golden, AS_OF).filter("document_id < 100").collect()
    )
    assert reasons == {
        **dict.fromkeys([1, 2, 10], "reported"),
        **dict.fromkeys([4, 14], "other_status"),
        **dict.fromkeys([6, 7, 8, 9, 13], "excluded_name"),
        3: "within_grace",
        5: "deleted",
        11: "no_project",
        12: "no_history",
    }


def test_companion_report_exclusion_reasons(golden):
    assert dict(stale_exclusion_reasons(golden).collect()) == {
        **dict.fromkeys([101, 103], "reported"),
        **dict.fromkeys([102, 110], "up_to_date"),
        104: "undated_drawings",
        105: "no_drawing",
        106: "caret",
        107: "off_template",
        108: "no_first_revision",
        109: "unknown_user",
    }


def test_save_on_correction_start_date_counts_as_activity(spark):
    saves = [(1, "2024-03-10 08:00"), (2, "2024-03-12 23:59")]
    vault = make_vault(spark, golden_with_added_rows(user_revisions=saves))
    untouched_df = follow_ups.untouched_corrections(vault, AS_OF)
    assert_rows(untouched_df.select("document_id", "delay"), [(2, 2), (10, 7)])


def test_transition_between_correction_statuses_understates_delay(golden):
    assert_rows(
        follow_ups.understated_delays(golden, AS_OF), [(1, "Вал.sldprt", 5, 43)]
    )


def test_newer_drawing_in_another_project_masks_stale_document(spark):
    vault = make_vault(
        spark, golden_with_added_rows(document_folders=[(201, 12), (202, 10)])
    )
    masked_df = follow_ups.masked_stale_documents(vault)
    assert_rows(
        masked_df.select("document_id", "project_id", "own_drawing_ts", "companion_ts"),
        [(110, 10, at("2024-03-01 09:00"), at("2024-03-05 23:59"))],
    )
