"""Edge case tests for column expressions. The misspelled names are synthetic test data."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from draftwatch import Conventions
from draftwatch.functions import dates, names
from draftwatch.plans.backlog import month_ends
from tests.support import at, make_df

CONVENTIONS = Conventions()
SAMPLE_DESIGNATION = "ИГТ.123456.789.01.123"


@pytest.fixture
def check(spark):
    """Check an expression on column ``x`` against a mapping of inputs to expected outputs."""

    def assert_expression(expression, dtype, expected):
        rows = (
            make_df(spark, [(value,) for value in expected], x=dtype)
            .select(expression)
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in rows), strict=True)) == expected

    return assert_expression


def test_days_between_counts_calendar_days(check):
    expected = {
        "2024-03-14 23:59": 1,
        "2024-03-15 23:59": 0,
        "2024-03-16 00:00": -1,
        None: None,
    }
    check(dates.days_between("x", at("2024-03-15 00:01")), "timestamp_ntz", expected)


def test_report_dates_are_padded(check):
    expected = {
        "2024-03-10 00:30": "10.03.2024  ",
        "0999-01-02 23:59": "02.01.0999  ",
        None: None,
    }
    check(dates.format_report_date("x"), "timestamp_ntz", expected)


def test_time_buckets_have_equal_width_around_epoch(check):
    expected = {
        "1969-12-31 23:59:59.9": -1,
        "1970-01-01 00:29:59.9": 0,
        "1970-01-02 00:30": 49,
    }
    check(dates.time_bucket("x", 30), "timestamp_ntz", expected)


def test_case_delay_is_one_on_last_two_days_of_grace_period(check):
    check(
        dates.case_delay(col("x"), 5),
        "int",
        {-1: -1, 3: 3, 4: 1, 5: 1, 6: 6, None: None},
    )


def test_month_ends():
    expected = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
    assert month_ends(date(2023, 12, 31), date(2024, 3, 30)) == expected


def test_template_matches_full_name_case_insensitively(check):
    expected = {
        f"{SAMPLE_DESIGNATION}И1.docx": True,
        f"{SAMPLE_DESIGNATION.lower()}и12 а\nб.DOCX": True,
        f"{SAMPLE_DESIGNATION}И1.docx\n": False,
        f"{SAMPLE_DESIGNATION}И1.docx ": False,
        f" {SAMPLE_DESIGNATION}И1.docx": False,
        f"{SAMPLE_DESIGNATION}И2.docx": False,
        f"{SAMPLE_DESIGNATION.replace('Т', 'T')}И1.docx": False,
        f"{SAMPLE_DESIGNATION.replace('9', '９')}И1.docx": False,
        f"{SAMPLE_DESIGNATION.replace('.', '-')}И1.docx": False,
        None: None,
    }
    check(names.matches_template("x", CONVENTIONS), "string", expected)


def test_brackets_and_backslashes_in_patterns_are_literal(check):
    expected = {"[0-9]": True, "7": False, "Я\\z": True, "я%": False}
    check(names.matches_any_pattern("x", "[0-9]", "я\\%"), "string", expected)


def test_empty_pattern_list_excludes_only_null_names(check):
    check(names.is_excluded("x", ()), "string", {"": False, None: True})


def test_length_counts_code_points_without_trailing_spaces(check):
    check(
        names.text_length("x"), "string", {" 😀я  ": 3, "я\t": 2, "  ": 0, None: None}
    )


def test_companion_pattern(check):
    expected = {
        f"{SAMPLE_DESIGNATION}И1.docx": f"{SAMPLE_DESIGNATION}СБ%.slddrw",
        "а": "аСБ%.slddrw",
        None: "СБ%.slddrw",
    }
    check(names.companion_pattern("x", CONVENTIONS), "string", expected)


def test_name_repairs_preserve_title(check):
    repaired = names.repair_separators(
        names.repair_homoglyphs("x", CONVENTIONS), CONVENTIONS
    )
    check(
        repaired,
        "string",
        {"ИГT_１23456-789.01_123CБ_Cat-１": f"{SAMPLE_DESIGNATION}СБ_Cat-１", "": ""},
    )


def test_normalize_person_name(check):
    check(
        names.normalize_person_name("x"),
        "string",
        {" Ёлкин A. O.": "елкинао", ". ": "", None: None},
    )


def test_file_kind(check):
    expected = {
        f"{SAMPLE_DESIGNATION}СБ2 Рама.SLDDRW": "сб.slddrw",
        "Болт 1.5.sldprt": ".sldprt",
        None: "",
    }
    check(names.file_kind("x", CONVENTIONS), "string", expected)
