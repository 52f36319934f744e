"""Tests for the pattern join against a brute-force reference implementation."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftwatch.operators.patterns import find_candidate_pairs, pattern_join
from tests.support import assert_rows, make_df


@cache
def fits(name, pattern):
    if not pattern:
        return not name
    if pattern[0] == "%":
        return any(fits(name[offset:], pattern[1:]) for offset in range(len(name) + 1))
    return bool(name) and pattern[0] in ("_", name[0]) and fits(name[1:], pattern[1:])


def text_lists(alphabet):
    text_strategy = st.lists(st.sampled_from(alphabet), max_size=6).map("".join)
    return st.lists(text_strategy, min_size=60, max_size=60)


def join(spark, patterns, names):
    return pattern_join(
        make_df(spark, [(pattern,) for pattern in patterns], pattern="string"),
        make_df(spark, [(name,) for name in names], name="string"),
        "pattern",
        "name",
    )


def assert_equals_brute_force(spark, patterns, names):
    expected = [
        (p, name) for p in patterns for name in names if fits(name.lower(), p.lower())
    ]
    assert_rows(join(spark, [*patterns, None], [*names, None]), expected)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(patterns=text_lists("%%%__яЯb😀.\\["), names=text_lists("яяЯb😀_%.\\[\n"))
def test_pattern_join_matches_brute_force(spark, patterns, names):
    assert_equals_brute_force(spark, patterns, names)


@pytest.mark.parametrize(("few_patterns", "step_width"), [(8, 5), (0, 2)])
def test_pattern_join_handles_special_characters_and_repeated_segments(
    spark, monkeypatch, few_patterns, step_width
):
    monkeypatch.setattr("draftwatch.operators.patterns.FEW_PATTERNS", few_patterns)
    monkeypatch.setattr("draftwatch.operators.patterns.STEP_WIDTH", step_width)
    patterns = [
        "",
        "%",
        "_",
        "%%",
        "%a%a",
        "a%a%a",
        "%a_a%",
        "😀_%_😀%",
        "$(a|b)*^{1}+?%",
        "\\Q%\\E",
    ]
    names = [
        "",
        "a",
        "aa",
        "aaa",
        "ababa",
        "😀😀😀😀",
        "😀😀😀",
        "$(a|b)*^{1}+?",
        "\\q\n\\e",
    ]
    assert_equals_brute_force(
        spark, [*patterns, "%a_c", "%A_C", "a_"], [*names, "abbabc", "a_"]
    )


def format_designation(digits):
    return "ИГТ.{}{}{}{}{}{}.{}{}{}.{}{}.{}{}{}".format(*digits)


def with_five_holes(digits, pick):
    wildcard_positions = pick.sample(range(14), 5)
    return format_designation(
        ["_" if i in wildcard_positions else digit for i, digit in enumerate(digits)]
    )


def with_three_loose_pieces(digits, pick):
    return "ИГТ.%{}{}{}%{}{}{}%{}{}{}%.001".format(*digits)


@pytest.mark.parametrize("prefix", [with_five_holes, with_three_loose_pieces])
def test_candidate_count_is_bounded_when_every_prefix_has_wildcards(spark, prefix):
    pick, row_count = random.Random(0), 20_000
    digit_lists = [pick.choices("0123456789", k=14) for _ in range(row_count)]
    if prefix is with_three_loose_pieces:
        digit_lists = [[*digits[:11], *"001"] for digits in digit_lists]
    patterns = [
        (n, f"{prefix(digits, pick)}СБ%.slddrw") for n, digits in enumerate(digit_lists)
    ]
    names = [
        (n, f"{format_designation(digits)}СБ.slddrw")
        for n, digits in enumerate(digit_lists)
    ]
    candidates_df = find_candidate_pairs(
        make_df(spark, patterns, source="int", pattern="string"),
        make_df(spark, names, drawing="int", name="string"),
        "pattern",
        "name",
    )
    candidate_count, same_id_count = candidates_df.selectExpr(
        "count(*)", "count_if(source = drawing)"
    ).first()
    assert same_id_count == row_count
    assert candidate_count < 40 * row_count


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    pattern = "%a" * 15 + "%b"
    assert_rows(
        join(spark, [pattern], ["a" * 400, "a" * 400 + "b"]),
        [(pattern, "a" * 400 + "b")],
    )
