"""Edge-case tests for the DataFrame operators."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftwatch import StagingError
from draftwatch.operators import lookups
from draftwatch.operators.attributes import get_current_values
from draftwatch.operators.history import latest_per_key
from draftwatch.operators.joins import salted_join, skew_join
from draftwatch.operators.staging import stage_rows
from tests.support import assert_rows, make_df

STAGING_SCHEMA = {"id": "bigint", "name": "string", "checked_on": "date"}


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(*[st.none() | st.integers(-1, 2)] * 3), max_size=30))
def test_latest_per_key_keeps_all_ties_and_is_idempotent(spark, rows):
    valid_rows = [row for row in rows if None not in row[:2]]
    max_nr_by_key = dict(sorted(row[:2] for row in valid_rows))
    latest_df = latest_per_key(
        make_df(spark, rows, key="int", nr="int", other="int"), ["key"], "nr"
    )
    expected = [row for row in valid_rows if row[1] == max_nr_by_key[row[0]]]
    assert_rows(latest_df, expected)
    assert_rows(latest_per_key(latest_df, ["key"], "nr"), expected)


def test_current_value_is_latest_non_empty_with_smallest_as_tiebreaker(spark):
    rows = [(1, None, "а"), (1, -(2**31), "я"), (1, 7, ""), (1, 8, None)]
    rows += [(2, 1, "😀"), (2, 1, "ｚ"), (3, None, " "), (4, 1, "")]
    values_df = get_current_values(
        make_df(spark, rows, key="int", rev_nr="int", value="string"), "key"
    )
    assert_rows(values_df, [(1, -(2**31), "я"), (2, 1, "ｚ"), (3, None, " ")])


@pytest.fixture
def sides(spark):
    left_rows = [(key, index) for index, key in enumerate([1] * 50 + [2, 3, None])]
    right_rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    return make_df(spark, left_rows, key="int", number="int"), make_df(
        spark, right_rows, key="int", tag="string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_standard_join(sides, how):
    left_df, right_df = sides
    assert_rows(
        skew_join(left_df, right_df, "key", how),
        left_df.join(right_df, "key", how).collect(),
    )


def test_skew_join_matches_int_and_bigint_keys(sides):
    left_df, right_df = sides
    bigint_df = right_df.withColumn("key", right_df.key.cast("bigint"))
    assert_rows(
        skew_join(left_df, bigint_df, "key"), left_df.join(bigint_df, "key").collect()
    )


def test_salted_join_matches_standard_join(sides):
    left_df, right_df = sides
    assert_rows(
        salted_join(left_df, right_df, "key", [1, 4]),
        left_df.join(right_df, "key").collect(),
    )


def test_collect_if_small_returns_none_above_limit(spark):
    limit = lookups.MAX_INLINE_VALUES
    assert lookups.collect_if_small(spark.range(limit)) == list(range(limit))
    assert lookups.collect_if_small(spark.range(limit + 1)) is None


def test_staging_casts_types_and_adds_missing_columns(spark):
    df = make_df(
        spark, [("яя", 1, 0), (None, 2, 0)], name="string", id="int", extra="int"
    )
    staged_df = stage_rows(df, STAGING_SCHEMA, ["id"], {"name": 2})
    assert dict(staged_df.dtypes) == STAGING_SCHEMA
    assert_rows(staged_df, [(1, "яя", None), (2, None, None)])


def test_staging_error_lists_all_violations_in_row(spark):
    df = make_df(spark, [(1, "я"), (None, "яяя")], id="int", name="string")
    with pytest.raises(
        StagingError, match="id is missing, name is longer than 2 characters"
    ):
        stage_rows(df, STAGING_SCHEMA, ["id"], {"name": 2})
