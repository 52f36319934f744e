"""Tests comparing block-partitioned windows to native windows and as-of joins to brute force."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from draftwatch.operators import windows
from draftwatch.operators.asof import asof_join
from tests.support import assert_rows, make_df, settings


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_SIZE", 8)


@pytest.fixture
def numbered(spark):
    """Return rows where key 1 has multi-block gaps, int32 extremes and mostly null values.

    Key 2 has only two rows.
    """
    rng = random.Random(0)
    numbers = [
        -(2**31),
        2**31 - 1,
        *rng.sample(range(-60, 60), 70),
        *range(1000, 9000, 1000),
    ]
    rows = [
        (1, number, rng.choice([None] * 4 + [rng.randint(-99, 99)]))
        for number in numbers
    ]
    return make_df(
        spark, [*rows, (2, 0, 5), (2, 7, 3)], key="bigint", number="int", value="int"
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("backwards", [True, False])
def test_running_min_and_max_match_native_window(numbered, inclusive, backwards):
    block_window = windows.window_by_number(numbered, "key", "number")
    block_window = block_window.reversed() if backwards else block_window
    max_df = block_window.running_max(
        numbered, "high", col("value"), inclusive=inclusive
    )
    min_max_df = block_window.running_min(
        max_df, "low", col("value"), inclusive=inclusive
    )

    native_window = (
        Window.partitionBy("key")
        .orderBy(desc("number") if backwards else "number")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected_df = numbered.select(
        "*", F.max("value").over(native_window), F.min("value").over(native_window)
    )
    assert_rows(min_max_df, expected_df.collect())


def test_row_numbers_are_consecutive_across_blocks(numbered):
    block_window = windows.window_by_number(numbered, "key", "number")
    native_row_number = row_number().over(Window.partitionBy("key").orderBy("number"))
    assert_rows(
        block_window.row_number(numbered, "place"),
        numbered.select("*", native_row_number).collect(),
    )


@pytest.mark.parametrize("group", [["owner"], []])
def test_number_rows_handles_groups_spanning_partitions(spark, group):
    owner = when(col("id") % 3 == 0, (col("id") % 5).cast("string"))
    df = spark.range(600).select(
        "id", owner.alias("owner"), (col("id") % 2).alias("urgency")
    )
    order_by = [desc("urgency"), "id"]
    expected_df = df.select(
        "*", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            windows.number_rows(df, "place", group, order_by), expected_df.collect()
        )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward):
    rng = random.Random(1)
    timestamps = [
        None,
        *(datetime(2024, 3, 9) + timedelta(minutes=20 * i) for i in range(150)),
    ]
    keys = [1] * 30 + [2, 3]
    left_rows = [(rng.choice([*keys, 4]), rng.choice(timestamps)) for _ in range(120)]
    events = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice([None, 1, 2]))
        for _ in range(70)
    ]

    def find_asof_match(key, ts):
        candidates = [
            event[1:] for event in events if event[0] == key and event[1] is not None
        ]
        candidates.sort(
            key=lambda event: (event[0], event[1] or 0), reverse=not forward
        )
        return next(
            (e for e in candidates if (e[0] >= ts if forward else e[0] <= ts)), None
        )

    joined_df = asof_join(
        make_df(spark, left_rows, key="bigint", ts="timestamp_ntz"),
        make_df(spark, events, key="bigint", ts="timestamp_ntz", detail="int"),
        "key",
        "ts",
        forward=forward,
    )
    assert_rows(
        joined_df,
        [
            (key, ts, find_asof_match(key, ts))
            for key, ts in set(left_rows)
            if ts is not None
        ],
    )


def test_subsecond_burst_is_split_into_balanced_blocks(spark):
    start = datetime(2024, 3, 9)
    burst_rows = [(1, start + timedelta(microseconds=i)) for i in range(6400)]
    df = make_df(spark, burst_rows, key="bigint", ts="timestamp_ntz")
    block_counts_df = df.groupBy(windows.window_by_time(df, "key", "ts").block).count()
    assert (
        max(row["count"] for row in block_counts_df.collect())
        <= 2 * len(burst_rows) / windows.QUANTILES
    )
