"""Running aggregates over window partitions that are too large for one task.

A standard window sorts each partition in a single task. Here, large partitions are split into
ordered blocks. One window runs within each block, a second window over the per-block aggregates
computes the contribution of preceding blocks, and the two are combined. The result is identical
to that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from draftwatch.functions.dates import time_bucket
from draftwatch.operators.lookups import find_hot_keys, collect_if_small
from draftwatch.session import materialize

# Square root of the 32-bit integer range, which bounds both rows per block and blocks per key.
BLOCK_SIZE = 65536
# Width of the time buckets used to split a hot key's rows.
BLOCK_MINUTES = 60
# A time bucket with more than about 1 / QUANTILES of the rows is treated as a burst.
QUANTILES = 64


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by a non-null ``key`` and sorted by ``order``.

    ``block`` must be non-decreasing in the sort order. ``is_large`` selects the keys to split into
    blocks, or is ``None`` if there are none. It must depend only on the key, and affects
    performance but never the result. Splitting reads the input twice, so the input is materialised
    first unless ``reads_stored_rows`` indicates that it already is.
    """

    key: str
    order: Sequence[Column | str]
    block: Column
    is_large: Column | None
    reads_stored_rows: bool = False

    def running_max(
        self, df: DataFrame, name: str, value: Column, inclusive: bool
    ) -> DataFrame:
        """Add the running maximum. ``inclusive`` includes the current row and its ties."""
        return self._running(df, name, value, F.max, greatest, inclusive)

    def running_min(
        self, df: DataFrame, name: str, value: Column, inclusive: bool
    ) -> DataFrame:
        """Add the running minimum. ``inclusive`` includes the current row and its ties."""
        return self._running(df, name, value, F.min, least, inclusive)

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number."""
        counted = self._running(df, name, lit(1), F.sum, _add, inclusive=False)
        return counted.withColumn(name, (col(name) + 1).cast("int"))

    def reversed(self) -> "SplitWindow":
        """Return the same window with its sort order reversed."""
        order = [desc(column) for column in self.order]
        return replace(self, order=order, block=-self.block)

    def _running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        inclusive: bool,
    ) -> DataFrame:
        def build_running_aggregate(*partition_columns: str) -> Column:
            window = Window.partitionBy(*partition_columns).orderBy(*self.order)
            preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
            return aggregate(value).over(window if inclusive else preceding_rows)

        if self.is_large is None:
            return df.withColumn(
                name, combine(build_running_aggregate(self.key), lit(None))
            )
        materialized = df if self.reads_stored_rows else materialize(df)
        with_blocks = materialized.withColumn(
            "_block", when(self.is_large, self.block).otherwise(0)
        )
        block_window = Window.partitionBy(self.key).orderBy("_block")
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggregates = (
            with_blocks.filter(self.is_large)
            .groupBy(self.key, "_block")
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(col("_carried")).over(preceding_blocks))
            .filter(isnotnull("_carried"))
        )
        return (
            with_blocks.withColumn(name, build_running_aggregate(self.key, "_block"))
            .join(prefix_aggregates, [self.key, "_block"], "left")
            .select(*df.columns, combine(col(name), col("_carried")).alias(name))
        )


def window_by_number(df: DataFrame, key: str, number: str) -> SplitWindow:
    """Build a window ordered by an int column that is unique per key and may have gaps.

    Scans ``df`` for keys with numbers outside the first block. Nulls sort first.
    """
    outside_first_block = df.filter(~col(number).between(0, BLOCK_SIZE - 1))
    is_large = _is_hot_key(
        key, collect_if_small(outside_first_block.select(key).distinct())
    )
    block = floor(ifnull(number, lit(-(2**31))) / BLOCK_SIZE)
    return SplitWindow(key, [number], block, is_large)


def window_by_time(df: DataFrame, key: str, ts: str) -> SplitWindow:
    """Build a window ordered by a timestamp column.

    Keys with over ``BLOCK_SIZE`` rows are split into hourly blocks, and bursts are split further.
    """
    hot_keys = find_hot_keys(df, key, BLOCK_SIZE)
    is_large = _is_hot_key(key, hot_keys)
    block = time_bucket(ts, BLOCK_MINUTES)
    if is_large is not None:
        for boundary in _find_burst_boundaries(df.filter(is_large), ts):
            block += (col(ts) > boundary).cast("int")
    return SplitWindow(key, [ts], block, is_large)


def number_rows(
    df: DataFrame,
    name: str,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if ``group_columns`` is empty.

    The blocks are range partitions, so they are balanced for any sort order. They are
    materialised because recomputing them could produce different range boundaries.
    """
    partitioned = df.repartitionByRange(*group_columns, *order).withColumn(
        "_part", spark_partition_id()
    )
    # A struct is never null, so rows with null keys form a group like any other.
    grouped = materialize(partitioned).withColumn(
        "_group", struct(*group_columns) if group_columns else lit(0)
    )
    window = SplitWindow(
        "_group", order, col("_part"), lit(True), reads_stored_rows=True
    )
    return window.row_number(grouped, name).drop("_group", "_part")


def _find_burst_boundaries(df: DataFrame, ts: str) -> list[Column]:
    """Return the timestamp quantiles that fall in the same time bucket as the next quantile."""
    probabilities = [i / QUANTILES for i in range(1, QUANTILES + 1)]
    quantiles = (
        df.select(explode(percentile_approx(ts, probabilities)).alias(ts))
        .select(
            time_bucket(ts, BLOCK_MINUTES).alias("slot"),
            col(ts).cast("string").alias("text"),
        )
        .take(QUANTILES)
    )
    burst_quantiles = (
        current
        for current, following in pairwise(quantiles)
        if current.slot == following.slot
    )
    return [lit(quantile.text).cast("timestamp_ntz") for quantile in burst_quantiles]


def _is_hot_key(key: str, hot_keys: list | None) -> Column | None:
    """Build a predicate that matches ``hot_keys``, or return ``None`` if the list is empty.

    If ``hot_keys`` is ``None`` (too many to inline), every key is treated as hot.
    """
    if hot_keys is None:
        return lit(True)
    return col(key).isin(hot_keys) if hot_keys else None


def _add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))
