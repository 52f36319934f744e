"""Resolve names to ids before building a query plan.

Each lookup collects a bounded number of rows. Its result is inlined as a literal that can be
pushed down to the Parquet scans, and an ambiguous name makes the job fail fast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, lower

from draftwatch.errors import AmbiguousLookupError
from draftwatch.functions.names import normalize_name
from draftwatch.operators.filters import filter_equals, filter_like

# Maximum number of values to inline in a plan as literals.
MAX_INLINE_VALUES = 1000


def collect_if_small(df: DataFrame) -> list | None:
    """Return a single-column DataFrame's values, or ``None`` if there are too many to inline."""
    values = _collect_smallest(df, MAX_INLINE_VALUES + 1)
    return values if len(values) <= MAX_INLINE_VALUES else None


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> list | None:
    """Return keys with over ``threshold`` rows, or ``None`` if there are too many to inline."""
    return collect_if_small(
        df.groupBy(key).count().filter(col("count") > threshold).select(key)
    )


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that accepts at least the values of ``column`` in ``df``, including null.

    Applied before an exact join, it leaves the result unchanged but lets the scan skip other data.
    """
    # Compare dates as strings, since Spark supports dates beyond Python's maximum.
    filter_column = (
        col(column).cast("string") if (column, "date") in df.dtypes else col(column)
    )
    values = collect_if_small(df.select(filter_column).distinct())
    if values is None:
        return lit(True)
    predicate = filter_column.isin([value for value in values if value is not None])
    return predicate | isnull(column) if None in values else predicate


def scalar_lookup(df: DataFrame, description: str) -> int | None:
    """Return a single-column DataFrame's only value, or ``None`` if empty; raise on multiple rows."""
    values = _collect_smallest(df, 2)
    if len(values) > 1:
        raise AmbiguousLookupError(
            f"more than one {description}, among them ids {values}"
        )
    return values[0] if values else None


def anchor_id(folders: DataFrame, name: str) -> int | None:
    """Return the id of the live folder with the given name, ignoring case."""
    matches = filter_equals(folders, deleted=0).filter(
        lower("name") == lower(lit(name))
    )
    return scalar_lookup(
        matches.select("folder_id"), f"live anchor folder named {name!r}"
    )


def attribute_id(attributes: DataFrame, name: str) -> int | None:
    """Return the id of the attribute with the given name, ignoring trailing spaces."""
    matches = attributes.filter(normalize_name("name") == normalize_name(lit(name)))
    return scalar_lookup(matches.select("attribute_id"), f"attribute named {name!r}")


def get_enabled_status_ids(statuses: DataFrame, pattern: str) -> list[int] | DataFrame:
    """Return ids of enabled statuses matching ``pattern``: a list if small, else a DataFrame."""
    ids = filter_like(filter_equals(statuses, enabled=1), "name", pattern).select(
        "status_id"
    )
    values = collect_if_small(ids)
    return ids if values is None else values


def is_in(column: str, values: list | DataFrame) -> Column:
    """Build a membership predicate that is never null. A DataFrame is searched with a join."""
    is_member = col(column).isin(values)
    if isinstance(values, list):
        return isnotnull(column) & is_member
    # Coalesce prevents a negation from becoming NOT IN, which Spark runs as a nested loop join.
    return coalesce(is_member, lit(False))


def _collect_smallest(df: DataFrame, limit: int) -> list:
    """Collect up to ``limit`` of the smallest values in a single-column DataFrame.

    An ordered limit runs as one parallel job, whereas a plain limit scans partitions
    incrementally over several jobs.
    """
    return [row[0] for row in df.orderBy(*df.columns).take(limit)]
