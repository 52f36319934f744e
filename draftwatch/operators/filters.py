"""Row filters shared by the reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from draftwatch.functions.dates import days_between
from draftwatch.functions.names import is_excluded, matches_any_pattern


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows whose columns equal all the given values. ``None`` matches no rows."""
    for column, value in values.items():
        df = df.filter(col(column) == lit(value))
    return df


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where ``column`` matches the pattern, ignoring case."""
    return df.filter(matches_any_pattern(column, pattern))


def exclude_patterns(
    df: DataFrame, column: str, patterns: tuple[str, ...]
) -> DataFrame:
    """Drop rows where ``column`` is null or matches any of the patterns, ignoring case."""
    return df.filter(~is_excluded(column, patterns))


def filter_older_than(
    df: DataFrame, column: str, as_of: datetime, grace_days: int
) -> DataFrame:
    """Keep rows dated more than ``grace_days`` calendar days before ``as_of``."""
    return df.filter(days_between(column, as_of) > grace_days)
