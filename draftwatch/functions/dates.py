"""Date arithmetic on timezone-naive timestamps. No expression depends on the session time zone."""

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    datediff,
    dayofmonth,
    explode,
    floor,
    get,
    greatest,
    hour,
    least,
    lit,
    localtimestamp,
    lpad,
    minute,
    month,
    rpad,
    sequence,
    split,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

DateLike = Column | str | date

# Width of the dd.mm.yyyy date field in the overdue report.
REPORT_DATE_WIDTH = 12
MINUTES_PER_DAY = 24 * 60


def resolve_as_of(spark: SparkSession, as_of: datetime | None = None) -> datetime:
    """Return the reference time for computing ages: ``as_of``, or now in the session time zone."""
    return as_of or spark.range(1).select(localtimestamp()).first()[0]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_calendar_date(value: DateLike) -> Column:
    """Convert a column, column name or literal to a date column."""
    if isinstance(value, date):
        return lit(value.isoformat()).cast("date")
    return to_date(value)


def month_start(value: DateLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_calendar_date(value), "month")


def explode_date_range(start: DateLike, end: DateLike) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return explode(sequence(to_calendar_date(start), to_calendar_date(end)))


def dates_in_range(dates: Iterable[date], start: Column, end: Column) -> Column:
    """Return an array of the ``dates`` in ``[start, end)``; a null ``end`` is unbounded.

    A lookup array holds the number of dates before each calendar day, so the cost per row scales
    with the number of matching dates rather than the total.
    """
    sorted_dates = sorted(set(dates))
    if not sorted_dates:
        return array().cast("array<date>")
    min_date = sorted_dates[0]
    num_days = (sorted_dates[-1] - sorted_dates[0]).days + 1
    prefix_counts = [
        bisect_left(sorted_dates, min_date + timedelta(i)) for i in range(num_days)
    ] + [len(sorted_dates)]

    def to_array_literal(values: list, element_type: str) -> Column:
        return split(lit(",".join(map(str, values))), ",").cast(
            f"array<{element_type}>"
        )

    def count_dates_before(day: Column) -> Column:
        index = greatest(least(days_between(min_date, day), lit(num_days)), lit(0))
        return get(to_array_literal(prefix_counts, "int"), index)

    count = greatest(count_dates_before(end) - count_dates_before(start), lit(0))
    return F.slice(
        to_array_literal(sorted_dates, "date"), count_dates_before(start) + 1, count
    )


def days_between(start: DateLike, end: DateLike) -> Column:
    """Return the signed calendar days from ``start`` to ``end``; 23:59 to 00:01 is one day."""
    return datediff(to_calendar_date(end), to_calendar_date(start))


def time_bucket(timestamp: Column | str, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    day_start_minutes = (
        unix_date(to_calendar_date(timestamp)).cast("long") * MINUTES_PER_DAY
    )
    return floor(
        (day_start_minutes + hour(timestamp) * 60 + minute(timestamp)) / bucket_minutes
    )


def format_report_date(value: DateLike) -> Column:
    """Format a date as ``dd.mm.yyyy``, right-padded to the report's field width.

    The string is built from date parts because ``date_format`` depends on the session time zone.
    """
    date_col = to_calendar_date(value)
    formatted = concat(
        lpad(dayofmonth(date_col).cast("string"), 2, "0"),
        lit("."),
        lpad(month(date_col).cast("string"), 2, "0"),
        lit("."),
        lpad(year(date_col).cast("string"), 4, "0"),
    )
    return rpad(formatted, REPORT_DATE_WIDTH, " ")


def case_delay(age: Column, grace_days: int) -> Column:
    """Return the reported delay: 1 on the last two days of the grace period, otherwise ``age``."""
    return when(age.between(grace_days - 1, grace_days), 1).otherwise(age)
