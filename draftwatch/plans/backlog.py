"""Point-in-time correction backlog, reconstructed from the transition history.

Running the overdue report with an earlier ``as_of`` is not equivalent, because that report
filters on each document's current status.
"""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    stack,
)

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import (
    dates_in_range,
    to_calendar_date,
    days_between,
    explode_date_range,
)
from draftwatch.operators.filters import exclude_patterns
from draftwatch.plans.workflow import get_status_stays
from draftwatch.vault import Vault


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates between ``start_date`` and ``end_date``, inclusive."""
    months = (
        (year, month)
        for year in range(start_date.year, end_date.year + 1)
        for month in range(1, 13)
    )
    last_days = (
        date(year, month, calendar.monthrange(year, month)[1]) for year, month in months
    )
    return [day for day in last_days if start_date <= day <= end_date]


def overdue_snapshots(
    vault: Vault, dates: Sequence[date], grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return the live documents overdue on each snapshot date, skipping excluded file names."""
    documents = exclude_patterns(
        vault.live_documents, "file_name", vault.conventions.overdue_exclusions
    )
    overdue_from = date_add("start_day", grace_days + 1)
    return (
        _correction_spans(vault, documents)
        .withColumn(
            "snapshot_date",
            explode(dates_in_range(dates, overdue_from, col("end_day"))),
        )
        .withColumn("delay", days_between("start_day", "snapshot_date"))
        .select("snapshot_date", "document_id", "status_id", "delay")
    )


def overdue_backlog_daily(
    vault: Vault, start_date: date, end_date: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Count live documents in correction and overdue for each day in the inclusive date range.

    Each interval emits +1 when it starts and -1 when it ends, so cost scales with the number of
    intervals rather than their length. The running sum processes one row per day.
    """
    interval_start = col("start_day")
    interval_end = col("end_day")
    overdue_from = least(date_add(interval_start, grace_days + 1), interval_end)
    deltas = _correction_spans(vault, vault.live_documents).select(
        stack(
            lit(3),
            *(interval_start, lit(1), lit(0)),
            *(overdue_from, lit(0), lit(1)),
            *(interval_end, lit(-1), lit(-1)),
        ).alias("day", "in_correction", "overdue")
    )
    date_spine = vault.spark.range(1).select(
        explode_date_range(start_date, end_date), lit(0), lit(0)
    )
    window = Window.orderBy("backlog_date")
    return (
        deltas.union(date_spine)
        .filter(col("day") <= to_calendar_date(end_date))
        .groupBy(greatest("day", to_calendar_date(start_date)).alias("backlog_date"))
        .agg(
            F.sum("in_correction").alias("in_correction"),
            F.sum("overdue").alias("overdue"),
        )
        .withColumns(
            {name: F.sum(name).over(window) for name in ("in_correction", "overdue")}
        )
    )


def _correction_spans(vault: Vault, documents: DataFrame) -> DataFrame:
    """Return the ``[start_day, end_day)`` intervals in which each document was in correction.

    A document's status on a given day comes from its highest-numbered interval started by then.
    An interval therefore ends at the earliest start among all higher transition numbers, which
    is not necessarily the start of the next one. Only each day's highest number matters, so the
    window processes one row per document and calendar day.
    """
    later_transitions_window = (
        Window.partitionBy("document_id")
        .orderBy(desc("transition_nr"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_status_stays(vault)
        .groupBy("document_id", to_calendar_date("start_ts").alias("start_day"))
        .agg(
            F.max("transition_nr").alias("transition_nr"),
            max_by("status_id", "transition_nr").alias("status_id"),
        )
        .join(documents, "document_id", "left_semi")
        .withColumn("end_day", F.min("start_day").over(later_transitions_window))
        .filter(vault.is_correction("status_id"))
        .filter(isnull("end_day") | (col("start_day") < col("end_day")))
    )
