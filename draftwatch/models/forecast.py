"""Forecast the daily number of returns for correction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, get, ifnull, lit, try_divide, when

from draftwatch.functions.dates import (
    to_calendar_date,
    days_between,
    explode_date_range,
)
from draftwatch.plans.workflow import correction_entries
from draftwatch.session import materialize
from draftwatch.vault import Vault

# Weekly exponential decay factors. Volume tracks recent weeks closely, whereas day-of-week
# seasonality is stable and is estimated from a longer history.
VOLUME_DECAY = 0.7
WEEKDAY_DECAY = 0.97


def forecast_correction_inflow(
    vault: Vault, as_of_date: date, days: int = 28
) -> DataFrame:
    """Forecast the daily count of distinct transitions into correction after ``as_of_date``.

    ``forecast`` is the smoothed weekly volume times the smoothed weekday share; days without
    transitions count as 0. Later transitions are excluded from the fit and reported as ``actual``.
    """
    entries = correction_entries(vault, vault.transitions).distinct()
    daily_counts = materialize(
        entries.groupBy(to_calendar_date("ts").alias("day")).count()
    )

    weeks_ago = floor(days_between("day", as_of_date) / 7)
    decayed_volume = col("count") * F.pow(VOLUME_DECAY, weeks_ago)
    decayed_weekday_count = col("count") * F.pow(WEEKDAY_DECAY, weeks_ago)
    total_weight = (1 - F.pow(VOLUME_DECAY, F.max(weeks_ago) + 1)) / (1 - VOLUME_DECAY)
    weekly_volume = F.sum(decayed_volume) / total_weight
    weekday_shares = (
        try_divide(
            F.sum(when(F.weekday("day") == weekday, decayed_weekday_count)),
            F.sum(decayed_weekday_count),
        )
        for weekday in range(7)
    )
    forecast_expr = array(
        *(ifnull(weekly_volume * share, lit(0.0)) for share in weekday_shares)
    )
    forecast_by_weekday = (
        daily_counts.filter(weeks_ago >= 0).agg(forecast_expr).scalar()
    )

    forecast_dates = explode_date_range(
        as_of_date + timedelta(days=1), as_of_date + timedelta(days=days)
    )
    return (
        vault.spark.range(1)
        .select(forecast_dates.alias("day"))
        .join(daily_counts, "day", "left")
        .select(
            col("day").alias("forecast_date"),
            ifnull("count", lit(0)).alias("actual"),
            get(forecast_by_weekday, F.weekday("day")).alias("forecast"),
        )
        .orderBy("forecast_date")
    )
