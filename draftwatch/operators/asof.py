"""As-of join: match each timestamp to the nearest preceding or following event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from draftwatch.operators.windows import window_by_time


def asof_join(
    left: DataFrame, events: DataFrame, key: str, ts: str, *, forward: bool = False
) -> DataFrame:
    """Match each distinct ``key`` and ``ts`` in ``left`` to the key's latest event as of ``ts``.

    With ``forward``, match the first event at or after ``ts`` instead. The ``event`` column is a
    struct of the event's ``ts`` and other columns, or null if there is no match. Ties are broken
    by those columns in order, taking the highest for a backward join and the lowest for a forward
    join. Rows with a null key or timestamp are ignored.

    Both inputs are unioned into one timeline to avoid joining each row to all of its key's events.
    """
    payload_columns = [name for name in events.columns if name not in (key, ts)]
    left_rows = left.select(key, ts, lit(True).alias("_asked"))
    event_rows = events.select(key, ts, struct(ts, *payload_columns).alias("_event"))
    has_key_and_ts = isnotnull(key) & isnotnull(ts)
    combined = left_rows.unionByName(event_rows, allowMissingColumns=True).filter(
        has_key_and_ts
    )
    timeline = combined.groupBy(key, ts).agg(
        F.max("_asked").alias("_asked"),
        (F.min if forward else F.max)("_event").alias("_event"),
    )
    window = window_by_time(combined, key, ts)
    fill_nearest = window.reversed().running_min if forward else window.running_max
    matched = fill_nearest(timeline, "event", col("_event"), inclusive=True)
    return matched.filter("_asked").select(key, ts, "event")
