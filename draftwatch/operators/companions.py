"""Join text documents to their assembly drawings on designation, their only shared key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull

from draftwatch.conventions import Conventions
from draftwatch.functions.dates import days_between
from draftwatch.functions.names import extract_designation, is_companion_drawing
from draftwatch.operators.filters import filter_equals
from draftwatch.operators.history import attach_last_activity
from draftwatch.operators.joins import skew_join


def get_companion_drawings(documents: DataFrame, conventions: Conventions) -> DataFrame:
    """Return live assembly drawings with their ``designation``, including copies and those in no folder."""
    return (
        filter_equals(documents, deleted=0)
        .filter(is_companion_drawing("file_name", conventions))
        .withColumn("designation", extract_designation("file_name", conventions))
        .select("document_id", "file_name", "designation")
    )


def attach_companion_latest(
    df: DataFrame, drawings: DataFrame, user_revisions: DataFrame
) -> DataFrame:
    """Add the ``drawings`` count and their latest save time for each row's ``designation``.

    The save time, ``companion_ts``, is null if no drawing has a timestamp. Drawings are aggregated
    to one row per designation before the join, which avoids a many-to-many row explosion when
    thousands of documents and drawings share a designation.
    """
    drawing_stats = (
        attach_last_activity(drawings, user_revisions)
        .groupBy("designation")
        .agg(count("*").alias("drawings"), F.max("last_ts").alias("companion_ts"))
    )
    return skew_join(df, drawing_stats, "designation", "left").fillna(0, "drawings")


def is_stale(document_ts: str, companion_ts: str) -> Column:
    """Check that ``companion_ts`` is non-null and ``document_ts`` is null or on a later day."""
    is_null_or_newer = isnull(document_ts) | (
        days_between(companion_ts, document_ts) > 0
    )
    return isnotnull(companion_ts) & is_null_or_newer
