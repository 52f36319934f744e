"""Sessionize incoming saves, so that a burst of saves counts as one edit."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from draftwatch.functions.dates import time_bucket
from draftwatch.operators.joins import skew_join
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.tables import KeyedTable
from draftwatch.streaming.job import Feed, StreamJob, cached, with_month

SESSIONS_SCHEMA = {
    "document_id": "bigint",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "saves": "bigint",
}


class RevisionSessions(StreamJob):
    """Maintains each document's sessions: runs of distinct saves at most ``gap_minutes`` apart.

    A late-arriving save may extend an existing session or merge two of them.
    """

    def __init__(self, feed: Feed, folder: str, gap_minutes: int = 30):
        super().__init__(feed, folder)
        self._gap_minutes = gap_minutes
        self._saves = self._table_by_month("saves", SCHEMAS["user_revisions"])
        self._sessions = KeyedTable(
            self.spark,
            f"{folder}/sessions",
            SESSIONS_SCHEMA,
            ["document_id", "start_ts"],
        )

    def changes(self) -> DataFrame:
        return with_month(self.feed.stream("user_revisions").filter(isnotnull("ts")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update sessions before appending saves, so a retry still sees unprocessed saves as new."""
        with cached(self._saves.new_among(batch_df)) as new_saves:
            if not self._sessions.has_reached(batch_id):
                new_sessions = new_saves.select("document_id", "ts", "ts", lit(1)).toDF(
                    *SESSIONS_SCHEMA
                )
                with cached(self._within_reach(new_saves)) as existing:
                    merged = merge_sessions(
                        existing.unionByName(new_sessions), self._gap_minutes
                    )
                    self._sessions.upsert(merged, cleared=existing, position=batch_id)
            self._saves.append(new_saves, batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _within_reach(self, saves: DataFrame) -> DataFrame:
        """Return stored sessions within one session gap of the time range of a document's new saves."""
        gap = lit(timedelta(minutes=self._gap_minutes))
        time_bounds = saves.groupBy("document_id").agg(
            (F.min("ts") - gap).alias("earliest"), (F.max("ts") + gap).alias("latest")
        )
        existing = skew_join(
            self._sessions.rows_for(time_bounds), time_bounds, "document_id"
        )
        return existing.filter("end_ts >= earliest AND start_ts <= latest").select(
            *SESSIONS_SCHEMA
        )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each document's sessions that overlap or are at most ``gap_minutes`` apart.

    Sessions starting in the same ``gap_minutes`` bucket always merge, so they are pre-aggregated.
    The window then processes one row per bucket, however often a document is saved.
    """
    window = Window.partitionBy("document_id").orderBy("start_ts")
    max_prior_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("start_ts") > max_prior_end + lit(timedelta(minutes=gap_minutes))
    bucketed = _aggregate_sessions(
        sessions.withColumn("run", time_bucket("start_ts", gap_minutes))
    )
    flagged = bucketed.withColumn("after_pause", exceeds_gap)
    return _aggregate_sessions(
        flagged.withColumn("run", count_if("after_pause").over(window))
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    aggregated = sessions.groupBy("document_id", "run").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("saves").alias("saves"),
    )
    return aggregated.drop("run")
