"""Incrementally maintain the overdue and stale reports.

Each micro-batch rewrites only the rows it can affect. The static tables and the as-of time are
read once per run, and each run starts with a full refresh of the stored report against them.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from draftwatch.conventions import GRACE_DAYS
from draftwatch.functions.dates import to_calendar_date, resolve_as_of
from draftwatch.functions.names import extract_designation
from draftwatch.jobs.latest_transitions import (
    latest_transitions_table,
    merge_transitions,
)
from draftwatch.operators.companions import (
    attach_companion_latest,
    get_companion_drawings,
)
from draftwatch.operators.history import attach_last_activity, last_saves
from draftwatch.operators.joins import skew_join
from draftwatch.plans import overdue, stale
from draftwatch.session import materialize
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.tables import KeyedTable
from draftwatch.streaming.job import Feed, StreamJob, cached, filter_by_keys

DOCUMENT_KEYS = ["document_id"]
FILE_KEYS = ["document_id", "designation"]


class OverdueReportJob(StreamJob):
    """Keeps the overdue report, and each document's latest transitions, as transitions arrive."""

    def __init__(
        self,
        feed: Feed,
        folder: str,
        as_of: datetime | None = None,
        grace_days: int = GRACE_DAYS,
    ):
        super().__init__(feed, folder)
        self._as_of = resolve_as_of(self.spark, as_of)
        self._grace_days = grace_days
        self._latest = latest_transitions_table(
            self.spark, f"{folder}/latest_transitions"
        )
        self._report = KeyedTable(
            self.spark, f"{folder}/report", overdue.REPORT_SCHEMA, DOCUMENT_KEYS
        )
        in_correction = self.vault.with_designer(
            overdue.documents_in_correction(self.vault)
        )
        self._watched = _materialize_sorted(
            self.vault.with_placements(in_correction), "document_id"
        )

    def prepare(self) -> None:
        if self._latest.exists():
            self._report.replace(self._rows_of(self._watched))

    def changes(self) -> DataFrame:
        return self.feed.stream("transitions")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_transitions(self._latest, batch_df)
        with cached(filter_by_keys(self._watched, batch_df, "document_id")) as affected:
            self._report.upsert(self._rows_of(affected), cleared=affected)

    def result(self) -> DataFrame:
        return self._report.read()

    def _rows_of(self, candidates: DataFrame) -> DataFrame:
        document_ids = candidates.select("document_id").distinct()
        latest = self._latest.rows_for(document_ids)
        status_days = latest.select(
            "document_id", to_calendar_date("ts").alias("status_day")
        ).distinct()
        delays = overdue.overdue_delays(
            document_ids, status_days, self._as_of, self._grace_days
        )
        return skew_join(candidates, delays, "document_id")


class StaleReportJob(StreamJob):
    """Updates the stale companion report and each document's last save as saves arrive."""

    def __init__(self, feed: Feed, folder: str, as_of: datetime | None = None):
        super().__init__(feed, folder)
        vault, spark = self.vault, self.spark
        self._as_of = resolve_as_of(spark, as_of)
        self._saves = KeyedTable(
            spark, f"{folder}/last_saves", SCHEMAS["user_revisions"], DOCUMENT_KEYS
        )
        self._report = KeyedTable(
            spark, f"{folder}/report", stale.REPORT_SCHEMA, DOCUMENT_KEYS
        )
        staged = (
            stale.stage(vault, stale.candidates(vault))
            .drop("document_ts", "companion_ts")
            .withColumn(
                "designation", extract_designation("file_name", vault.conventions)
            )
        )
        drawings = get_companion_drawings(vault.documents, vault.conventions)
        self._staged = _materialize_sorted(staged, "designation")
        self._drawings = _materialize_sorted(drawings, "designation")
        files = self._staged.select(FILE_KEYS).union(self._drawings.select(FILE_KEYS))
        self._files = _materialize_sorted(files, "document_id")

    def prepare(self) -> None:
        if self._saves.exists():
            self._report.replace(
                self._rows_of(self._staged, self._drawings, self._saves.read())
            )

    def changes(self) -> DataFrame:
        return self.feed.stream("user_revisions").filter(isnotnull("ts"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert last saves, then recompute all candidates sharing a designation with a saved file."""
        self._saves.upsert(
            last_saves(self._saves.rows_for(batch_df).union(batch_df), "ts")
        )
        with cached(
            filter_by_keys(self._files, batch_df, "document_id")
        ) as saved_files:
            staged = filter_by_keys(self._staged, saved_files, "designation")
            drawings = filter_by_keys(self._drawings, saved_files, "designation")
            with cached(staged), cached(drawings):
                affected_ids = staged.select("document_id").union(
                    drawings.select("document_id")
                )
                report_rows = self._rows_of(
                    staged, drawings, self._saves.rows_for(affected_ids)
                )
                self._report.upsert(report_rows, cleared=staged)

    def result(self) -> DataFrame:
        return self._report.read()

    def _rows_of(
        self, staged: DataFrame, drawings: DataFrame, saves: DataFrame
    ) -> DataFrame:
        with_activity = attach_last_activity(staged, saves, "document_ts")
        return stale.build_stale_report_rows(
            attach_companion_latest(with_activity, drawings, saves), self._as_of
        )


def _materialize_sorted(df: DataFrame, key: str) -> DataFrame:
    """Materialize for one run, sorting each partition by ``key`` so batches can skip other keys."""
    return materialize(df.sortWithinPartitions(key))
