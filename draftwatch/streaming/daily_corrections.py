"""Incrementally count transitions into correction per project and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from draftwatch.functions.dates import to_calendar_date
from draftwatch.operators.joins import salted_join
from draftwatch.operators.lookups import find_hot_keys
from draftwatch.plans.workflow import correction_entries
from draftwatch.session import materialize
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.tables import KeyedTable
from draftwatch.streaming.job import (
    MONTH,
    Feed,
    StreamJob,
    cached,
    filter_by_keys,
    with_month,
)

COUNTS_SCHEMA = {
    "project_id": "bigint",
    "entry_date": "date",
    "entries": "bigint",
    "documents": "bigint",
}
COUNTS_KEY = ["project_id", "entry_date"]
# A document in more projects than this is a hot key, and is salted in the join to its projects.
MANY_PROJECTS = 100


class DailyCorrections(StreamJob):
    """Maintains counts of distinct correction entries and documents per project and day."""

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self._counts = KeyedTable(
            self.spark, f"{folder}/counts", COUNTS_SCHEMA, COUNTS_KEY
        )
        self._entries = self._table_by_month("entries", SCHEMAS["transitions"])
        document_ids = self.vault.documents.select("document_id")
        projects = self.vault.with_projects(document_ids)
        self._projects = materialize(projects.sortWithinPartitions("document_id"))
        self._widely_shared = find_hot_keys(
            self._projects, "document_id", MANY_PROJECTS
        )

    def changes(self) -> DataFrame:
        return with_month(
            correction_entries(self.vault, self.feed.stream("transitions"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the counts before appending entries, so a retry still sees uncounted ones as new."""
        with cached(self._entries.new_among(batch_df)) as new_entries:
            if not self._counts.has_reached(batch_id):
                self._count(new_entries, batch_id)
            self._entries.append(new_entries, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _count(self, new_entries: DataFrame, batch_id: int) -> None:
        """Add new entries to the stored counts, counting each document only once per day."""
        group_keys = ["document_id", to_calendar_date("ts").alias("entry_date")]
        existing_entries = self._entries.rows_like(
            new_entries.select("document_id", MONTH)
        )
        per_document = (
            new_entries.groupBy(*group_keys)
            .agg(count("*").alias("entries"))
            .join(
                existing_entries.groupBy(*group_keys).count(),
                ["document_id", "entry_date"],
                "left",
            )
            .withColumn("documents", isnull("count").cast("int"))
        )
        projects = filter_by_keys(self._projects, new_entries, "document_id")
        per_project = salted_join(
            per_document, projects, "document_id", self._widely_shared
        )
        with cached(_sum_counts(per_project)) as increments:
            existing_counts = self._counts.rows_for(increments)
            self._counts.upsert(
                _sum_counts(existing_counts.unionByName(increments)), position=batch_id
            )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNTS_KEY).agg(
        F.sum("entries").alias("entries"), F.sum("documents").alias("documents")
    )
