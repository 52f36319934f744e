"""Ingest transitions into a deduplicated archive and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from draftwatch.operators.joins import skew_join
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.streaming.job import Feed, StreamJob, cached, filter_by_keys, with_month

QUARANTINE_SCHEMA = {**SCHEMAS["transitions"], "outcome": "string"}
ACCEPTED = "accepted"


class TransitionArchive(StreamJob):
    """Writes each distinct transition once to ``archive`` or ``quarantine``, partitioned by month."""

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self.archive = self._table_by_month("archive", SCHEMAS["transitions"])
        self.quarantine = self._table_by_month("quarantine", QUARANTINE_SCHEMA)

    def changes(self) -> DataFrame:
        return with_month(self.feed.stream("transitions"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        known_ids = filter_by_keys(
            self.vault.documents.select("document_id"), batch_df, "document_id"
        )
        outcome = (
            when(isnull("transition_nr"), "null_number")
            .when(isnull("ts"), "null_ts")
            .when(isnull("known"), "unknown_document")
            .otherwise(ACCEPTED)
        )
        with cached(self.archive.new_among(batch_df)) as unarchived:
            new_rows = self.quarantine.new_among(unarchived)
            flagged = skew_join(
                new_rows,
                known_ids.withColumn("known", lit(True)),
                "document_id",
                "left",
            )
            with cached(flagged.withColumn("outcome", outcome)) as validated:
                self.archive.append(
                    validated.filter(col("outcome") == ACCEPTED), batch_id
                )
                self.quarantine.append(
                    validated.filter(col("outcome") != ACCEPTED), batch_id
                )

    def result(self) -> DataFrame:
        """Return row and distinct document counts by outcome and month."""
        accepted = self.archive.read().withColumn("outcome", lit(ACCEPTED))
        return (
            accepted.unionByName(self.quarantine.read())
            .groupBy("outcome", "month_start")
            .agg(
                count("*").alias("row_count"),
                count_distinct("document_id").alias("documents"),
            )
        )
