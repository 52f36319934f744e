"""Track whether a document was saved soon after it was returned for correction."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from draftwatch.functions.dates import month_start, time_bucket
from draftwatch.operators.asof import asof_join
from draftwatch.operators.joins import skew_join
from draftwatch.plans.workflow import correction_entries
from draftwatch.sources.schemas import SCHEMAS
from draftwatch.sources.tables import KeyedTable
from draftwatch.streaming.job import MONTH, Feed, StreamJob, cached, with_month

RESPONSES_SCHEMA = {
    "document_id": "bigint",
    "entry_ts": "timestamp_ntz",
    "first_revision_ts": "timestamp_ntz",
    "answered": "boolean",
}
SHORTEST_MONTH_HOURS = 28 * 24


class CorrectionResponses(StreamJob):
    """Tracks the first save within ``wait_hours`` after each correction entry.

    Entries and saves may arrive out of order and arbitrarily late, so both are stored. A new entry
    is matched against stored saves, and a new save recomputes the entries it could match.
    """

    def __init__(self, feed: Feed, folder: str, wait_hours: int = 168):
        super().__init__(feed, folder)
        self._wait_hours = wait_hours
        self._saves = self._table_by_month("saves", SCHEMAS["user_revisions"])
        self._responses = KeyedTable(
            self.spark,
            f"{folder}/responses",
            RESPONSES_SCHEMA,
            ["document_id", "entry_ts"],
        )

    def changes(self) -> DataFrame:
        entries = correction_entries(self.vault, self.feed.stream("transitions"))
        saves = self.feed.stream("user_revisions").filter(isnotnull("ts"))
        return saves.withColumn("is_save", lit(True)).union(
            entries.select("document_id", "ts", lit(False))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_saves = batch_df.filter("is_save").drop("is_save").distinct()
        new_entries = batch_df.filter(~col("is_save")).drop("is_save").distinct()
        self._saves.append(with_month(new_saves), batch_id)

        existing_responses = self._responses.rows_for(new_saves)
        existing_entries = existing_responses.select(
            "document_id", col("entry_ts").alias("ts")
        )
        with cached(
            new_entries.union(self._near(existing_entries, new_saves, step=-1))
        ) as entries:
            self._responses.upsert(self._responses_to(entries))

    def result(self) -> DataFrame:
        return self._responses.read()

    def _responses_to(self, entries: DataFrame) -> DataFrame:
        deadline = col("ts") + lit(timedelta(hours=self._wait_hours))
        offsets = [*range(0, self._wait_hours, SHORTEST_MONTH_HOURS), self._wait_hours]
        months = array(
            *(
                month_start(col("ts") + lit(timedelta(hours=offset)))
                for offset in offsets
            )
        )
        lookup_keys = entries.select("document_id", explode(months).alias(MONTH))
        saves = self._near(
            self._saves.rows_like(lookup_keys).drop(MONTH), entries, step=1
        )
        response_ts = when(col("event.ts") <= deadline, col("event.ts"))
        matched = asof_join(entries, saves, "document_id", "ts", forward=True)
        responses = matched.select(
            "document_id", "ts", response_ts, response_ts.isNotNull()
        )
        return responses.toDF(*RESPONSES_SCHEMA)

    def _near(self, df: DataFrame, reference_df: DataFrame, step: int) -> DataFrame:
        """Semi-join on document and time bucket, matching each reference bucket plus 0 or ``step``."""
        bucket = time_bucket("ts", self._wait_hours * 60)
        candidate_buckets = explode(array(bucket, bucket + step)).alias("period")
        join_keys = reference_df.select("document_id", candidate_buckets).distinct()
        bucketed = df.withColumn("period", bucket)
        return skew_join(
            bucketed, join_keys, ["document_id", "period"], "left_semi"
        ).drop("period")
