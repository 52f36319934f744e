"""Shared source, checkpoint and execution logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from draftwatch.errors import VaultError
from draftwatch.functions.dates import month_start
from draftwatch.operators.joins import skew_join
from draftwatch.operators.lookups import build_pushdown_filter
from draftwatch.sources.files import FileSystem
from draftwatch.sources.readers import extract_schema_error, stream_table
from draftwatch.sources.schemas import Schema, create_empty_df
from draftwatch.sources.tables import AppendTable
from draftwatch.vault import Source, Vault

CHECKPOINT = "checkpoint"
MONTH = "month_start"


class Feed:
    """A streaming source that reads new history table files from a vault directory."""

    def __init__(
        self, spark: SparkSession, source: Source, files_per_batch: int | None = None
    ):
        self.vault = Vault.of(spark, source)
        if self.vault.location is None:
            raise VaultError(
                "a stream needs the tables in a folder, under their declared names"
            )
        self._files_per_batch = files_per_batch

    def stream(self, table: str) -> DataFrame:
        return stream_table(
            self.vault.spark, self.vault.location, table, self._files_per_batch
        )


class StreamJob(ABC):
    """Base class for jobs that incrementally update stored tables from a feed.

    The tables and checkpoint are stored in ``folder``; a job created with the same folder resumes
    where the previous run stopped. Rows may arrive years late and must still be processed, so jobs
    use neither watermarks nor streaming state. Instead, each micro-batch looks up the data it
    needs in the affected parts of the job's tables.
    """

    def __init__(self, feed: Feed, folder: str):
        self.feed = feed
        self.vault = feed.vault
        self.spark = feed.vault.spark
        self.folder = folder

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the input stream of new or changed rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def prepare(self) -> None:
        """Perform one-time setup before the first micro-batch of a run."""

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        try:
            self._start(availableNow=True).awaitTermination()
        except StreamingQueryException as exc:
            if schema_error := extract_schema_error(exc):
                raise schema_error from exc
            raise
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new files every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: object) -> StreamingQuery:
        entries = FileSystem(self.spark, self.folder).names_in(self.folder)
        if entries and CHECKPOINT not in entries:
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise FileExistsError(
                f"{self.folder} is not empty, but has no {CHECKPOINT} to resume"
            )
        self.prepare()
        writer = (
            self.changes().writeStream.foreachBatch(self._run_batch).trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.folder}/{CHECKPOINT}"
        ).start()

    def _table_by_month(self, name: str, schema: Schema) -> AppendTable:
        """Return a month-partitioned job table for rows prepared by ``with_month``."""
        return AppendTable(
            self.spark, f"{self.folder}/{name}", {**schema, MONTH: "date"}, MONTH
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch in the job's own session, since the streaming session disables AQE."""
        with cached(
            create_empty_df(self.spark, dict(batch_df.dtypes)).union(batch_df)
        ) as df:
            if not df.isEmpty():
                self.apply(df, batch_id)


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, month_start("ts"))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``.

    With few keys, predicate pushdown skips most of a table that is sorted by the key.
    """
    distinct_keys = keys_df.select(key).distinct()
    return skew_join(
        df.filter(build_pushdown_filter(distinct_keys, key)),
        distinct_keys,
        key,
        "left_semi",
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a micro-batch; lost blocks are recomputed.

    The cache is materialized eagerly so that Spark knows its size and can broadcast a small batch
    instead of shuffling the stored tables.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
