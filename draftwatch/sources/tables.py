"""Parquet tables that support overwrite, append or upsert. Readers see only committed writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct

from draftwatch.operators.joins import skew_join
from draftwatch.operators.lookups import collect_if_small, build_pushdown_filter
from draftwatch.sources.schemas import Schema, to_ddl, create_empty_df
from draftwatch.sources.versions import Version, VersionedFolder

# Number of bucket partitions in a keyed table. Changing this breaks existing tables.
BUCKETS = 16
# Maximum number of layers at one compaction level before they are compacted.
LAYERS = 8


class SnapshotTable:
    """A table that is fully overwritten on each run."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def replace(self, df: DataFrame) -> None:
        with self._folder.new_version(schema=dict(df.dtypes)) as path:
            df.write.parquet(path, mode="append")

    def read(self) -> DataFrame:
        version = self._folder.current()
        return self._spark.read.schema(to_ddl(version.note["schema"])).parquet(
            version.path
        )


class DatePartitionedTable:
    """A date-partitioned table in which each run overwrites only the partitions it covers.

    A date with no rows still counts as written, so a rerun can clear its partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, date_column: str
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._date_column = date_column

    def dates(self) -> set[date]:
        return {
            day
            for version in self._folder.newest_first()
            for day in self._dates_of(version)
        }

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> None:
        with self._folder.new_version(dates=[day.isoformat() for day in dates]) as path:
            rebalanced_df = df.hint("rebalance", self._date_column)
            rebalanced_df.write.partitionBy(self._date_column).parquet(
                path, mode="append"
            )

    def read(self) -> DataFrame:
        dfs = [create_empty_df(self._spark, self._schema)]
        seen_dates: set[date] = set()
        for version in self._folder.newest_first():
            if active_dates := self._dates_of(version) - seen_dates:
                df = self._spark.read.schema(to_ddl(self._schema)).parquet(version.path)
                dfs.append(df.filter(col(self._date_column).isin(sorted(active_dates))))
                seen_dates |= active_dates
        return reduce(DataFrame.unionByName, dfs)

    @staticmethod
    def _dates_of(version: Version) -> set[date]:
        return {date.fromisoformat(day) for day in version.note["dates"]}


class Layer(NamedTuple):
    """A version that forms part of a table, and its compaction level (number of merges)."""

    name: str
    merges: int


class LayeredTable(ABC):
    """A table to which each run adds a layer, partitioned by one column and sorted by others.

    The latest commit metadata lists the active layers, so readers scan only those. When more than
    ``compact_after`` layers share a compaction level, they are compacted into one. Both the layer
    count and write amplification therefore grow only logarithmically with the number of runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        storage_schema: Schema,
        order: Sequence[str],
        compact_after: int,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._stored = storage_schema
        self._order = order
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._layers())

    def has_reached(self, position: int) -> bool:
        """Return whether a write at or after ``position`` has been committed."""
        return self._folder.has_reached(position)

    @abstractmethod
    def _merged(self, layers: list[Layer]) -> DataFrame:
        """Merge ``layers``, ordered oldest first, into the rows of one equivalent layer."""

    def _add(self, df: DataFrame, position: int | None) -> None:
        self._write(df, self._layers(), position)
        while True:
            layers = self._layers()
            same_level = [
                layer for layer in layers if layer.merges == layers[-1].merges
            ]
            if len(same_level) <= self._compact_after:
                return
            self._write(
                self._merged(same_level),
                layers[: -len(same_level)],
                position,
                same_level[0].merges + 1,
            )

    def _write(
        self,
        df: DataFrame,
        base_layers: list[Layer],
        position: int | None,
        level: int = 0,
    ) -> None:
        partition_col = self._order[0]
        with self._folder.new_version(
            position=position, below=base_layers, merges=level
        ) as path:
            sorted_df = df.hint("rebalance", partition_col).sortWithinPartitions(
                *self._order
            )
            sorted_df.write.partitionBy(partition_col).parquet(path, mode="append")

    def _layers(self) -> list[Layer]:
        latest_version = next(self._folder.newest_first(), None)
        return _get_layers(latest_version) if latest_version else []

    def _scan(self, layer: Layer) -> DataFrame:
        path = f"{self._folder.path}/{layer.name}"
        return self._spark.read.schema(to_ddl(self._stored)).parquet(path)


class AppendTable(LayeredTable):
    """An append-only table whose writes are idempotent by batch ID.

    It is partitioned by ``partition_col`` and sorted by its first column within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_col: str,
        compact_after: int = LAYERS,
    ):
        super().__init__(
            spark, path, schema, [partition_col, next(iter(schema))], compact_after
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has_reached(batch_id):
            self._add(df.select(*self._stored), batch_id)

    def read(self) -> DataFrame:
        return self._merged(self._layers())

    def rows_like(self, df: DataFrame) -> DataFrame:
        """Return stored rows that match ``df`` on all of its columns, using null-safe equality.

        Only the relevant partitions are read, and the table is not shuffled if ``df`` is small.
        """
        stored_df = self.read()
        if self.exists():
            for column in set(self._order) & set(df.columns):
                stored_df = stored_df.filter(build_pushdown_filter(df, column))
        join_key = struct(*df.columns).alias("_values")
        keys_df = df.select(join_key).distinct()
        return skew_join(
            stored_df.select("*", join_key), keys_df, "_values", "left_semi"
        ).drop("_values")

    def new_among(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not already in the table."""
        distinct_df = df.distinct()
        if not self.exists():
            return distinct_df
        return distinct_df.subtract(self.rows_like(df).select(df.columns))

    def _merged(self, layers: list[Layer]) -> DataFrame:
        empty_df = create_empty_df(self._spark, self._stored)
        return reduce(DataFrame.unionByName, map(self._scan, layers), empty_df)


class KeyedTable(LayeredTable):
    """A merge-on-read table that supports upserts by key; a key may have multiple rows.

    An upsert writes only the changes, and each key's rows come from the latest layer containing it.
    Key columns must not be null. The first must be an integer and determines the row's bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        compact_after: int = LAYERS,
    ):
        storage_schema = {**schema, "cleared": "boolean", "bucket": "int"}
        super().__init__(spark, path, storage_schema, ["bucket", *keys], compact_after)
        self._schema = schema
        self._keys = list(keys)

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        self._write(self._in_buckets(self._typed(df)), [], position)

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        position: int | None = None,
    ) -> None:
        """Replace all rows for the keys in ``df`` and delete any other keys in ``cleared``."""
        changes = self._typed(df)
        if cleared is not None and self.exists():
            tombstones = cleared.select(*self._keys, lit(True).alias("cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(self._in_buckets(changes), position)

    def read(self) -> DataFrame:
        return self._current(lit(True))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return stored rows that match ``keys_df`` on the leading key columns it contains.

        If ``keys_df`` is small, only its buckets are read and the table is not shuffled.
        """
        if not self.exists():
            return self.read()
        keys = list(takewhile(keys_df.columns.__contains__, self._keys))
        predicate = lit(True)
        if (values := collect_if_small(keys_df.select(keys[0]).distinct())) is not None:
            buckets = sorted({value % BUCKETS for value in values})
            predicate = col("bucket").isin(buckets) & col(keys[0]).isin(values)
        matched_df = skew_join(
            self._current(predicate), keys_df.select(keys).distinct(), keys, "left_semi"
        )
        return matched_df.select(*self._schema)

    def _current(self, predicate: Column) -> DataFrame:
        if not (layers := self._layers()):
            return create_empty_df(self._spark, self._schema)
        return (
            self._merged(layers, predicate)
            .filter(isnull("cleared"))
            .select(*self._schema)
        )

    def _merged(
        self, layers: list[Layer], predicate: Column | str = "true"
    ) -> DataFrame:
        base_df, *delta_dfs = (self._scan(layer).filter(predicate) for layer in layers)
        if not delta_dfs:
            return base_df
        indexed_dfs = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(delta_dfs)
        )
        changes = reduce(DataFrame.union, indexed_dfs)
        latest_layers = changes.groupBy(*self._keys).agg(
            F.max("_layer").alias("_layer")
        )
        latest_changes = skew_join(
            changes, latest_layers, latest_layers.columns, "left_semi"
        ).drop("_layer")
        return skew_join(base_df, latest_layers, self._keys, "left_anti").unionByName(
            latest_changes
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(self._keys[0], lit(BUCKETS)))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(name).cast(dtype) for name, dtype in self._schema.items())
        )


def list_superseded_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield version directories that new reads no longer need, for a retention job to delete."""
    active_layers: set[str] | None = None
    seen_dates: set[str] = set()
    for version in VersionedFolder(spark, path).newest_first():
        dates = set(version.note.get("dates", ()))
        if active_layers is None and not dates:
            active_layers = {layer.name for layer in _get_layers(version)}
        is_superseded = (
            (dates <= seen_dates) if dates else (version.name not in active_layers)
        )
        if is_superseded:
            yield version.path
        seen_dates |= dates


def emit_report(report: DataFrame, path: str | None = None) -> DataFrame:
    """Write the report to ``path`` and read it back, or return it unchanged if no path is given."""
    if path is None:
        return report
    table = SnapshotTable(report.sparkSession, path)
    table.replace(report)
    return table.read()


def _get_layers(version: Version) -> list[Layer]:
    """Return a version's base layers followed by its own layer, oldest first."""
    base_layers = [Layer(*layer) for layer in version.note.get("below", ())]
    return [*base_layers, Layer(version.name, version.note.get("merges", 0))]
