"""Run NumPy and Arrow code in Spark tasks on batches of bounded byte size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftwatch.session import create_scratch_folder
from draftwatch.sources.files import FileSystem

# Size of the Arrow batches that Spark sends to Python, unless the session already sets one. Spark's
# default 64 MB batch is held in several off-heap copies, in both the JVM and Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Maximum bytes a task processes at once regardless of batch size, unless a single row is larger.
SLICE_BYTES = 6 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice; it must return the columns of ``schema``, in order."""
    return map_partitions(df, partial(map, func), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` maps a partition's slices to any number of outputs."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for columns in func(part for batch in batches for part in _split_batch(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size.

    The groups are small in bytes but expensive to process, so ``num_groups`` fixes the number of
    partitions, which Spark would otherwise coalesce into a few.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return (
        df.repartition(2 * num_groups, key)
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).parents[1]
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if package.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package.parent)), source.read_bytes()
                    )
            path = f"{create_scratch_folder(spark)}/{package.name}-tasks.zip"
            FileSystem(spark, path).write(path, buffer.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _release_memory() -> None:
    """Release unused Arrow memory, or reused Python workers would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        half = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, half))
        yield from _split_batch(batch.slice(half))
    elif batch.num_rows:
        yield batch
