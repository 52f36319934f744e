"""Detect missing columns in a table's Parquet files. The checks run on the executors.

Spark infers a table's schema from one file and fills columns missing from other files with nulls.
Reading the footers detects this cheaply wherever PyArrow can open the files. Otherwise, and for
streaming reads, each column gets a sentinel default value, which Spark fills in instead of null.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, when
from pyspark.sql.types import StructField, StructType

from draftwatch.sources.schemas import MISSING_FROM, SCHEMAS

# Sentinel for each source type, chosen to be unlikely to occur in real data.
MISSING_COLUMN_SENTINELS = {
    "boolean": "TRUE",
    "tinyint": "-127Y",
    "smallint": "-32749S",
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "string": "'\U0010ffff'",
    "date": "DATE '9999-12-29'",
    "timestamp": "TIMESTAMP_LTZ '9999-12-29 01:02:03.000007Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-29 01:02:03.000007'",
}


def annotate_missing_columns(df: DataFrame, path: str, table: str) -> DataFrame:
    """Record in column metadata the first file missing each column, for ``conform_to_schema``."""
    fields = get_validated_fields(df, table)
    if not fields or len(df._jdf.inputFiles()) < 2:
        return df
    missing = _first_file_per_column(
        _find_missing_columns_in_footers(df.sparkSession, path, fields), len(fields) + 1
    )
    if any(name is None for name, _ in missing):
        missing = _first_file_per_column(
            _gaps_in_rows(df.sparkSession, path, fields), len(fields)
        )
    for name, file in missing:
        df = df.withMetadata(name, {MISSING_FROM: file})
    return df


def get_validated_fields(df: DataFrame, table: str) -> list[StructField]:
    """Return fields whose type has a sentinel, limited to declared columns for known tables."""
    return [
        StructField(field.name, field.dataType)
        for field in df.schema
        if _get_sentinel(field)
        and (table not in SCHEMAS or field.name.lower() in SCHEMAS[table])
    ]


def with_sentinel_defaults(fields: list[StructField]) -> StructType:
    """Build a read schema that fills columns missing from a file with their sentinel values."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
            )
            for field in fields
        ]
    )


def name_if_marked(field: StructField) -> Column:
    return when(expr(f"`{field.name}` = {_get_sentinel(field)}"), field.name)


def _find_missing_columns_in_footers(
    spark: SparkSession, path: str, fields: list[StructField]
) -> DataFrame:
    """Return missing columns as (``name``, ``file_path``); a null name means an unreadable file."""
    column_names = [field.name for field in fields]
    schema = pa.schema({"name": pa.string(), "file_path": pa.string()})

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            try:
                fs, fs_path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                file_cols = pq.read_schema(fs_path, filesystem=fs).names
            except (OSError, pa.ArrowException):
                yield pa.record_batch([[None], [uri]], schema=schema)
                return
            partition_cols = [
                part.partition("=")[0] for part in fs_path.split("/") if "=" in part
            ]
            present = {name.lower() for name in file_cols + partition_cols}
            missing = [name for name in column_names if name.lower() not in present]
            yield pa.record_batch([missing, [uri] * len(missing)], schema=schema)

    files_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return files_df.mapInArrow(check_footers, "name string, file_path string")


def _gaps_in_rows(
    spark: SparkSession, path: str, fields: list[StructField]
) -> DataFrame:
    """Find missing columns by scanning for sentinels, for storage that only Spark can read."""

    def find_files_with_sentinels(schema: StructType) -> DataFrame:
        name = explode(array(*map(name_if_marked, fields))).alias("name")
        df = spark.read.schema(schema).parquet(path)
        return df.select(name, "_metadata.file_path").dropna().distinct()

    flagged_df = find_files_with_sentinels(with_sentinel_defaults(fields))
    if flagged_df.isEmpty():
        return flagged_df.limit(0)
    # Drop false positives: real data equal to a sentinel also matches without the defaults.
    return flagged_df.subtract(find_files_with_sentinels(StructType(fields)))


def _first_file_per_column(missing_df: DataFrame, limit: int) -> list[Row]:
    return missing_df.groupBy("name").agg(F.min("file_path")).take(limit)


def _get_sentinel(field: StructField) -> str | None:
    return MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
