"""Batch and streaming readers for a vault's Parquet files, with per-file missing column checks."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    raise_error,
    when,
)

from draftwatch.errors import SchemaError
from draftwatch.sources.columns import (
    get_validated_fields,
    name_if_marked,
    annotate_missing_columns,
    with_sentinel_defaults,
)
from draftwatch.sources.schemas import SCHEMAS, conform_to_schema, to_ddl

# By default, a stream skips new files last modified more than a week before the latest file.
MAX_FILE_AGE = "36500d"

_MISSING_COLUMN_PATTERN = re.compile(r"table \w+ has no column \w+ in [\w+]+:/\S+")


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read ``<location>/<table>.parquet``, which may be a single file or a directory."""
    return read_files(spark, f"{location}/{table}.parquet", table)


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read raw rows, annotated for ``conform_to_schema``. An empty directory yields no rows."""
    return annotate_missing_columns(_read_parquet(spark, path, table), path, table)


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA" and table in SCHEMAS:
            return spark.read.schema(to_ddl(SCHEMAS[table])).parquet(path)
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise SchemaError(f"table {table} is missing at {path}") from error
        raise


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table or view, checking a Parquet table's files for missing columns."""
    qualified_name = f"{database}.{table}"
    if not spark.catalog.tableExists(qualified_name):
        raise SchemaError(f"table {table} is missing from {database}")
    description = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": qualified_name}
    )
    metadata = {row.col_name: row.data_type for row in description.toLocalIterator()}
    if metadata.get("Provider", "").lower() != "parquet":
        return spark.table(qualified_name)
    return annotate_missing_columns(
        spark.table(qualified_name), metadata["Location"], table
    )


def stream_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files, conformed to its declared schema.

    A missing column fails the micro-batch with a message that ``extract_schema_error`` recognises,
    as does real data equal to a sentinel. Files ingested by earlier runs are not read again.
    """
    static_df = _read_parquet(spark, f"{location}/{table}.parquet", table)
    conform_to_schema(static_df, table)
    fields = get_validated_fields(static_df, table)
    reader = spark.readStream.schema(with_sentinel_defaults(fields)).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    stream_df = reader.parquet(f"{location}/{{{table}.parquet}}")
    missing_col = coalesce(*map(name_if_marked, fields))
    error_template = f"table {table} has no column %s in %s"
    message = format_string(error_template, missing_col, "_metadata.file_path")
    valid_df = stream_df.filter(
        isnull(when(missing_col.isNotNull(), raise_error(message)))
    )
    # Overwrite the column metadata so the sentinel defaults do not leak into output tables.
    columns = (
        col(field.name).alias(field.name, metadata={"checked": True})
        for field in fields
    )
    return conform_to_schema(valid_df.select(*columns), table)


def extract_schema_error(error: Exception) -> SchemaError | None:
    """Return a ``SchemaError`` if a missing column caused the stream failure, else ``None``."""
    match = _MISSING_COLUMN_PATTERN.search(str(error))
    return match and SchemaError(match[0])
