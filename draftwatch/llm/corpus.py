"""Column expressions and row filters shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from draftwatch.session import materialize

NUM_FOLDS = 5
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
ROW_KEY_FIELD = f"row_key {ROW_KEY_TYPE}"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def text_or_empty(column: str = "text") -> Column:
    """Return valid UTF-8 text with nulls replaced by empty strings, keeping the column name."""
    return coalesce(sanitize_utf8(column), lit("")).alias(column)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold out of five. Null ids are in no fold."""
    return (crc32(doc_id().cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def row_key() -> Column:
    """Build a compact join key whose text hash distinguishes rows with null or duplicate ids."""
    # Cast to the exact persisted type so that joining with materialized keys adds no shuffle.
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).cast(
        ROW_KEY_TYPE
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df``, quoted to handle names containing dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deterministic_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by row hash, so the result is reproducible across runs."""
    row_hash = xxhash64(*quoted_columns(df))
    # Prefilter so the number of rows to merge does not grow with the partition count.
    prefiltered_df = df.filter(pmod(row_hash, lit(max(1, df.count()))) < 2 * limit)
    return prefiltered_df.orderBy(row_hash).limit(limit)


def drop_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in the single-column ``keys_df``.

    The keys are materialized first so that Spark knows their size and can broadcast them when they
    are small enough, which avoids shuffling the texts.
    """
    key_column = unique_column_name(docs, "row_key")
    return docs.join(
        materialize(keys_df.toDF(key_column)), row_key() == col(key_column), "left_anti"
    )
