"""Schema definitions and validation for the vault's tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from draftwatch.errors import SchemaError

Schema = Mapping[str, str]

SCHEMAS: dict[str, Schema] = {
    "vault_documents": {
        "document_id": "bigint",
        "file_name": "string",
        "status_id": "bigint",
        "deleted": "int",
    },
    "folders": {"folder_id": "bigint", "name": "string", "deleted": "int"},
    "folder_closure": {"ancestor_id": "bigint", "folder_id": "bigint", "level": "int"},
    "document_folders": {"document_id": "bigint", "folder_id": "bigint"},
    "statuses": {"status_id": "bigint", "name": "string", "enabled": "int"},
    "transitions": {
        "document_id": "bigint",
        "transition_nr": "int",
        "ts": "timestamp_ntz",
        "to_status_id": "bigint",
    },
    "user_revisions": {"document_id": "bigint", "ts": "timestamp_ntz"},
    "revisions": {"document_id": "bigint", "rev_nr": "int", "user_id": "bigint"},
    "users": {"user_id": "bigint"},
    "vault_attributes": {"attribute_id": "bigint", "name": "string"},
    "attribute_values": {
        "document_id": "bigint",
        "attribute_id": "bigint",
        "rev_nr": "int",
        "value": "string",
    },
}

# Column metadata key that readers use to record a file that is missing the column.
MISSING_FROM = "missing_from"

# Source types that can be cast to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": (NullType, IntegralType),
    "int": (NullType, IntegralType, BooleanType),
    "string": (NullType, StringType),
    "timestamp_ntz": (NullType, TimestampNTZType, TimestampType, DateType),
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select the table's declared columns, or the given subset, cast to their declared types.

    Rows are not filtered or repaired. Raises ``SchemaError`` for an incompatible type or a missing
    column, even one missing from a single file, which a plain read would fill with nulls.
    """
    expected = {name: SCHEMAS[table][name] for name in columns or SCHEMAS[table]}
    actual = {field.name.lower(): field for field in df.schema}
    for name, dtype in expected.items():
        if name not in actual:
            raise SchemaError(f"table {table} has no column {name}")
        if file := actual[name].metadata.get(MISSING_FROM):
            raise SchemaError(f"table {table} has no column {name} in {file}")
        if not isinstance(actual[name].dataType, _COMPATIBLE_TYPES[dtype]):
            actual_type = actual[name].dataType.simpleString()
            raise SchemaError(
                f"column {name} of table {table} is {actual_type}, not {dtype}"
            )
    if df.dtypes == list(expected.items()):
        return df
    cast_cols = (
        _cast_column(table, actual[name], dtype).alias(name)
        for name, dtype in expected.items()
    )
    return df.select(*cast_cols)


def _cast_column(table: str, field: StructField, dtype: str) -> Column:
    """Cast a column. LTZ timestamps become UTC wall-clock time, regardless of session time zone."""
    column = col(field.name)
    if isinstance(field.dataType, TimestampType):
        since_epoch = unix_micros(column) * expr("INTERVAL 1 MICROSECOND")
        return lit("1970-01-01").cast(dtype) + since_epoch
    if isinstance(field.dataType, LongType) and dtype == "int":
        overflow = raise_error(
            f"column {field.name} of table {table} does not fit {dtype}"
        )
        return when(column.isNotNull(), coalesce(column.try_cast(dtype), overflow))
    return column.cast(dtype)
