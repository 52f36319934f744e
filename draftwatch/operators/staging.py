"""Cast rows to a staging schema and validate required columns and length limits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, length, lit, when

from draftwatch.errors import StagingError
from draftwatch.session import materialize


def stage_rows(
    df: DataFrame,
    schema: Mapping[str, str],
    required_columns: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Cast ``df`` to ``schema``, fill missing columns with nulls, and validate every row.

    Raises ``StagingError`` if a required value is null or a string is too long; values are never
    truncated. The rows are materialised first because, in a lazy plan, the optimiser could move
    the validation across joins and filters and apply it to more or fewer rows than are staged.
    """
    missing_columns = {name: lit(None) for name in schema if name not in df.columns}
    cast_columns = (col(name).cast(data_type) for name, data_type in schema.items())
    staged = materialize(df.withColumns(missing_columns).select(*cast_columns))

    null_errors = [
        when(isnull(name), f"{name} is missing") for name in required_columns
    ]
    length_errors = [
        when(length(name) > limit, f"{name} is longer than {limit} characters")
        for name, limit in max_lengths.items()
    ]
    errors = concat_ws(", ", *null_errors, *length_errors).alias("_problems")
    invalid_row = (
        staged.select(*required_columns, errors).filter(col("_problems") != "").first()
    )
    if invalid_row is not None:
        row_identifier = ", ".join(
            f"{name}={invalid_row[name]}" for name in required_columns
        )
        raise StagingError(
            f"cannot stage the row ({row_identifier}): {invalid_row['_problems']}"
        )
    return staged
